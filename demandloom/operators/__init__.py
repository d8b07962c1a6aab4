"""Reusable DataFrame transformations that stay distributed at any data size."""
