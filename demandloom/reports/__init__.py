"""Exploratory data analysis reports. Every report takes a `SalesRollups` and returns a DataFrame."""
