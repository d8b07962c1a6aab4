"""Demand models with distributed training, and the ensembles built from them."""
