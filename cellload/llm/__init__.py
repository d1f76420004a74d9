"""Operators for preparing text and vector collections for model training."""
