"""Fit, score, save and load the matrix factorization and gradient-boosted tree models."""
