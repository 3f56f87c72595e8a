"""Batch jobs that read input directories, chain operators and models, and write output directories."""
