"""Batch jobs. Each takes input and output paths and overwrites the results of any previous run."""
