"""Readers and writers for Parquet, CSV, saved models and tables that support upserts."""
