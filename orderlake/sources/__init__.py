"""Readers and writers: CSV exports, Parquet layers, JSON Lines batches."""
