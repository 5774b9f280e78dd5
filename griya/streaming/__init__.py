"""Structured Streaming jobs that read Parquet files from landing directories."""
