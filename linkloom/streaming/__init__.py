"""Streaming jobs that ingest new Parquet files from a directory and can be stopped and resumed at any point."""
