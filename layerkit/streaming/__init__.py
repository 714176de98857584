"""Structured Streaming jobs with checkpointed state and Parquet file sinks."""
