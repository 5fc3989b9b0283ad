"""Structured Streaming jobs: running counts, keyed upsert sinks and the pipeline runner."""
