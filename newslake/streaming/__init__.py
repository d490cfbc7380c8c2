"""Structured Streaming jobs: topic landing, URL deduplication, running counts, incremental silver."""
