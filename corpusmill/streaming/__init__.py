"""Structured Streaming jobs: incremental counts, cleaning with
deduplication, reply parsing and landed-record ingestion."""
