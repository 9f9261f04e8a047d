"""Incremental ingestion and incremental maintenance of the current-state and gold tables."""
