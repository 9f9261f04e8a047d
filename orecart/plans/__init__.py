"""Pipeline orchestration for the lake: ingestion, single-layer runs, daily runs and backfills."""
