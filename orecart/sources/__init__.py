"""Data sources and storage: databases, Parquet exports and the lake."""
