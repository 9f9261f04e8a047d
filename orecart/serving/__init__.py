"""Expose the gold layer as SQL tables and views for dashboards and analysts."""
