"""Data quality tests, quarantine handling and diagnostic reports."""
