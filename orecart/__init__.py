"""Daily bronze, silver and gold tables for a web shop, built with PySpark."""

__version__ = "0.1.0"
