"""Structured Streaming jobs that update tables as files arrive.

These jobs do not use watermarks: the shop's data can arrive months late, and late rows must not be dropped.
"""
