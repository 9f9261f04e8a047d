"""Analysis and maintenance of historical snapshots across run dates."""
