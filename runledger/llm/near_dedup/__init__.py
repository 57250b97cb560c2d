"""Near-duplicate detection using weighted MinHash."""
