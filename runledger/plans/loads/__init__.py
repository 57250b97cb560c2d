"""Daily fact loads from the source database, and reports on the loaded data."""
