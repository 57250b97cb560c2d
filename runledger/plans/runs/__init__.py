"""Reports on retries, outcomes, durations and concurrency, built from task attempts."""
