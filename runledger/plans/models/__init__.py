"""Models trained on historical data to predict run failures, job durations and daily data volumes."""
