"""Streaming jobs.

Each job takes streaming DataFrames and an `output_dir` for its tables and checkpoint, processes all available
data, stops, and returns its cumulative result. When restarted with the same `output_dir`, even after a crash,
it resumes without data loss or duplicates.
"""
