"""Jobs and reports, one package per subject area.

A report is a function that takes `(spark, data_dir)`, reads the tables in that directory and returns its result.
Reports that also write tables put them under `output_dir`, by default a new directory in the shared workspace.
Each package's `sql` module holds the equivalent DuckDB queries, which the tests use as a reference.
"""
