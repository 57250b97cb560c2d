"""Reports on the structure and execution of workflow dependency graphs."""
