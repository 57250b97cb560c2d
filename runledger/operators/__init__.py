"""General-purpose DataFrame transformations. None assumes that a group fits in a single task's memory."""
