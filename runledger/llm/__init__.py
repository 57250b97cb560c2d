"""Text corpus preprocessing for language model training.

The operators take documents: rows with an integer `doc_id` and a `text`. Unless documented otherwise:

- Null text is treated as empty, and texts are never truncated.
- A document is identified by its id and text. Rows that share an id but differ in text are different documents,
  and null ids sort last.
- An operator that adds columns overwrites existing columns of the same name and leaves all others unchanged.
- Empty input produces an empty result with the usual schema.
- The input may be evaluated more than once, so it must be deterministic.
"""
