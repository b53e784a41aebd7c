"""Text preprocessing for language model training: filtering, deduplication, scoring, tokenising and packing.

Nothing else in the library imports this package. All of its operators handle edge cases the same way:

- Rows with a null id are ignored.
- Rows are deduplicated by id, keeping the row with the greatest text (or vector).
- Null text is treated as empty. Texts are never truncated.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. Reports omit them; functions that return documents pass them through unchanged,
  except that ``n_chars`` is updated when the text changes.
"""
