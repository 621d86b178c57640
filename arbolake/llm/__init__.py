"""Text corpus preprocessing for language model training.

The operators take DataFrames of documents with an integer `doc_id` and a `text` column. Unless
documented otherwise, they all handle edge cases as follows:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- A document is identified by its (`doc_id`, `text`) pair. Duplicate rows count as one document,
  and each receives its result. Rows with the same `doc_id` but different text are separate documents.
- Documents are ordered by `doc_id`, nulls last, with a hash of the text as the tiebreaker.
- An operator that adds columns overwrites input columns of the same name and preserves all others.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
