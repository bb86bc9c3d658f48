"""Text preprocessing for language-model training: filtering, deduplication, formatting and packing.

Document operators take a DataFrame with an integer `doc_id` column and a `text` column, and handle
edge cases consistently:

- Null text is treated as an empty string. Long texts are never truncated on read.
- Rows with a null ID are dropped.
- Rows are deduplicated by ID. If their texts differ, the lexicographically greatest is kept.
- Extra columns are ignored, regardless of their names.
- Empty input produces an empty DataFrame with the usual output schema.
"""
