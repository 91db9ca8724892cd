"""Text preprocessing for language-model training: filtering, deduplication, scanning and packing.

Every operator takes a DataFrame of documents with an integer `doc_id` and a `text` column. Unless
documented otherwise, these rules apply to all operators:

- Null text is treated as an empty string, and text is processed in full regardless of length.
- Each input row is a separate document, even if its `doc_id` is null or duplicated.
- Extra columns are ignored regardless of name; operators that return documents pass them through.
- Empty input produces an empty result with the usual schema.
"""
