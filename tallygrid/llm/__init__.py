"""Text preprocessing for LLM training: filtering, deduplication, pseudonymization, scoring, tokenization and packing.

The operators take and return DataFrames. Documents have the schema ``(doc_id, text)``. Other columns are ignored unless
an operator documents that it passes them through, so their names never collide with its internal columns. Nothing else
in the library depends on this package.
"""
