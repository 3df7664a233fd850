"""Text corpus preprocessing for LLM training: filtering, deduplication and tokenization.

Every operator takes documents with an integer `doc_id` column and a `text` column. Nothing else
in the library depends on this subpackage.
"""
