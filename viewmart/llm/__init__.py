"""Text corpus preparation for language model training: filtering, deduplication, scoring, mixing, tokenization.

Operators take *documents*: a DataFrame with an integer ``doc_id`` and a ``text`` column. Null text is treated as
empty, and columns that an operator does not document are ignored, regardless of their names.
"""
