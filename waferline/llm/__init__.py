"""Text preprocessing for language model training: cleaning, deduplication and tokenisation.

A *corpus* is a DataFrame with an integer ``doc_id`` column and a ``text`` column. There are two
kinds of operator. Reports return ``doc_id`` and their result columns, one row per input row, and
ignore other columns. Filters preserve the input columns, regardless of their names. Null text is
treated as an empty string.
"""
