"""Corpus preparation for language model training: scoring, deduplication, mixing and packing.

Document operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise, they:

- process the full text and treat null text as empty;
- return one row per input row, including duplicates and null ids, and no rows for empty input;
- ignore other columns regardless of name; ``drop_`` functions pass them through unchanged.

Nothing else in the library depends on this package.
"""
