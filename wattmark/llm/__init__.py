"""Prepare language model training data from raw pages, documents and conversations.

Nothing else in the library depends on this package. Unless documented otherwise, operators return
one row per input row and preserve all input columns. Output columns overwrite input columns of the
same name, and null text is treated as an empty string.
"""
