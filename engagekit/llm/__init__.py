"""Text operators for preparing language-model training data.

Each module holds one operator over a table of documents (or vectors) and
works on any DataFrame with the named columns; ``jobs`` applies them to the
tables of a folder. Nothing else in the library depends on this subpackage.

Shared conventions: a null text counts as an empty text, columns that an
operator does not use are ignored (so they may have any name), and an empty
table gives an empty result with the same columns.
"""
