"""Text corpus preprocessing for language model training.

The operators take *documents*: a DataFrame with an integer `doc_id` and a string `text`. Null text
is treated as empty, and text is always processed in full. An operator that adds columns to its input
overwrites any existing columns with the same names; all other columns pass through. An empty input
produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
