"""DataFrame operators that take their key, time and attribute columns as arguments.

All operators handle skewed input, where a single key may hold a large share of the rows.
"""
