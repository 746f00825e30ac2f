"""Operators that turn a text corpus into training data for language models.

The rest of the library does not depend on this package. ``jobs`` applies the operators to the
tables in a data directory.

All operators follow two conventions. Those that add columns overwrite input columns of the same
name and pass the rest through. Those that build a new table ignore columns they do not read.
"""
