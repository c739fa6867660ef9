"""Operators that turn a raw text corpus into training data for language models.

Every operator takes DataFrames and column names; ``jobs`` applies the operators to stored tables.
The rest of the library does not depend on this package.

Unless documented otherwise, null text is treated as empty, and a word is a sequence of characters
other than space, tab, line feed, vertical tab, form feed and carriage return. IDs are integers and
may be null or duplicated. Text is never truncated: task memory scales with the longest text, not
with table size.
"""
