"""Text corpus preparation for language model training: filtering, deduplication, mixing, tokenization and archiving.

Each operator takes DataFrames and reads only the columns listed in its docstring. Extra columns don't affect it,
regardless of their names. Nothing else in the library depends on this package.
"""
