"""Training data preparation for language models: extract, filter, deduplicate, mix, format and pack.

Each operator takes DataFrames and returns a DataFrame. ``queries`` applies each operator to a directory of tables.
Nothing else in the library imports this package.
"""
