"""Operators that prepare text collections for language-model training.

Every operator takes a DataFrame and returns a DataFrame; column names are
parameters where they can differ.  ``jobs`` applies the operators to a folder
of tables.
"""
