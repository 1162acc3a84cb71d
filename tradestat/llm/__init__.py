"""Operators that prepare text corpora for language-model training.

Each module holds one operator.  They take and return DataFrames and use only
the columns they are given by name, so a table may carry any other columns.
Nothing else in the package depends on this subpackage.
"""
