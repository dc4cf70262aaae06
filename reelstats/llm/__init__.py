"""Operators for preparing language-model training data.

Each module holds one operator as plain functions over DataFrames; ``jobs`` applies them to
the tables of a folder.  Nothing else in the library imports this package.
"""
