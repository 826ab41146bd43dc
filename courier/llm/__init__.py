"""Preparing text corpora for language-model training.

Each module holds one operator: a function from DataFrames to DataFrames that
works on whole tables.  ``queries`` applies every operator to the tables of a
folder.  Nothing else in ``courier`` imports this package.
"""
