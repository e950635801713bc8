"""Corpus operators for preparing language-model training data.

Every operator takes and returns DataFrames and names its id and text columns
as arguments, so other columns of a table never get in its way.
"""
