"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents or web pages and the
job that applies it to a data folder.  Operators take and return DataFrames
and read only the columns they name, so other columns never matter.
"""
