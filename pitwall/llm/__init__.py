"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame that
works on any table with the columns it names, and a ready-made query over a
folder of Parquet tables.
"""
