"""Preparation of text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames; `jobs` runs them over a
folder of tables. Nothing else in the library depends on this package.
"""
