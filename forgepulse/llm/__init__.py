"""Preparing text corpora for language-model training.

Each module holds one operator over a DataFrame of texts, links or pages;
``jobs`` applies them to a folder of Parquet tables. Nothing else in the
library imports this package.
"""
