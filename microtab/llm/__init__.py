"""Preparing text corpora for language-model training.

Each module holds one operator that takes and returns Spark DataFrames;
``queries`` applies them to the stored tables.
"""
