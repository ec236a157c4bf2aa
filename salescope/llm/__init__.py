"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents or pages; ``jobs``
applies them to a folder of tables.
"""
