"""Preparing text corpora for language-model training.

Each module holds one operator on tables of documents; ``jobs`` applies them
to a folder of tables.
"""
