"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents or pages and, under
it, the ready-made query that applies it to a folder of tables.
"""
