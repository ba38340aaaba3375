"""Preparation of text corpora for language-model training, as Spark jobs.

Each module is one operator over a table of documents or pages.  `jobs` has
the ready-made queries over a folder of Parquet tables.
"""
