"""Preparation of text corpora for training language models.

Filters, de-duplication, decontamination, tokenization and storage of
``documents`` tables. Every operator takes and returns DataFrames; ``jobs``
holds ready-made runs over a folder of tables. Nothing outside this
subpackage depends on it.
"""
