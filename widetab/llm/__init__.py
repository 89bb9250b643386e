"""Preparing text corpora for language-model training: filtering, deduplication, scanning, mixing and packing.

Every operator takes and returns DataFrames. The functions named after a table (``…_of_documents``,
``…_of_pages``) read that table from a folder and run the operator with its production settings.
"""
