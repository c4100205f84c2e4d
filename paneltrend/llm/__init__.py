"""Preparing text corpora for model training: filters, deduplication, extraction and scoring.

Each module holds one operator with its own general interface over DataFrames. ``jobs`` applies
them to a folder of tables, one function of (spark, tables_dir) per job.
"""
