"""Whole jobs and reports over a folder of tables, each a function of (spark, tables_dir).

Every function reads the named Parquet tables it needs from ``tables_dir`` and
returns a DataFrame; jobs that write (tables, topics, streams) put their output
in a fresh folder under ``spark.checkpoint.dir`` and return it read back.
"""
