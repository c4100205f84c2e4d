"""Named Parquet tables in a folder, and scratch locations for jobs that write."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` for a stream, whether it is one file or a folder of files.

    File streams list single files only by a pattern; the braces make the name one that matches itself.
    """
    return os.path.join(tables_dir, f"{{{name}}}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and every executor see, for tables and checkpoints of a run.

    This is ``spark.checkpoint.dir``, with its scheme kept. A session without that setting uses a
    folder in its SQL warehouse, which executors share too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """Address of a fresh folder for one run's output and checkpoints, in the shared folder."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str, by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder, with subfolders ``by`` columns, and read it back.

    Smaller on disk than a checkpoint, so this is the way for rows that carry texts.
    """
    target = work_dir(df.sparkSession, purpose)
    df.write.partitionBy(*by).parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)
