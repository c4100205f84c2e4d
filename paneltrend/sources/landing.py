"""A landing folder of raw JSON-lines files, read as a stream of numbered lines."""

from __future__ import annotations

from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paneltrend.sources.tables import stored


def read_landing_files(spark: SparkSession, folder: str, max_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of the lines of all files in ``folder`` and its subfolders: path, block, line.

    ``path`` is relative to the folder; ``block`` is where the part of the file begins that a task reads.
    Lines end at LF. ``max_per_trigger`` bounds the files of a micro-batch.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    address = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    root = unquote(urlparse(folder).path).rstrip("/") + "/"
    return reader.load(folder).select(
        F.substring(address, F.instr(address, root) + len(root), F.length(address)).alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )


def numbered_lines(lines: DataFrame) -> DataFrame:
    """A micro-batch of ``read_landing_files`` with ``line_no``, counted from 1 in each file, blank lines too.

    Each part of a file is read by one task in order, so row ids number its lines. The lines of a
    file's earlier parts are added from their counts; a huge file is never gathered in one task.
    """
    rows = stored(lines.withColumn("_id", F.monotonically_increasing_id()), "landed-lines")
    blocks = rows.groupBy("path", "block").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("path", "block", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return rows.join(starts, ["path", "block"]).select("path", (F.col("_id") + F.col("_shift")).cast("int").alias("line_no"), "line")
