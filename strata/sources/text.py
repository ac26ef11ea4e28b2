"""Plain text files: one row per line in, one line per row out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file or folder, as column ``line``; only line feeds end lines."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


def text_write(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text file per partition."""
    lines.select(F.col(column).alias("value")).write.text(path)


def sharded_text_write(lines: DataFrame, path: str, shards: int, column: str = "line") -> None:
    """Write ``shards`` text files; a line goes to the file chosen by a hash of the whole
    line, and each file is sorted by line.  Duplicates are kept."""
    (lines.select(F.col(column).alias("value")).repartition(shards, "value")
     .sortWithinPartitions("value").write.text(path))


def partitioned_text_write(lines: DataFrame, path: str, by: str, column: str = "line") -> None:
    """Write lines as text in one folder per value of ``by`` (e.g. ``dt=2026-03-01``); each
    value's lines are gathered into files of a good size, and large ones split."""
    (lines.select(by, F.col(column).alias("value")).hint("rebalance", by).sortWithinPartitions(by)
     .write.partitionBy(by).text(path))


def stream_lines(spark: SparkSession, path: str | None = None, host: str | None = None,
                 port: int | None = None, max_files: int | None = None) -> DataFrame:
    """An unbounded stream of lines, as column ``line``: new text files in a folder, or a
    socket text source when ``host`` and ``port`` are given (the socket source keeps no
    offsets, so only the file source can be replayed after a restart)."""
    if host is not None and port is not None:
        raw = spark.readStream.format("socket").option("host", host).option("port", port).load()
    elif path is not None:
        reader = spark.readStream.format("text").option("lineSep", "\n")
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        raw = reader.load(path)
    else:
        raise ValueError("give a folder or a host and port")
    return raw.withColumnRenamed("value", "line")
