"""Count the tokens of each document in flat token files that have no index.

Such a file is one long run of token ids in which a separator id closes each document.  The
file is searched in blocks, each as one array operation.  Documents that run on over a block's
edge are put together by a running scan over one row per block: where the block starts, and
where the last separator before it lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def separator_places(blocks: DataFrame, separator: int, width: int) -> DataFrame:
    """(file, block, size, first, last, inner): the separators' places within each block.

    ``inner`` has the lengths of documents that begin and end in the block.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for raw in batch.column(2):
                ids = np.frombuffer(raw.as_buffer() if raw.is_valid else b"", f"<u{width}")
                ends = np.flatnonzero(ids == separator)
                rows.append((len(ids), int(ends[0]) if len(ends) else None, int(ends[-1]) if len(ends) else None, np.diff(ends) - 1))
            sizes, first, last, inner = zip(*rows) if rows else ((), (), (), ())
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()),
                                   pa.array(last, pa.int64()), pa.array(inner, pa.list_(pa.int64()))],
                                  names=["file", "block", "size", "first", "last", "inner"])

    return (blocks.select(F.col("file").cast("string"), F.col("block").cast("long"), "ids")
            .mapInArrow(search, "file string, block long, size long, first long, last long, inner array<long>"))


def document_lengths(blocks: DataFrame, separator: int, width: int = 2) -> DataFrame:
    """(file, document, n_tokens): tokens of each document, separators not counted.

    ``blocks`` holds each file in consecutive parts of any size: ``file``, ``block`` (their
    order) and ``ids``, little-endian unsigned integers of ``width`` bytes.  Documents are
    numbered from 0 in each file.  Two separators in a row enclose an empty document; tokens
    after the last separator are a document of their own.  Null or empty parts hold nothing.
    """
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    places = separator_places(blocks, separator, width)
    number = F.when(F.col("first").isNull(), 0).otherwise(F.size("inner") + 1)
    scanned = (places.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
               .withColumn("end", F.col("start") + F.col("last")).withColumn("number", number)
               .withColumn("previous", F.coalesce(F.last("end", True).over(before), F.lit(-1)))
               .withColumn("document", F.coalesce(F.sum("number").over(before), F.lit(0))))
    lengths = F.concat(F.array(F.col("start") + F.col("first") - F.col("previous") - 1), "inner")
    closed = (scanned.where("first IS NOT NULL").select("file", "document", F.posexplode(lengths).alias("at", "n_tokens"))
              .select("file", (F.col("document") + F.col("at")).alias("document"), "n_tokens"))
    rest = scanned.groupBy("file").agg(F.sum("number").alias("document"), (F.sum("size") - F.coalesce(F.max("end"), F.lit(-1)) - 1).alias("n_tokens"))
    return closed.union(rest.where("n_tokens > 0"))
