"""Consecutive 1-based numbers over a global order without moving all rows to one task.

The rows are range-partitioned and sorted once, and the sorted result is checkpointed to the
shared folder, so each row keeps its partition and its place there.  The row counts of the
partitions, one number each, say where the numbers of a partition start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import shared_dir

PLACE_BITS = 33  # monotonically_increasing_id has the partition above these bits


def row_numbers(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with a BIGINT column ``name``: 1, 2, 3, ... in ``order``, which should be total."""
    shared_dir(df.sparkSession)
    place, part = f"_{name}_place", f"_{name}_part"
    ordered = df.orderBy(*order).withColumn(place, F.monotonically_increasing_id()).checkpoint(eager=True)
    ordered = ordered.withColumn(part, F.shiftright(place, PLACE_BITS))
    counts = ordered.groupBy(part).agg(F.count("*").alias("n"))
    before = counts.select(part, (F.sum("n").over(Window.orderBy(part)) - F.col("n")).alias("_before"))
    within = F.col(place).bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return ordered.join(F.broadcast(before), part).select(*df.columns, (F.col("_before") + within + 1).alias(name))


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``row_numbers`` as INT, for results of at most 2^31 rows."""
    return row_numbers(df, order, name).withColumn(name, F.col(name).cast("int"))
