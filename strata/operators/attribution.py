"""Credit later events to the latest earlier one of the same key within a time limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def credit_latest(causes: DataFrame, effects: DataFrame, key: str, time: str, name: str, limit: int) -> DataFrame:
    """``effects`` with ``cause_time`` and ``cause``: the time and the ``name`` of the latest cause of
    the same key at or before them, at most ``limit`` earlier; of causes at one time, the one with
    the greatest name, NULL lowest.  Both are NULL, and ``credited`` false, where there is none.

    Time is cut into spans of ``limit``, and causes also count for the span after theirs.  So a
    busy key's events are matched span by span, in tasks of their own.
    """
    span = F.expr(f"`{time}` div {limit}")
    cause = F.struct(F.col(time).alias("time"), F.col(name).alias("name"))
    nothing = F.lit(None).cast(effects.select(F.struct("*")).schema[0].dataType)
    before = causes.select(F.col(key).alias("_key"), F.explode(F.array(span, span + 1)).alias("_span"), F.col(time).alias("_time"), cause.alias("_cause"),
                           nothing.alias("_effect"))
    after = effects.select(F.col(key).alias("_key"), span.alias("_span"), F.col(time).alias("_time"),
                           F.lit(None).cast(before.schema["_cause"].dataType).alias("_cause"), F.struct("*").alias("_effect"))
    in_order = Window.partitionBy("_key", "_span").orderBy("_time", F.col("_effect").isNotNull(), "_cause").rowsBetween(Window.unboundedPreceding, 0)
    matched = before.union(after).withColumn("_last", F.last("_cause", ignorenulls=True).over(in_order)).where("_effect IS NOT NULL")
    near = F.coalesce(F.col("_time") - F.col("_last.time") <= limit, F.lit(False))
    return matched.select("_effect.*", near.alias("credited"), F.when(near, F.col("_last.time")).alias("cause_time"),
                          F.when(near, F.col("_last.name")).alias("cause"))
