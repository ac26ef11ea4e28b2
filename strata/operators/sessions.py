"""Gap-based sessions per key that stay balanced when one key holds much of the data.

Rows are range-partitioned on (key, time), so a hot key's history is cut into time slices
handled by different tasks.  Each task walks its sorted slice once and emits *fragments*
(runs with no gap over the limit).  A second, much smaller pass merges fragments that the
slicing cut apart, per key in time order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import shared_dir

_FRAGMENT_SCHEMA = "k string, frag_start bigint, frag_end bigint, n bigint, tag string"


def _fragments(gap: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_key = None
        open_end = None
        for pdf in batches:
            if pdf.empty:
                continue
            k = pdf["k"].to_numpy(dtype=object)
            t = pdf["t"].to_numpy(dtype=np.int64)
            new = np.ones(len(pdf), dtype=bool)
            new[1:] = (k[1:] != k[:-1]) | ((t[1:] - t[:-1]) > gap)
            cont = open_key is not None and k[0] == open_key and t[0] - open_end <= gap
            new[0] = not cont
            fid = np.cumsum(new)  # 0 marks rows that continue the fragment left open by the last batch
            frame = pd.DataFrame({"fid": fid, "k": k, "t": t, "tag": pdf["tag"].to_numpy(dtype=object)})
            stats = frame.groupby("fid", sort=True).agg(k=("k", "first"), frag_start=("t", "min"),
                                                        frag_end=("t", "max"), n=("t", "size"))
            tags = frame.drop_duplicates(["fid", "tag"])[["fid", "tag"]]
            out = tags.merge(stats, left_on="fid", right_index=True)
            first = ~out.duplicated("fid")
            out["n"] = np.where(first, out["n"], 0)
            open_key, open_end = k[-1], int(t[-1])
            yield out[["k", "frag_start", "frag_end", "n", "tag"]]
    return run


def _numbered(frags: DataFrame, gap: int) -> DataFrame:
    """Add ``_sid``, the number of the session that a key's fragment belongs to."""
    w = Window.partitionBy("k").orderBy("frag_start", "frag_end")
    prev_end = F.lag("frag_end").over(w)
    starts = F.when(prev_end.isNull() | ((F.col("frag_start") - prev_end) > gap), 1).otherwise(0)
    return frags.withColumn("_new", starts).withColumn(
        "_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )


def sessions(df: DataFrame, key: str, time: str, gap: int, tag: str | None = None,
             partitions: int | None = None) -> DataFrame:
    """Sessions of ``df`` per ``key``: a new session starts where the time since the key's
    previous row exceeds ``gap`` (a gap of exactly ``gap`` stays in the session).

    Returns ``key, session_start, session_end, events`` and, when ``tag`` names a column,
    ``kinds``: the number of distinct non-null tag values in the session.  Rows with a NULL
    key or time are ignored.
    """
    tag_col = F.col(tag).cast("string") if tag else F.lit(None).cast("string")
    rows = df.select(F.col(key).cast("string").alias("k"), F.col(time).cast("bigint").alias("t"), tag_col.alias("tag"))
    rows = rows.where(F.col("k").isNotNull() & F.col("t").isNotNull())
    # Range partitioning samples its input in a separate pass; checkpointing the narrow
    # (key, time, tag) projection keeps that pass from recomputing the upstream parse.
    shared_dir(df.sparkSession)
    rows = rows.checkpoint(eager=True)
    ranged = rows.repartitionByRange(partitions, "k", "t") if partitions else rows.repartitionByRange("k", "t")
    frags = ranged.sortWithinPartitions("k", "t").mapInPandas(_fragments(gap), _FRAGMENT_SCHEMA)
    numbered = _numbered(frags, gap)
    aggs = [F.min("frag_start").alias("session_start"), F.max("frag_end").alias("session_end"),
            F.sum("n").alias("events")]
    if tag:
        aggs.append(F.count_distinct("tag").alias("kinds"))
    return numbered.groupBy("k", "_sid").agg(*aggs).withColumnRenamed("k", key).drop("_sid")


def _advances(gap: int, steps: int):
    """For each fragment, the step reached at its end from each step that may be reached before it."""

    def advance(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch_no, pdf in enumerate(batches):
            k, t, step = pdf["k"].to_numpy(dtype=object), pdf["t"].to_numpy(np.int64), pdf["step"].to_numpy()
            if not len(k):
                continue
            starts = np.flatnonzero(np.r_[True, (k[1:] != k[:-1]) | (t[1:] - t[:-1] > gap)])
            ends = np.r_[starts[1:], len(k)]
            places = np.arange(len(k))
            # following[s][i]: where step s + 1 occurs next, from row i on
            following = [np.r_[np.minimum.accumulate(np.where(step == s + 1, places, len(k))[::-1])[::-1], len(k)] for s in range(steps)]
            reached = []
            for before in range(steps + 1):
                at, now = starts.copy(), np.full(len(starts), before)
                for s in range(before, steps):
                    at = following[s][at]
                    now[at < ends] = s + 1
                reached.append(now)
            yield pd.DataFrame({"k": k[starts], "frag_start": t[starts], "frag_end": t[ends - 1], "batch_no": batch_no, "reached": list(np.stack(reached, axis=1))})

    return advance


def session_steps(df: DataFrame, key: str, time: str, gap: int, name: str, steps: list[str], partitions: int | None = None) -> DataFrame:
    """``key, session_start, reached``: how many of ``steps`` each session takes in their order.

    Sessions are those of :func:`sessions`.  A step is a row whose ``name`` is that of the step, no
    earlier than the step before it; rows at the same time count as in order, and others may lie
    between.  A busy key's rows are read in slices by time: a slice says how far a session gets in
    it from each step, and these short answers are chained in order of time.
    """
    step = F.coalesce(F.array_position(F.array(*map(F.lit, steps)), F.col(name)), F.lit(0)).cast("int")
    rows = df.select(F.col(key).cast("string").alias("k"), F.col(time).cast("bigint").alias("t"), step.alias("step"))
    shared_dir(df.sparkSession)
    rows = rows.where("k IS NOT NULL AND t IS NOT NULL").checkpoint(eager=True)
    ranged = rows.repartitionByRange(partitions, "k", "t") if partitions else rows.repartitionByRange("k", "t")
    frags = ranged.sortWithinPartitions("k", "t", "step").mapInPandas(
        _advances(gap, len(steps)), "k string, frag_start bigint, frag_end bigint, batch_no int, reached array<int>")
    in_order = F.array_sort(F.collect_list(F.struct("frag_start", "frag_end", "batch_no", "reached")))
    reached = F.aggregate(in_order, F.lit(0), lambda before, part: F.get(part["reached"], before))
    return (_numbered(frags, gap).groupBy("k", "_sid").agg(F.min("frag_start").alias("session_start"), reached.alias("reached"))
            .withColumnRenamed("k", key).drop("_sid"))
