"""A seeded running word counter that forgets idle words, as a stateful stream operator.

A word's count starts from its seed at the seed instant and is forgotten whenever more
than ``idle_ms`` passes between two of its occurrences in arrival-time order.  Each word
keeps its sessions (runs of occurrences without such a gap) in its state, so lines that
arrive late or out of order still land in the right session.  Occurrences are merged into
such runs before the shuffle, so a frequent word sends a few rows per task.  Each touched
word emits its running total and last occurrence per micro-batch.  With ``idle_ms=None``
nothing is ever forgotten.  The state can be read back from the checkpoint with Spark's
state store reader.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

STATE_NAME = "sessions"
SESSION_SCHEMA = StructType([StructField("starts", ArrayType(LongType())), StructField("ends", ArrayType(LongType())),
                             StructField("counts", ArrayType(LongType()))])
OUTPUT_SCHEMA = "word string, total bigint, last_ms bigint"
RUN_SCHEMA = "word string, start bigint, end bigint, n bigint"


def run_combiner(idle_ms: int | None, held_rows: int = 500_000) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A function that merges a task's occurrences ``(word, start, end, n)`` into runs without
    a gap of more than ``idle_ms``.  A task holds about ``held_rows`` runs at most; beyond
    that it sends them on and starts anew, which splits runs but changes no session."""

    def merge(frames: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(frames, ignore_index=True)
        word = pd.factorize(rows["word"])[0]
        order = np.lexsort((rows["start"].to_numpy(), word))
        rows, word = rows.iloc[order], word[order]
        first = np.append(True, word[1:] != word[:-1])[:len(rows)]
        if idle_ms is not None and len(rows):
            reach = rows["end"].groupby(word).cummax().to_numpy()
            first[1:] |= rows["start"].to_numpy()[1:] - reach[:-1] > idle_ms
        runs = rows.groupby(np.cumsum(first), sort=False)
        return runs.agg({"word": "first", "start": "min", "end": "max", "n": "sum"})

    def combine(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for frame in frames:
            held.append(frame)
            size += len(frame)
            if size > held_rows:
                held = [merge(held)]
                size = len(held[0])
                if size > held_rows // 2:
                    yield held.pop()
                    size = 0
        if held:
            yield merge(held)

    return combine


def counter_processor(idle_ms: int | None) -> StatefulProcessor:
    """A processor keeping, per word, its sessions of occurrences split by gaps of more than
    ``idle_ms`` (never split when ``None``).  The running total is the count of the newest
    session: everything before a longer silence has been forgotten.  Seeds enter as a
    session at the seed instant.  Keeping sessions rather than one running count makes the
    result independent of the order in which lines arrive.  Built inside a function so the
    class travels to the Python workers with the job."""

    def merge_sessions(sessions: list[tuple[int, int, int]], idle_ms: int | None) -> list[tuple[int, int, int]]:
        """Join runs ``(start, end, count)`` of one word that no gap of more than ``idle_ms`` parts.

        A run arriving late can join a session, or bridge two, as well as start a new one.
        Without an idle limit everything is one session.
        """
        merged: list[list[int]] = []
        for start, end, count in sorted(sessions):
            if merged and (idle_ms is None or start - merged[-1][1] <= idle_ms):
                merged[-1][1] = max(merged[-1][1], end)
                merged[-1][2] += count
            else:
                merged.append([start, end, count])
        return [tuple(m) for m in merged]

    class SeededCounter(StatefulProcessor):
        """Sessions per word with an optional idle limit."""

        def __init__(self, idle_ms: int | None):
            self.idle_ms = idle_ms

        def init(self, handle: StatefulProcessorHandle) -> None:
            self.state = handle.getValueState(STATE_NAME, SESSION_SCHEMA)

        def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
            value = self.state.get()
            sessions = list(zip(value[0], value[1], value[2])) if value is not None else []
            for frame in rows:
                runs = zip(frame["start"].tolist(), frame["end"].tolist(), frame["n"].tolist())
                sessions = merge_sessions([*sessions, *runs], self.idle_ms)
            self.state.update(tuple(list(col) for col in zip(*sessions)))
            start, end, count = sessions[-1]
            yield pd.DataFrame({"word": [key[0]], "total": [count], "last_ms": [end]})

        def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
            row = initialState.iloc[0]
            self.state.update(([int(row["seed_ms"])], [int(row["seed_ms"])], [int(row["seed"])]))

        def close(self) -> None:
            pass

    return SeededCounter(idle_ms)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Start queries inside this block with the RocksDB state store, which stateful
    processors need; the session's own setting is restored afterwards (a started query
    keeps the provider it was started with, recorded in its checkpoint)."""
    before = spark.conf.get(PROVIDER_CONF, None)
    spark.conf.set(PROVIDER_CONF, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(PROVIDER_CONF)
        else:
            spark.conf.set(PROVIDER_CONF, before)


def seeded_counts(tokens: DataFrame, seeds: DataFrame, idle_ms: int | None) -> DataFrame:
    """Attach the counter to a token stream ``(word, arrived_at)``; ``seeds`` is a static
    DataFrame ``(word, seed, seed_ms)``."""
    at = F.unix_millis("arrived_at")
    occurrences = tokens.select("word", at.alias("start"), at.alias("end"), F.lit(1).cast("bigint").alias("n"))
    runs = occurrences.mapInPandas(run_combiner(idle_ms), RUN_SCHEMA)
    initial = seeds.select("word", "seed", "seed_ms").groupBy("word")
    return runs.groupBy("word").transformWithStateInPandas(
        counter_processor(idle_ms), OUTPUT_SCHEMA, "Update", "None", initialState=initial
    )


def read_counter_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """All live counter state of a query, read from its checkpoint: ``word, total``, the
    total being the count of the word's newest session (sessions are kept in time order)."""
    raw = spark.read.format("statestore").option("path", checkpoint).option("stateVarName", STATE_NAME).load()
    return raw.select(F.col("key.word").alias("word"), F.element_at(F.col("value.counts"), -1).alias("total"))
