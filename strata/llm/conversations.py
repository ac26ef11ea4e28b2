"""Repair the structure of conversations at the least cost.

A well-formed conversation is empty, or an optional system turn followed by exchanges, each a
user turn and an assistant turn.  Every row is kept, given another role or deleted, and missing
turns are inserted.  The cheapest repair is found as a lightest derivation (Knuth): the items
are "so many rows are dealt with, and the last turn kept is of this role", and each edit deduces
one item from another at a cost.

Long conversations are cut into runs of at most RUN rows that are solved apart, for each role
that may come before them.  Only the solutions of a conversation's runs, a few characters for
each row, come together in one place; its texts don't.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import new_location

RUN_BITS = 8
RUN = 1 << RUN_BITS
SPACE = " \t\n\x0b\x0c\r"
START, END = "", ("", "a")  # the last role kept: none yet; those that a conversation may end with
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}

# Edits: Delete, Insert a user or (J) an assistant turn, Keep, Rerole to user or (S) to assistant.
# Two repairs that differ first in I and J, or R and S, can't be at the same point, so the order
# of these letters is that of the four kinds of edit.
DELETE, INSERT, KEEP, REROLE = "D", {"u": "I", "a": "J"}, "K", {"u": "R", "a": "S"}
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt."


def lightest_derivations(axiom, deduce: Callable, goals: set) -> dict:
    """Knuth's algorithm: the least (cost, audit) of each item up to the last of ``goals``.

    ``deduce(item)`` yields (cost, letter, item) for each edit.  An edit never lessens a weight
    and keeps the order of weights, so an item is final when it leaves the agenda.
    """
    final, agenda = {}, [((0, ""), axiom)]
    while agenda and not goals <= final.keys():
        weight, item = heapq.heappop(agenda)
        if item in final:
            continue
        final[item] = weight
        for cost, letter, result in deduce(item):
            if result not in final:
                heapq.heappush(agenda, ((weight[0] + cost, weight[1] + letter), result))
    return final


@functools.lru_cache(maxsize=50_000)
def solve_run(codes: str) -> dict[tuple[str, str], tuple[int, str]]:
    """For each (role before, last role kept), the cheapest edits of a run of rows.

    ``codes`` has two characters per row: the role's initial, and the row's fault.
    """
    rows = len(codes) // 2

    def deduce(item):
        done, last = item
        for role in FOLLOWS[last].strip("s"):
            yield INSERT_COST, INSERT[role], (done, role)
        if done == rows:
            return
        initial, fault = codes[2 * done], codes[2 * done + 1]
        yield DELETE_COST, DELETE, (done + 1, last)
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            if initial in FOLLOWS[last]:
                yield extra, KEEP, (done + 1, initial)
            for role in FOLLOWS[last].strip("s"):
                yield extra + REROLE_COST, REROLE[role], (done + 1, role)

    solved = {}
    for before in FOLLOWS:
        final = lightest_derivations((0, before), deduce, {(rows, last) for last in FOLLOWS if last or not before})
        solved |= {(before, last): weight for (done, last), weight in final.items() if done == rows}
    return solved


def _chained(first: dict, second: dict) -> dict:
    """The solutions of two neighbouring runs taken as one."""
    return {(a, c): min((first[a, b][0] + second[b, c][0], first[a, b][1] + second[b, c][1])
                        for b in FOLLOWS if (a, b) in first and (b, c) in second)
            for a in FOLLOWS for c in FOLLOWS if any((a, b) in first and (b, c) in second for b in FOLLOWS)}


def repair(runs: list[str]) -> tuple[int, str]:
    """The cost and the edits of the cheapest repair of one conversation, given in runs of codes."""
    solved = [solve_run(codes) for codes in runs]
    while len(solved) > 1:
        solved = [_chained(*pair) if len(pair) == 2 else pair[0] for pair in (solved[i:i + 2] for i in range(0, len(solved), 2))]
    return min(solved[0][START, last] for last in END if (START, last) in solved[0])


def _repairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair conversations whose runs follow each other."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conversation, group in groupby(rows, key=lambda row: row[0]):
        _, firsts, runs = zip(*group)
        cost, edits = repair(list(runs))
        letters = np.frombuffer(edits.encode(), np.uint8)
        after = np.flatnonzero((letters != ord("I")) & (letters != ord("J"))) + 1  # where the edit of each row ends
        ends = after[np.cumsum([len(codes) // 2 for codes in runs]) - 1].tolist()
        ends[-1] = len(edits)
        initials = "".join(codes[::2] for codes in runs)
        illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))
        one = [0] * (len(runs) - 1)
        yield pa.record_batch([pa.array([conversation] * len(runs)), pa.array(firsts), pa.array([edits[a:b] for a, b in zip([0, *ends], ends)]),
                               pa.array([cost, *one]), pa.array([illegal, *one])], names=["conv_id", "first", "edits", "cost", "illegal"])


def _stored_in_order(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """The rows in files that follow each other, by conversation and turn, with their number.

    A conversation with many rows spreads over several files.
    """
    path, text = new_location(spark, "conversations"), F.coalesce("text", F.lit(""))
    (rows.where("conv_id IS NOT NULL").select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
     .repartitionByRange("conv_id", "turn", "role", F.xxhash64("text")).sortWithinPartitions("conv_id", "turn", "role", F.xxhash64("text"), "text")
     .withColumn("row_no", F.monotonically_increasing_id()).write.parquet(path))
    return spark.read.parquet(path)


def _faulty(stored: DataFrame) -> DataFrame:
    """(conv_id, row_no, initial, fault) of every row; the first fault that applies counts."""
    shown = F.rtrim("text", F.lit(SPACE))
    facts = stored.select("conv_id", "row_no", "role", F.md5("text").alias("digest"), (shown == "").alias("blank"),
                          (~F.right(shown, F.lit(1)).isin(*".!?")).alias("truncated"))
    same = ["conv_id", "role", "digest"]
    copied = facts.groupBy(*same).agg(F.min("row_no").alias("original"), F.count("*").alias("copies")).where("copies > 1")
    initial = F.left("role", F.lit(1))
    return facts.join(copied, same, "left").select(
        "conv_id", "row_no", F.when(initial.isin(*"sua"), initial).otherwise("-").alias("initial"),
        F.when(F.col("blank"), BLANK).when(F.col("row_no") > F.col("original"), DUPLICATE).when(F.col("truncated"), TRUNCATED)
        .otherwise(SOUND).alias("fault"))


def repair_conversations(spark: SparkSession, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair conversations (conv_id, turn, role, text); returns the repaired turns and a report.

    A turn has ``conv_id``, ``position`` (its order; not without gaps), ``role``, ``text`` and the
    ``edit`` that made it.  The report has a row per conversation: ``gaps`` (turn numbers missing
    between the first and the last), the number of ``blank``, ``duplicate`` and ``truncated`` rows,
    each counted for its first fault, of ``illegal`` neighbours, and the ``cost`` and ``audit`` of
    the repair: the initials of all edits in order, the first in the alphabet among equally cheap.

    Rows are taken by turn, those without a number first; rows of one turn follow in a fixed order.  A null role or text counts
    as empty.  Of rows with the same role and text the first stays.  Rows without a conversation are left out.
    """
    stored = _stored_in_order(spark, rows)
    path = new_location(spark, "conversation-runs")
    codes = F.transform(F.array_sort(F.collect_list(F.struct("row_no", "initial", "fault"))), lambda r: F.concat(r["initial"], r["fault"]))
    (_faulty(stored).groupBy("conv_id", F.shiftright("row_no", RUN_BITS).alias("run"))
     .agg(F.min("row_no").alias("first"), F.array_join(codes, "").alias("codes"),
          *[F.count_if(F.col("fault") == code).alias(name) for name, code in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))])
     .write.parquet(path))
    runs = spark.read.parquet(path)
    solved_path = new_location(spark, "conversation-edits")
    key = dict(stored.dtypes)["conv_id"]
    (runs.select("conv_id", "first", "codes").repartition("conv_id").sortWithinPartitions("conv_id", "first")
     .mapInArrow(_repairs, f"conv_id {key}, first long, edits string, cost long, illegal long").write.parquet(solved_path))
    solved = spark.read.parquet(solved_path)

    # The edits of a row: insertions before it, and what becomes of it; the last row's also those after it.
    edits = solved.select(F.col("conv_id").alias("of"), F.shiftright("first", RUN_BITS).alias("run"), "first",
                          F.split("edits", "(?<=[DKRS])(?![IJ]*$)").alias("edits"))
    row_edits = F.get("edits", (F.col("row_no") - F.col("first")).cast("int"))
    turns = (stored.join(edits, (F.col("conv_id") == F.col("of")) & (F.shiftright("row_no", RUN_BITS) == F.col("run")))
             .select("conv_id", "row_no", "role", "text", F.posexplode(F.split(row_edits, "")).alias("part", "edit")).where("edit != 'D'"))
    role = F.when(F.col("edit").isin("I", "R"), "user").when(F.col("edit").isin("J", "S"), "assistant").otherwise(F.col("role"))
    turns = turns.select("conv_id", F.struct("row_no", "part").alias("position"), role.alias("role"),
                         F.when(F.col("edit").isin("I", "J"), "").otherwise(F.col("text")).alias("text"), "edit")

    gaps = (stored.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
            .select("conv_id", F.coalesce("gaps", F.lit(0)).alias("gaps")))
    faults = runs.groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")])
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("first", "edits"))), lambda r: r["edits"]), "")
    repairs = solved.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
                                            F.translate(audit, "JS", "IR").alias("audit"))
    turns = turns.withColumn("edit", F.translate("edit", "JS", "IR"))
    return turns, gaps.join(faults, "conv_id").join(repairs, "conv_id")


def conversation_digests(turns: DataFrame, name: str = "sha256") -> DataFrame:
    """(conv_id, ``name``): SHA-256 of each conversation, its turns as ``role:text`` lines in order.

    The turns of a conversation stream through one task; none are held.
    """
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        for conversation, group in groupby(lines, key=lambda row: row[0]):
            total, gap = hashlib.sha256(), b""
            for _, line in group:
                total.update(gap + line.encode())
                gap = b"\n"
            yield pa.record_batch([pa.array([conversation]), pa.array([total.hexdigest()])], names=["conv_id", name])

    lines = turns.select("conv_id", F.concat("role", F.lit(":"), "text").alias("line"), "position")
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "line")
            .mapInArrow(digest, f"conv_id {dict(turns.dtypes)['conv_id']}, {name} string"))
