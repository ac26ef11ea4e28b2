"""Pack documents into fixed-length training sequences with little padding.

Documents are tokenized and closed with an end token.  One longer than a sequence is cut
into pieces of full length, of which only the first may be shorter.  Pieces longer than a
third of a sequence fit at most twice into one, so they are matched in pairs, each with the
longest partner that fits; shorter pieces then go to the tightest gap that holds them.

Lengths are small integers, so the packing is decided on counts per length: the plan has a
size that depends on the sequence length alone, whatever the number of documents, and every
piece finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tokenizing import byte_encoder
from strata.session import new_location
from strata.sources.tables import read_table

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
def cut(n_tokens: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Start and length of each piece of a document; only the first may be short."""
    first = (n_tokens - 1) % capacity + 1
    yield 0, first
    for start in range(first, n_tokens, capacity):
        yield start, capacity


def document_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """One row per piece of each document: its place in the document and the CRC-32 of its ids.

    A null text counts as empty and gives one piece that holds the end token alone.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = byte_encoder(tokenizer_file, special=True), end_id.to_bytes(4, "little")
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.encode(text or "") + end
                out += [(doc_id, k, start, length, zlib.crc32(ids[4 * start: 4 * (start + length)]))
                        for k, (start, length) in enumerate(cut(len(ids) // 4, capacity))]
            columns = list(zip(*out)) or [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                  names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for pieces, given how many there are of each length.

    Returns rows (length, first rank, end rank, first sequence, offset): the piece of that
    length with rank r lies at the offset in sequence ``first sequence + r - first rank``.
    """
    left = {n: c for n, c in counts.items() if c}
    used, plan, sequences = dict.fromkeys(left, 0), [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}  # free space: runs (first sequence, number)
    sizes: list[int] = []

    def place(length: int, number: int, sequence: int, offset: int) -> None:
        plan.append((length, used[length], used[length] + number, sequence, offset))
        used[length] += number
        left[length] -= number
        if not left[length]:
            del left[length]

    def free(space: int, sequence: int, number: int) -> None:
        if space and number:
            if space not in gaps:
                gaps[space] = []
                insort(sizes, space)
            gaps[space].append((sequence, number))

    while large := [n for n in left if 3 * n > capacity]:
        length = max(large)
        partner = max((n for n in large if n <= capacity - length and (n != length or left[n] > 1)), default=0)
        number = left[length] // 2 if partner == length else min(left[length], left.get(partner, left[length]))
        place(length, number, sequences, 0)
        if partner:
            place(partner, number, sequences, length)
        free(capacity - length - partner, sequences, number)
        sequences += number

    while left:
        length = max(left)
        at = bisect_left(sizes, length)
        if at == len(sizes):
            number = -(-left[length] // (capacity // length))
            free(capacity, sequences, number)
            sequences += number
            continue
        space = sizes[at]
        sequence, number = gaps[space].pop()
        if not gaps[space]:
            del gaps[space]
            sizes.pop(at)
        taken = min(number, left[length])
        free(space, sequence + taken, number - taken)
        place(length, taken, sequence, capacity - space)
        free(space - length, sequence, taken)
    return plan


def pack_pieces(spark: SparkSession, pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``capacity``.

    The rows are written once with the number of their task, so ranks are counted within
    tasks and moved up by the counts of the tasks before; no length gathers in one place.
    """
    path = new_location(spark, "pieces")
    pieces.withColumn("task", F.spark_partition_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    counts = stored.groupBy("task", "length").count()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    totals = {r["length"]: r["count"] for r in stored.groupBy("length").count().collect()}
    plan = spark.createDataFrame(packing_plan(totals, capacity),
                                 "length long, first_rank long, end_rank long, first_sequence long, offset long")
    within = Window.partitionBy("task", "length").orderBy("doc_id", "piece")
    ranked = (stored.withColumn("rank", F.row_number().over(within) - 1)
              .join(counts, ["task", "length"]).withColumn("rank", F.col("rank") + F.col("before")))
    spot = F.broadcast(plan.withColumnRenamed("length", "planned"))  # its size depends on capacity alone
    return (ranked.join(spot, (F.col("length") == F.col("planned")) & (F.col("rank") >= F.col("first_rank"))
                        & (F.col("rank") < F.col("end_rank")))
            .withColumn("sequence_id", F.col("first_sequence") + F.col("rank") - F.col("first_rank"))
            .select(*pieces.columns, "sequence_id", "offset"))


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_file: str | None = None,
                   end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Pack documents (doc_id, text) into sequences of at most ``capacity`` tokens.

    One row per piece with its place in the document and in a sequence.  Every input row is
    packed, repeated rows and rows without an id too; an empty table gives no rows.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_pieces(spark, document_pieces(docs, file, end_id, capacity), capacity)


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(spark, read_table(spark, folder, "documents"))
