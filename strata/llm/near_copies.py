"""Group documents whose sets of word 5-grams have a Jaccard similarity of 0.75 or more.

The documents' sets are the rows of a sparse matrix with a column per n-gram; the overlaps
of all pairs are its product with its own transpose.  Only a few entries of that product are
worked out:

* In any fixed order of n-grams, two sets this similar share one among the first quarter of
  each.  Only these are entered, block by block of columns.  The order goes by frequency, so
  passages that many documents quote come last and make few pairs.
* What comes before the first common n-gram isn't shared.  Entries keep their place in the
  order, and those too far behind for the sizes of a pair don't make that pair.
* Equal sets are one row.
* Shared entries are counted per pair, and pairs that can't reach the overlap that their
  sizes call for are dropped.  The rest are compared in full.
* Documents are first compared with one document per column, the same one in as many columns
  as possible, and then with one drawn for each column by itself.  After that only columns
  that still join different groups are multiplied out, and only between groups.  Large groups
  of copies so take a few comparisons a document, and no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.hashing import LOWER, mix, shingle_sets
from strata.session import new_location
from strata.sources.tables import read_table

PERCENT = 75
SLICE = 500_000  # characters that are hashed at a time
SENT = 4_000_000  # n-grams that are sent or counted together
COMMON = 8  # documents that make an n-gram common
RANKED = 2_000_000  # common n-grams that are ordered by frequency, the most frequent ones


def sliced_sets(batch: pa.RecordBatch) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """(ids, shingles, where each begins) for slices of a batch of (doc_id, text)."""
    ids, texts, size = [], [], 0
    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
        raw = (text.as_buffer().to_pybytes() if text.is_valid else b"").translate(LOWER)
        ids.append(doc_id)
        texts.append(raw)
        size += len(raw)
        if size > SLICE:
            yield ids, *shingle_sets(texts)
            ids, texts, size = [], [], 0
    if ids:
        yield ids, *shingle_sets(texts)


def digests(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A number for each set that tells it from others."""
    total = np.append(np.cumsum(grams * (grams >> np.uint64(7) | np.uint64(1)), dtype=np.uint64), np.uint64(0))
    return (total[first[1:] - 1] - total[first[:-1] - 1]).view(np.int64)  # index -1 holds 0


def profiles(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, digest) per row."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, grams, first in sliced_sets(batch):
                yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(np.diff(first), pa.int64()), pa.array(digests(grams, first))],
                                      names=["doc_id", "n_shingles", "digest"])

    return docs.mapInArrow(profile, "doc_id long, n_shingles long, digest long")


def common_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values that occur COMMON times or more, and how often; sorts ``values`` in place.

    Takes little memory besides ``values``, as most of them are rare and aren't counted.
    """
    values.sort()
    later = values[COMMON - 1:]
    common = np.unique(later[later == values[:len(later)]])
    return common, np.searchsorted(values, common, "right") - np.searchsorted(values, common)


def common_grams(docs: DataFrame, blocks: int) -> DataFrame:
    """(gram, level): the upper half of each common n-gram's hash and the logarithm of its frequency.

    All n-grams of all documents are counted.  They travel sorted, as differences, whose
    upper bytes are nearly all zero and compress away.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> pa.RecordBatch:
            halves = np.concatenate(held)
            held.clear()
            halves.sort()
            cuts = np.searchsorted(halves, -(-(np.arange(blocks + 1) << 32) // blocks))
            packed = [np.diff(halves[a:b], prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            return pa.record_batch([pa.array(range(blocks), pa.int32()), pa.array(packed, pa.binary())], names=["block", "halves"])

        held, size = [], 0
        for batch in batches:
            for _, grams, _ in sliced_sets(batch):
                held.append((grams >> np.uint64(32)).astype(np.uint32))
                size += len(grams)
                if size > SENT:
                    yield pieces()
                    size = 0
        if held:
            yield pieces()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for block, packed in zip(*[c.to_pylist() for c in batch.columns]):
                steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()
                held.setdefault(block, []).append(np.cumsum(steps, dtype=np.uint32))
        while held:
            common, number = common_values(np.concatenate(held.popitem()[1]))
            yield pa.record_batch([pa.array(common.astype(np.int64)), pa.array(np.log2(number).astype(np.int32))], names=["gram", "level"])

    return docs.mapInArrow(send, "block int, halves binary").repartition(blocks, "block").mapInArrow(count, "gram long, level int")


def frequency_order(spark: SparkSession, docs: DataFrame, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted common n-grams and their levels, RANKED at most.

    Any order finds all links, so leaving out the less frequent ones costs time alone.
    """
    path = new_location(spark, "common")
    common_grams(docs, blocks).write.parquet(path)
    common = spark.read.parquet(path)
    least, total = 64, 0
    for level, number in sorted(common.groupBy("level").count().collect(), reverse=True):
        total += number
        if total > RANKED:
            break
        least = level
    table = common.where(F.col("level") >= least).toPandas().sort_values("gram")
    return table["gram"].to_numpy(np.uint32), table["level"].to_numpy(np.uint8)


def entries(docs: DataFrame, common: tuple[np.ndarray, np.ndarray], blocks: int) -> DataFrame:
    """(gram, doc_id, n, place, hub, hub_n): the entries of columns that have two different sets
    or more, and the document that each column's others are compared with first.

    ``common`` lists n-grams that come last in the order, and their levels.  Entries travel as
    packed arrays, one row per block of columns and slice of documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def chosen(ids: list, grams: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams that are entered for a slice of documents, and a row (doc_id, digest, n and place) for each."""
        halves, levels = shared.value
        sizes, digest = np.diff(first), digests(grams, first)
        text = np.repeat(np.arange(len(ids)), sizes)
        if len(halves):
            own = (grams >> np.uint64(32)).astype(np.uint32)
            at = np.minimum(np.searchsorted(halves, own), len(halves) - 1)
            grams = grams[np.lexsort((np.where(halves[at] == own, levels[at], 0), text))]
        needed = sizes - (PERCENT * sizes + 99) // 100 + 1
        place = np.arange(len(grams)) - first[text]
        early = place < needed[text]
        grams, text, place = grams[early], text[early], place[early]
        return grams, np.stack([np.array(ids, np.int64)[text], digest[text], sizes[text] << 32 | place], axis=1)

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> pa.RecordBatch:
            grams, table = map(np.concatenate, zip(*held))
            held.clear()
            block = ((grams >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
            order = np.argsort(block, kind="stable")  # a document's entries stay together, which compresses well
            grams, table = grams[order], table[order]
            cuts = np.searchsorted(block[order], np.arange(blocks + 1, dtype=np.uint64))
            rows = [(b, grams[x:y].tobytes(), table[x:y].tobytes()) for b, (x, y) in enumerate(zip(cuts[:-1], cuts[1:])) if x < y]
            kinds = [pa.int32(), pa.binary(), pa.binary()]
            return pa.record_batch([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 3, kinds)], names=["block", "grams", "rows"])

        held, size = [], 0
        for batch in batches:
            for ids, grams, first in sliced_sets(batch):
                held.append(chosen(ids, grams, first))
                size += len(held[-1][0])
                if size > SENT // 16:
                    yield pieces()
                    size = 0
        if held:
            yield pieces()

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list[tuple[bytes, bytes]]] = {}
        for batch in batches:
            for block, grams, rows in zip(*[c.to_pylist() for c in batch.columns]):
                parts.setdefault(block, []).append((grams, rows))
        for held in parts.values():
            grams = np.frombuffer(b"".join(g for g, _ in held), np.uint64)
            order = np.argsort(grams, kind="stable")
            grams = grams[order]
            twin = np.zeros(len(grams) + 1, bool)
            twin[1:-1] = grams[1:] == grams[:-1]
            keep = twin[1:] | twin[:-1]
            rows = np.frombuffer(b"".join(r for _, r in held), np.int64).reshape(-1, 3)[order[keep]]
            grams = grams[keep]
            order = np.lexsort((rows[:, 0], rows[:, 1], rows[:, 2], grams))
            grams, rows = grams[order], rows[order]
            new = np.append(True, (grams[1:] != grams[:-1]) | (rows[1:, 1:] != rows[:-1, 1:]).any(axis=1))[:len(grams)]
            grams, rows = grams[new], rows[new]
            order = np.lexsort((mix(rows[:, 0].view(np.uint64)) if len(rows) else rows[:, 0], grams))
            grams, ids, sizes, places = grams[order], rows[order, 0], rows[order, 2] >> 32, rows[order, 2] & 0xFFFFFFFF
            first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[:len(grams)])
            number = np.diff(np.append(first, len(grams)))
            hub, keep = np.repeat(first, number), np.repeat(number > 1, number)
            yield pa.record_batch([pa.array(c[keep]) for c in (grams.view(np.int64), ids, sizes, places, ids[hub], sizes[hub])],
                                  names=["gram", "doc_id", "n", "place", "hub", "hub_n"])

    packed = docs.mapInArrow(enter, "block int, grams binary, rows binary")
    return packed.repartition(blocks, "block").mapInArrow(multiply, "gram long, doc_id long, n long, place long, hub long, hub_n long")


def within_reach() -> Column:
    """Whether the ``shared`` entries of a pair allow the overlap that its sizes ask for."""
    left = lambda n: F.ceil(F.col(n) * PERCENT / 100) - 1  # n-grams that weren't entered
    return (F.col("shared") + F.greatest(left("n_a"), left("n_b"))) * (100 + PERCENT) >= PERCENT * (F.col("n_a") + F.col("n_b"))


def plausible(pairs: DataFrame) -> DataFrame:
    """Distinct pairs (a, b), given once per shared entry, that have enough of them."""
    return (pairs.where(f"100 * least(n_a, n_b) >= {PERCENT} * greatest(n_a, n_b)")
            .groupBy("a", "b").agg(F.count("*").alias("shared"), F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b"))
            .where(within_reach()).select("a", "b"))


def similar(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough; only their documents' sets are built."""
    pairs = pairs.checkpoint()
    named = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = full_sets(docs.join(named, "doc_id", "left_semi"))
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("grams").alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("grams").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(shared * (100 + PERCENT) >= PERCENT * (F.size("x") + F.size("y"))).select("a", "b")


def full_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, grams): all n-gram hashes of each document."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, grams, first in sliced_sets(batch):
                yield pa.record_batch([pa.array(ids, pa.int64()), pa.ListArray.from_arrays(
                    pa.array(first, pa.int32()), pa.array(grams.view(np.int64)))], names=["doc_id", "grams"])

    return docs.select("doc_id", "text").mapInArrow(collect, "doc_id long, grams array<long>")


def open_columns(entered: DataFrame, links: DataFrame) -> DataFrame:
    """(gram, doc_id, n, place, component, other): entries of columns whose documents aren't yet
    in one group, and a document (doc_id, n, component) drawn from each column."""
    placed = entered.join(connected_components(links), F.col("doc_id") == F.col("id"), "left").select(
        "gram", "doc_id", "n", "place", F.coalesce("component", "doc_id").alias("component")).checkpoint()
    draw = F.struct(F.xxhash64("gram", "doc_id"), "doc_id", "n", "component")
    columns = (placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min(draw).alias("other"))
               .where("low < high").select("gram", "other"))
    return placed.join(columns, "gram").checkpoint()


def with_enough_shared(pairs: DataFrame, columns: DataFrame) -> DataFrame:
    """The pairs (a, b) of documents of different groups that share enough entries.

    Such documents share entries in open columns only.
    """
    lists = columns.groupBy("doc_id").agg(F.first("n").alias("n"), F.collect_set("gram").alias("grams"))
    for side in "ab":
        pairs = pairs.join(lists.select(*[F.col(c).alias(f"{c}_{side}") for c in ("n", "grams")], F.col("doc_id").alias(side)), side)
    return pairs.withColumn("shared", F.size(F.array_intersect("grams_a", "grams_b"))).where(within_reach()).select("a", "b")


def drawn_pairs(columns: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of each document and the one drawn from each of its open columns,
    where their groups differ and their shared entries are enough.

    Edited copies that differ too much from one member of their group are near others, and
    different columns draw different members.
    """
    pairs = (columns.where("component != other.component")
             .where(f"100 * least(n, other.n) >= {PERCENT} * greatest(n, other.n)")
             .select(F.least("doc_id", "other.doc_id").alias("a"), F.greatest("doc_id", "other.doc_id").alias("b")).distinct())
    return with_enough_shared(pairs, columns)


def remaining_pairs(columns: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of all documents of different groups that share enough entries.

    The smaller set of a pair has their first common n-gram among its first seventh, as the
    overlap is at least six sevenths of it.  Members of the drawn document's group, which may
    be most of a column, are compared with the others only.
    """
    enough = lambda left: F.col(left) * (100 + PERCENT) >= PERCENT * (F.col("a.n") + F.col("b.n"))
    columns = columns.withColumn("left", F.col("n") - F.col("place")).withColumn("drawn", F.expr("component = other.component"))
    early = columns.where(f"left * {100 + PERCENT} >= {2 * PERCENT} * n")
    meets = (F.expr("a.gram = b.gram AND a.component != b.component AND (a.n < b.n OR a.n = b.n AND a.doc_id < b.doc_id)")
             & enough("a.left") & enough("b.left"))
    pairs = [a.alias("a").join(b.alias("b"), meets).select(F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b"))
             for a, b in ((early.where("NOT drawn"), columns), (early.where("drawn"), columns.where("NOT drawn")))]
    return with_enough_shared(pairs[0].union(pairs[1]).distinct(), columns)


def group_near_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): one row per document of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links of similar documents reach.  Null and
    blank texts have an empty set and no links.  Rows without an id are left out, as nothing
    can name them; rows that repeat an id count as one document with the larger set's size
    and the links of all its rows.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    path = new_location(spark, "profiles")
    profiles(docs).write.parquet(path)
    rows = spark.read.parquet(path)
    blocks = 1 + (rows.agg(F.sum("n_shingles")).first()[0] or 0) // 2_000_000
    path = new_location(spark, "entries")
    entries(docs, frequency_order(spark, docs, 1 + blocks // 2), blocks).write.parquet(path)
    entered = spark.read.parquet(path)

    same = rows.where("n_shingles > 0").groupBy("n_shingles", "digest").agg(F.min("doc_id").alias("b"))
    links = rows.join(same, ["n_shingles", "digest"]).where("doc_id > b").select(F.col("doc_id").alias("a"), "b")

    pairs = plausible(entered.where("doc_id != hub").select(
        F.col("doc_id").alias("a"), F.col("hub").alias("b"), F.col("n").alias("n_a"), F.col("hub_n").alias("n_b")))
    links = links.union(similar(pairs, docs)).checkpoint()
    links = links.union(similar(drawn_pairs(open_columns(entered, links)), docs)).checkpoint()

    links = links.union(similar(remaining_pairs(open_columns(entered, links)), docs))
    groups = connected_components(links)
    return (rows.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
            .join(groups, F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies of every document."""
    return group_near_copies(spark, read_table(spark, folder, "documents"))
