"""Find groups of embedding vectors that point almost the same way.

A neighbour graph is started by comparing vectors near the same pivots, then refined as in
NN-descent: neighbours of neighbours are compared, and each vector keeps its best.  Lists that
fill up with links are too short to count them, so they are enlarged to the vector's whole
group, compared block by block.  An audit compares some vectors with all others; while too many
links between groups turn up, a round with new pivots follows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.session import new_location
from strata.sources.tables import read_table

FLOOR = 0.7  # weaker neighbours lead to no links
BLOCK = 1024
LARGE = 100  # the audit draws vectors of groups above this size apart
DRAWN = 8192  # most vectors that one pass of the audit compares with all


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def by_blocks(groups: DataFrame, compare: Callable[..., Iterator[pa.RecordBatch]], schema: str, parts: int) -> DataFrame:
    """What ``compare`` gives for the vectors of each group (component, blocks, id, n, v).

    Groups are cut into ``blocks`` blocks and each pair of blocks is compared on its own, so a
    large group is spread over many tasks.  ``compare`` takes the ids, copies and vectors of
    one block and those of another, or None when the block is compared with itself.
    """
    placed = groups.withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
    spread = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "id", "n", "v")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        key = None

        def compared() -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(held).combine_chunks()
            own, ids, n = (rows.column(c).to_numpy() for c in ("own", "id", "n"))
            vectors = matrix(rows.column("v").chunk(0))
            first, second = ((ids[own == k], n[own == k], vectors[own == k]) for k in key[1:])
            return compare(first, None if key[1] == key[2] else second)

        for batch in batches:
            marks = np.stack([batch.column(c).to_numpy() for c in range(3)], axis=1)
            cuts = np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(marks)]):
                if a < b:
                    if key is not None and key != tuple(marks[a]):
                        yield from compared()
                        held = []
                    key = tuple(marks[a])
                    held.append(batch.slice(a, b - a))
        if held:
            yield from compared()

    return (spread.repartition(parts, "component", "i", "j").sortWithinPartitions("component", "i", "j")
            .mapInArrow(run, schema))


def pivot_edges(nodes: DataFrame, pivots: np.ndarray, parts: int, keep: int, near: int = 3) -> DataFrame:
    """(a, b, cosine): each vector's best neighbours among all those near the same pivots.

    Of a crowded pivot, each vector keeps its best neighbours in every block.
    """
    shared = nodes.sparkSession.sparkContext.broadcast(pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                count = min(near, len(shared.value))
                best = np.argpartition(-(matrix(batch.column(1)) @ shared.value.T), count - 1, axis=1)[:, :count]
                taken = batch.take(pa.array(np.repeat(np.arange(batch.num_rows), count)))
                yield pa.record_batch([pa.array(best.ravel()), *taken.columns], names=["component", "id", "v"])

    def best_of(ids: np.ndarray, others: np.ndarray, cosine: np.ndarray) -> pa.RecordBatch:
        count = min(keep, len(others))
        best = np.argpartition(-cosine, count - 1, axis=1)[:, :count]
        value = np.take_along_axis(cosine, best, axis=1)
        x, y = np.nonzero(value >= FLOOR)
        return pa.record_batch([pa.array(ids[x]), pa.array(others[best[x, y]]), pa.array(value[x, y])], names=["a", "b", "cosine"])

    def compare(first: tuple, second: tuple | None) -> Iterator[pa.RecordBatch]:
        ids, _, rows = first
        others, _, columns = second or first
        if len(ids) and len(others):
            cosine = rows @ columns.T
            if second is None:
                np.fill_diagonal(cosine, -1)
            else:
                yield best_of(others, ids, cosine.T)
            yield best_of(ids, others, cosine)

    placed = nodes.select("id", "v").mapInArrow(assign, "component long, id long, v array<double>")
    blocks = placed.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    return by_blocks(placed.join(F.broadcast(blocks), "component").withColumn("n", F.lit(1).cast("long")), compare, "a long, b long, cosine double", parts)


def measured(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) with their cosine, those below the floor left out."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cosine = np.einsum("ij,ij->i", matrix(batch.column(2)), matrix(batch.column(3)))
                out = pa.record_batch([batch.column(0), batch.column(1), pa.array(cosine)], names=["a", "b", "cosine"])
                yield out.filter(pa.array(cosine >= FLOOR))

    x, y = (nodes.select(F.col("id").alias(name), F.col("v").alias(f"v_{name}")) for name in "ab")
    return (pairs.join(x, "a").join(y, "b").select("a", "b", "v_a", "v_b")
            .mapInArrow(measure, "a long, b long, cosine double"))


def best_neighbours(edges: DataFrame, keep: int) -> DataFrame:
    """Each vector's ``keep`` best neighbours, edges taken both ways."""
    both = edges.union(edges.select("b", "a", "cosine")).groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), F.xxhash64("a", "b"))
    return both.withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep).drop("place")


def refined(edges: DataFrame, nodes: DataFrame, keep: int) -> DataFrame:
    """One round of NN-descent: neighbours of neighbours join the graph where they are near."""
    first = best_neighbours(edges, keep).select("a", F.col("b").alias("via"))
    pairs = (first.join(first.select(F.col("a").alias("via"), F.col("via").alias("b")), "via")
             .where("a < b").select("a", "b").distinct().join(edges.select("a", "b"), ["a", "b"], "left_anti"))
    return edges.union(measured(pairs, nodes))


def links_within(groups: DataFrame, threshold: float, parts: int) -> DataFrame:
    """(id, linked): copies of other vectors linked with each, counted over its whole group.

    ``groups`` has component, id, n (copies) and v.
    """
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 0")

    def count(first: tuple, second: tuple | None) -> Iterator[pa.RecordBatch]:
        ids, n, rows = first
        others, n_others, columns = second or first
        linked = rows @ columns.T >= threshold
        if second is None:
            np.fill_diagonal(linked, False)
        else:
            yield pa.record_batch([pa.array(others), pa.array(linked.T @ n)], names=["id", "linked"])
        yield pa.record_batch([pa.array(ids), pa.array(linked @ n_others)], names=["id", "linked"])

    return by_blocks(groups.join(blocks, "component"), count, "id long, linked long", parts).groupBy("id").agg(F.sum("linked").alias("linked"))


def missed_links(nodes: DataFrame, groups: DataFrame, threshold: float, queries: int, seed: int) -> tuple[DataFrame, float]:
    """Links that join different groups, found by comparing some vectors with all, and the recall.

    Vectors of large groups are drawn apart from all others.  Of either sort, vectors are drawn
    until ``queries`` with links are among them or none is left.  A vector's recall is the share
    of its links that stay within its group; the result is the lower average of the two sorts.
    """
    spark = nodes.sparkSession
    large = groups.groupBy("component").count().where(F.col("count") > LARGE).select("component", F.lit(True).alias("large"))
    placed = (nodes.select("id", "v").join(groups.join(large, "component", "left"), "id", "left")
              .select("id", "v", F.coalesce("component", "id").alias("component"), F.coalesce("large", F.lit(False)).alias("large"),
                      F.xxhash64("id", F.lit(seed)).alias("draw")).checkpoint())
    missed, reached = spark.createDataFrame([], "a long, b long"), 1.0
    for sort in (False, True):
        left, size, shares = placed.where(F.col("large") == sort), queries, []
        while len(shares) < queries:
            some = left.orderBy("draw").limit(min(size, DRAWN)).select("id", "component", "v", "draw").toPandas()
            if some.empty:
                break
            found = compared_with_all(placed, some["id"].to_numpy(), some["component"].to_numpy(), np.stack(some["v"].to_numpy()), threshold)
            counts = found.groupBy("b").agg(F.sum("links").alias("links"), F.count("a").alias("missed")).collect()
            shares += [1 - r["missed"] / r["links"] for r in counts]
            if any(r["missed"] for r in counts):
                missed = missed.union(found.where("a IS NOT NULL").select("a", "b"))
            left, size = left.where(F.col("draw") > int(some["draw"].max())), 2 * size
        reached = min(reached, float(np.mean(shares)) if shares else 1.0)
    return missed, reached


def compared_with_all(placed: DataFrame, ids: np.ndarray, components: np.ndarray, vectors: np.ndarray, threshold: float) -> DataFrame:
    """(a, b, links): links a-b of the given vectors b to other groups; rows without a count links of b."""
    shared = placed.sparkSession.sparkContext.broadcast((ids, components, vectors))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, components, vectors = shared.value
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            own, group, rows = batch.column(0).to_numpy(), batch.column(1).to_numpy(), matrix(batch.column(2))
            for c in range(0, len(ids) if len(own) else 0, BLOCK):
                x, y = np.nonzero(rows @ vectors[c:c + BLOCK].T >= threshold)
                y += c
                other = own[x] != ids[y]
                x, y = x[other], y[other]
                total += np.bincount(y, minlength=len(ids))
                apart = group[x] != components[y]
                yield pa.record_batch([pa.array(own[x[apart]]), pa.array(ids[y[apart]]), pa.array(np.zeros(apart.sum(), np.int64))],
                                      names=["a", "b", "links"])
        met = total > 0
        yield pa.record_batch([pa.nulls(met.sum(), pa.int64()), pa.array(ids[met]), pa.array(total[met])], names=["a", "b", "links"])

    return placed.select("id", "component", "v").mapInArrow(search, "a long, b long, links long").checkpoint()


def group_vectors(spark: SparkSession, vectors: DataFrame, threshold: float = 0.9, keep: int = 6,
                  recall: float = 0.99, queries: int = 500, rounds: int = 20) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each vec_id of ``vectors`` (vec_id, embedding).

    Vectors that are null, zero, or hold null or non-finite components link with nothing.
    Others link with vectors of their own length; each length is searched by itself.  Rows
    without an id are left out; rows that repeat an id count as one vector, the greatest.
    Should ``rounds`` rounds not reach the recall, the last audit compares all vectors, which
    finds every link between groups.
    """
    rows = (vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
            .groupBy("vec_id").agg(F.max("v").alias("v")))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    finite = F.coalesce(norm, F.lit(0.0))
    path = new_location(spark, "vectors")
    rows.withColumn("norm", F.when((finite > 0) & (finite < float("inf")), finite)).write.parquet(path)
    rows = spark.read.parquet(path)
    usable = rows.where("norm IS NOT NULL")
    lengths = usable.groupBy(F.size("v").alias("length")).count().where("count > 1").orderBy("length").collect()
    named = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")).limit(0)
    for found in lengths:
        named = named.union(linked_vectors(spark, usable.where(F.size("v") == found.length), threshold, keep, recall, queries, rounds))
    return (rows.select("vec_id").join(named, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def linked_vectors(spark: SparkSession, good: DataFrame, threshold: float, keep: int, recall: float, queries: int, rounds: int) -> DataFrame:
    """(vec_id, n_links, component_id) for usable vectors (vec_id, v, norm) of one length."""
    # Equal vectors are one node; the hash only groups them, and equality is checked by value.
    copies = good.groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"), F.first("norm").alias("norm"))
    path = new_location(spark, "nodes")
    copies.select("id", "n", F.transform("v", lambda x: x / F.col("norm")).alias("v"), F.col("v").alias("raw")).write.parquet(path)
    nodes = spark.read.parquet(path)
    number = nodes.count()
    parts = 2 + number // 2000
    edges, groups, more = None, None, None
    for seed in range(rounds):
        pivots = np.stack([r["v"] for r in nodes.orderBy(F.xxhash64("id", F.lit(-1 - seed))).limit(1 + int(number ** 0.5)).select("v").collect()])
        new = pivot_edges(nodes, pivots, parts, keep).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "cosine").distinct()
        edges = refined((edges.union(new).distinct() if edges else new).checkpoint(), nodes, keep).checkpoint()
        links = edges.where(F.col("cosine") >= threshold).select("a", "b")
        more = links.union(more) if more else links
        groups = connected_components(more)
        missed, reached = missed_links(nodes, groups, threshold, queries, seed)
        more = more.union(missed)
        if reached >= recall:
            break
    if reached < recall:
        missed, reached = missed_links(nodes, groups, threshold, number, rounds)
        more = more.union(missed)
    if reached < 1:
        groups = connected_components(more)
    members = groups.join(nodes.select("id", "n", "v"), "id")
    linked = links_within(members, threshold, parts)
    placed = nodes.select("id", "n", "raw").join(groups, "id", "left").join(linked, "id", "left")
    return good.join(placed, good["v"] == placed["raw"]).select(
        "vec_id", (F.col("n") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal vectors among all embeddings."""
    return group_vectors(spark, read_table(spark, folder, "embeddings"))
