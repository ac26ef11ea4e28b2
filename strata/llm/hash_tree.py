"""A hash tree over a dataset: one root digest for all documents, and a short proof for each.

The documents of a source, in order of their id, are the leaves of a tree in which up to
``FANOUT`` consecutive nodes share a parent.  The tops of the sources are in turn the leaves of
a last tree, whose top is the root of the dataset.

A node is labelled with the interval of leaf ranks that it covers, ``low`` up to ``high``.
Labels replace pointers: the parent of a node is the one of the next level whose interval
contains its own, and its siblings are what the parent's interval covers besides.  Nodes are
narrow rows, so no step holds more than one parent's children together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import new_location

FANOUT = 16
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest_of(columns: list[Column]) -> Column:
    """SHA-256, as lower-case hex digits, of the columns one after the other."""
    return F.sha2(F.concat(*columns), 256)


def record_digest(columns: list[Column]) -> Column:
    """Digest of a record: ``-`` for a null, else the value's length in UTF-8 bytes, ``:`` and the value."""
    texts = [c.cast("string") for c in columns]
    return digest_of([F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _joined(children: Column) -> Column:
    return F.array_join(F.transform(children, lambda c: c["digest"]), "")


def _ranked(spark: SparkSession, leaves: DataFrame, folder: str) -> DataFrame:
    """Add ``low`` and ``high``, a leaf's rank in its tree and the next one, and the tree's ``size``.

    The leaves are written in order over many files.  Ranks are counted within a file and moved
    up by the files before, so a tree with most of the leaves is as well spread as many small ones.
    """
    (leaves.repartitionByRange("tree", "place").sortWithinPartitions("tree", "place", "digest")
     .withColumn("row_no", F.monotonically_increasing_id()).write.parquet(folder))
    stored = spark.read.parquet(folder).withColumn("file_no", F.shiftright("row_no", 33))
    trees = Window.partitionBy("tree")
    files = stored.groupBy("tree", "file_no").agg(F.min("row_no").alias("first"), F.count("*").alias("n"))
    files = files.select("tree", "file_no", F.sum("n").over(trees).alias("size"),
                         (F.sum("n").over(trees.orderBy("file_no")) - F.col("n") - F.col("first")).alias("move"))
    ranked = stored.join(files, ["tree", "file_no"]).withColumn("low", F.col("row_no") + F.col("move"))
    return ranked.withColumn("high", F.col("low") + 1).drop("file_no", "row_no", "move")


def _levels(spark: SparkSession, leaves: DataFrame, folder: str) -> list[DataFrame]:
    """The nodes of each level, leaves first.  Inner nodes hold their ``children``, at most FANOUT."""
    levels = [_ranked(spark, leaves, f"{folder}/0")]
    size = levels[0].agg(F.max("size")).first()[0] or 0
    while FANOUT ** len(levels) < FANOUT * size and size > 1:
        run = F.floor(F.col("low") / FANOUT ** len(levels)).alias("run")
        nodes = (levels[-1].where("high - low < size").groupBy("tree", "size", run)
                 .agg(F.array_sort(F.collect_list(F.struct("low", "high", "digest"))).alias("children")))
        path = f"{folder}/{len(levels)}"
        nodes.select("tree", "size", F.get("children", F.lit(0))["low"].alias("low"), F.array_max("children.high").alias("high"),
                     "children", digest_of([_joined(F.col("children"))]).alias("digest")).write.parquet(path)
        levels.append(spark.read.parquet(path))
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """(tree, digest) of the node that covers each whole tree."""
    found = [nodes.where("high - low = size").select("tree", "digest") for nodes in levels]
    tops = found[0]
    for more in found[1:]:
        tops = tops.union(more)
    return tops


def _with_paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with ``path``, their siblings from level to level, and the columns of ``above``.

    ``above`` has one row per tree with the ``path`` from its top on.  Each level takes the path
    of its parents, found by their intervals, and puts its own siblings before it.
    """
    carried = [c for c in above.columns if c not in ("tree", "path")]
    parents = None
    for level, nodes in reversed(list(enumerate(levels))):
        top = nodes.where("high - low = size").join(above, "tree")
        if parents is not None:
            run = F.floor(F.col("low") / FANOUT ** (level + 1))
            holders = parents.select("tree", F.floor(F.col("low") / FANOUT ** (level + 1)).alias("run"), F.col("low").alias("from"),
                                     F.col("high").alias("to"), F.col("children").alias("family"), "path", *carried)
            inner = (nodes.where("high - low < size").withColumn("run", run).join(holders, ["tree", "run"])
                     .where("from <= low AND high <= to"))
            before = _joined(F.filter("family", lambda c: c["high"] <= F.col("low")))
            after = _joined(F.filter("family", lambda c: c["low"] >= F.col("high")))
            siblings = F.array(F.struct(before.alias("before"), after.alias("after")))
            top = top.unionByName(inner.withColumn("path", F.concat(siblings, "path")).select(*top.columns))
        parents = top
    return parents


def document_proofs(spark: SparkSession, docs: DataFrame, leaf: Column | None = None, keep: list[str] | None = None) -> DataFrame:
    """(doc_id, leaf, subroot, root, path) and the columns ``keep`` of every document.

    ``leaf`` is the digest of a document, by default of its FIELDS; ``subroot`` is that of its source and ``root`` that of
    the dataset.  ``path`` lists, from the leaf's level to the root's, the digests before and
    after it, joined.  With it, :func:`folded` finds the root from one document alone.
    A null source is a source of its own, before all others.  Rows with the same id are ordered
    by their digests, and equal rows are leaves of their own.  An empty table has no root.
    """
    folder = new_location(spark, "hash-tree")
    leaf = record_digest([F.col(c) for c in FIELDS]) if leaf is None else leaf
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), F.col("doc_id").alias("place"),
                         leaf.alias("digest"), F.struct("doc_id", *(keep or [])).alias("document"))
    sources = _levels(spark, leaves, f"{folder}/documents")
    tops = _tops(sources).select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest")
    dataset = _levels(spark, tops, f"{folder}/sources")
    no_path = F.array().cast("array<struct<before:string,after:string>>")
    root = _tops(dataset).select("tree", F.col("digest").alias("root"), no_path.alias("path"))
    subroots = _with_paths(dataset, root).select(F.col("place").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    return _with_paths(sources, subroots).select("document.*", F.col("digest").alias("leaf"), "subroot", "root", "path")


def siblings_digest(path: Column) -> Column:
    """One digest of all digests in a path, from the leaf's level to the root's."""
    return digest_of([F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), "")])


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, leaf, lambda digest, s: digest_of([s["before"], digest, s["after"]]))
