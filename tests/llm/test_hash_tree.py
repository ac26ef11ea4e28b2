"""The hash tree against one built by plain recursion."""

import hashlib
import random

from pyspark.sql import functions as F

from strata.llm.hash_tree import document_proofs, folded, siblings_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, digest string, path int, low int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:1] + row[1:5]])


def plain_tree(digests):
    """The top of a tree, and the siblings of each leaf from level to level."""
    siblings, covered = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        parents, covers = [], []
        for start in range(0, len(digests), 16):
            run, below = digests[start:start + 16], covered[start:start + 16]
            for place, leaves in enumerate(below):
                for i in leaves:
                    siblings[i].append((run[:place], run[place + 1:]))
            parents.append(sha(*run))
            covers.append([i for leaves in below for i in leaves])
        digests, covered = parents, covers
    return digests[0], siblings


def expected_proofs(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(leaf(row))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree(sources[name]) for name in names]
    root, above = plain_tree([top for top, _ in trees])
    return sorted((digest, top, root, sha(*[d for before, after in [*own, *more] for d in before + after]))
                  for name, (top, siblings), more in zip(names, trees, above) for digest, own in zip(sources[name], siblings))


def rows_of(sizes):
    texts, rng = [None, "", "é\n" * 9000, "Lumo tavi"], random.Random(3)
    rows, doc_id = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            doc_id += rng.randrange(1, 9)
            rows.append((doc_id, source, rng.choice([None, "aa"]), rng.choice([None, 5]), rng.choice(texts), "x", "x", 1, 2))
    return rows


def check(spark, rows):
    proofs = document_proofs(spark, spark.createDataFrame(rows[::-1], SCHEMA)).cache()
    got = proofs.select("leaf", "subroot", "root", siblings_digest(F.col("path"))).collect()
    assert sorted(tuple(r) for r in got) == expected_proofs(rows)
    assert proofs.where(folded(F.col("leaf"), F.col("path")) != F.col("root")).count() == 0
    changed = folded(F.sha2(F.lit("forged").cast("binary"), 256), F.col("path"))
    assert proofs.where(changed == F.col("root")).count() == 0


def test_sources_of_every_height(spark):
    check(spark, rows_of({None: 3, "": 1, "b": 16, "a": 17, "é": 270, "z": 2}))


def test_more_sources_than_a_node_has_children(spark):
    check(spark, rows_of({f"s{i}": 1 + i % 2 for i in range(20)}))


def test_single_repeated_and_no_documents(spark):
    check(spark, [(1, "a", None, None, "only", "x", "x", 1, 2)])
    check(spark, [(1, "a", None, None, "same", "x", "x", 1, 2)] * 18)
    assert document_proofs(spark, spark.createDataFrame([], SCHEMA)).count() == 0
