"""Near copies among documents that quote the same passages."""

import random
import tracemalloc

import numpy as np

from strata.llm import near_copies


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_common_passages_lose_no_links_and_make_few_pairs(spark, monkeypatch):
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passages = [words(50) for _ in range(3)]
    texts = []
    for i in range(120):  # made-up texts: a quoted passage and 5 to 45 words of their own
        texts.append(passages[i % 3] + words(5 + i // 3))
        if i % 10 == 0:  # and a near copy of some
            texts.append([*texts[-1][:-2], "changed", "end"])
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]

    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]

    compared = []
    similar = near_copies.similar
    monkeypatch.setattr(near_copies, "similar", lambda pairs, docs: compared.append(pairs.count()) or similar(pairs, docs))
    got = near_copies.group_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group))
    assert len(set(group)) > 40
    assert sum(compared) < 10 * len(rows)


def test_common_values_are_found_in_little_memory():
    values = np.random.default_rng(3).integers(0, 200_000, 1_000_000).astype(np.uint32)
    every, number = np.unique(values, return_counts=True)
    values = np.concatenate([values, np.arange(1_000_000, 3_000_000, dtype=np.uint32)])  # rare ones
    tracemalloc.start()
    common, times = near_copies.common_values(values)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    often = number >= near_copies.COMMON
    assert (common == every[often]).all() and (times == number[often]).all()
    assert peak < values.nbytes
    assert [len(x) for x in near_copies.common_values(values[:3].copy())] == [0, 0]
