"""Find passages of benchmark items in documents, whole or slightly changed.

A random walk copies a passage word by word, staying on a word or moving on by a random bit
of that word.  Two passages a few edits apart fall back into step, so copies of near passages
agree in most places (CGK embedding of edit distance into Hamming distance).  Each of many
repetitions starts at another word of the item and hashes a few sampled places of its walk;
document windows as long as the item with the same hash are compared by exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.hashing import mix, word_hashes
from strata.sources.tables import read_table

GAP = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
STEPS = 10
SLICE = 4_000_000


def sampled_walk(words: np.ndarray, at: np.ndarray, end: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Hash of three sampled places of the walks from ``at`` that may not reach ``end``.

    One walk per row; ``seed`` (the repetition) fixes its random bits and sampled places.
    """
    key, place = np.zeros(len(at), np.uint64), at.copy()
    seed = mix(seed.astype(np.uint64) + np.uint64(1))
    first, second = 1 + seed % np.uint64(STEPS // 2), np.uint64(STEPS // 2) + (seed >> np.uint64(8)) % np.uint64(STEPS // 2)
    for step in range(STEPS):
        symbol = np.where(place < end, words[np.minimum(place, len(words) - 1)], np.uint64(0))
        taken = (step == 0) | (first == step) | (second == step)
        key = np.where(taken, mix(key + symbol), key)
        place += (mix(symbol + seed + np.uint64(step)) & np.uint64(1)).astype(np.int64)
    return key


def closest(item: np.ndarray, window: np.ndarray) -> tuple[int, int]:
    """Least number of word edits that turn the item into a part of the window, and that part's end."""
    steps = np.arange(len(window) + 1)
    row = np.zeros(len(window) + 1, int)
    for i, word in enumerate(item, 1):
        new = np.minimum(row + 1, np.append(i, row[:-1] + (window != word)))
        row = np.minimum.accumulate(new - steps) + steps
    end = int(row.argmin())
    return int(row[end]), end


class LeakFinder:
    """Looks up passages of some items (id, text) in texts.

    A passage may differ by ``edits`` of the item's words at most; one of an item under ``least``
    words must be the same.
    """

    def __init__(self, items: list[tuple[int, str]], edits: float = 0.25, least: int = 6, repetitions: int = 10):
        self.edits, self.least = edits, least
        words, first = word_hashes([(text or "").lower().encode() for _, text in items], GAP)
        bounds = [(a, b) for a, b in zip(first[:-1], first[1:])]
        self.items = [(item_id, words[a:b]) for (item_id, _), (a, b) in zip(items, bounds)]
        found, at, count = np.unique(words, return_inverse=True, return_counts=True)
        starts = []
        for i, (a, b) in enumerate(bounds):
            if b > a:  # walks start at the item's rarest words, which few windows have
                rare = np.lexsort((mix(np.arange(b - a, dtype=np.uint64)), count[at[a:b]]))[:repetitions]
                starts += [(i, a, b, offset, repetition) for repetition, offset in enumerate(rare)]
        self.item, a, b, self.offset, self.repetition = np.array(starts, np.int64).reshape(-1, 5).T
        self.length = b - a
        self.anchor = words[a + self.offset] if starts else np.empty(0, np.uint64)
        self.key = sampled_walk(words, a + self.offset, b, self.repetition) if starts else self.anchor
        order = np.argsort(self.anchor, kind="stable")
        for name in ("item", "offset", "repetition", "length", "anchor", "key"):
            setattr(self, name, getattr(self, name)[order])
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.anchor & np.uint64(0xFFFFF)] = True

    def search(self, texts: list[str | None], shortest: int = 1) -> list[tuple[int, int, int, int, int]]:
        """(text index, item id, first word, number of words, edits) of each passage found of items
        with ``shortest`` words or more."""
        words, first = word_hashes([(text or "").lower().encode() for text in texts], GAP)
        place = np.flatnonzero(self.seen[words & np.uint64(0xFFFFF)])
        low, high = (np.searchsorted(self.anchor, words[place], side) for side in ("left", "right"))
        number = high - low
        entry = np.repeat(low - np.cumsum(number) + number, number) + np.arange(number.sum())
        place = np.repeat(place, number)
        text = np.searchsorted(first, place, "right") - 1
        start = place - self.offset[entry]
        end = np.minimum(start + self.length[entry], first[text + 1])
        same = sampled_walk(words, place, end, self.repetition[entry]) == self.key[entry] if len(place) else slice(0)
        tried, passages = set(), set()
        for i, k, s in sorted(zip(text[same].tolist(), self.item[entry[same]].tolist(), start[same].tolist())):
            item_id, item = self.items[k]
            slack = int(self.edits * len(item)) if len(item) >= self.least else 0
            if (i, k, s) in tried or len(item) < shortest:
                continue
            tried.update((i, k, s + d) for d in range(-(slack // 2), slack // 2 + 1))
            low, high = max(s - slack, first[i]), min(s + len(item) + slack, first[i + 1])
            missing = len(item) - (item[:, None] == words[low:high]).any(axis=1).sum()  # each costs an edit
            edits, end = closest(item, words[low:high]) if missing <= slack else (missing, 0)
            if edits <= slack:
                size = closest(item[::-1], words[low:low + end][::-1])[1]
                passages.add((i, item_id, int(low + end - size - first[i]), size, edits))
        return sorted(passages, key=lambda p: (p[0], p[2], str(p[1])))


def finders(benchmark: DataFrame, block: int = 20_000) -> Iterator:
    """Shared finders for blocks of about ``block`` items, so that each fits into every task."""
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    blocks = 1 + items.count() // block
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(LeakFinder([tuple(r) for r in part]))


def slices(texts: list[str | None]) -> Iterator[tuple[int, list[str | None]]]:
    """Runs of texts of a few megabytes, with the index of the first."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size > SLICE or i == len(texts) - 1:
            yield start, texts[start: i + 1]
            start, size = i + 1, 0


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, edits): benchmark passages in documents.

    Null and empty texts hold none.  Repeated rows repeat their passages.
    """

    def search(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0).to_pylist()
                rows = [(ids[start + i], *rest) for start, texts in slices(batch.column(1).to_pylist())
                        for i, *rest in shared.value.search(texts)]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in list(zip(*rows)) or [()] * 5],
                                      names=["doc_id", "item_id", "first_word", "n_words", "edits"])
        return run

    narrow = docs.select(F.col("doc_id").cast("long"), "text")
    found = [narrow.mapInArrow(search(shared), "doc_id long, item_id long, first_word long, n_words long, edits long")
             for shared in finders(benchmark)]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def without_leaks(docs: DataFrame, benchmark: DataFrame, shortest: int = 3) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark passage, unchanged.

    Items under ``shortest`` words are ordinary speech and drop nothing.
    """

    def clean(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for start, texts in slices(batch.column("text").to_pylist()):
                    keep[[start + hit[0] for hit in shared.value.search(texts, shortest)]] = False
                yield batch.filter(pa.array(keep))
        return run

    for shared in finders(benchmark):
        docs = docs.mapInArrow(clean(shared), docs.schema)
    return docs


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
