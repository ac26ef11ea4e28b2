"""Score texts with a class-based bigram model.

The probability of a word is that of its class after the class of the word before, times that
of the word within its class.  Exchange clustering finds the classes on all training texts:

* Each frequent word is a unit of its own.  All other words, also those of texts to come, are
  units by their last two bytes.  So the tables that tasks share have a fixed size.
* In each round Spark counts, over all training texts, the classes before and after each unit.
  Then one unit at a time moves to the class that makes the texts likeliest.

Words are numbered within slices of documents.  Each slice's distinct words travel to the
block that counts them, and the counts travel back, so no task needs the whole vocabulary.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.hashing import LOWER, SPACE, word_hashes
from strata.llm.languages import held_out_part
from strata.session import new_location
from strata.sources.tables import read_table

CLASSES = 64
END = np.uint64(0x5EED0FE2D0C5)  # the token that closes every text
END_CLASS = CLASSES
SIZE = CLASSES + 1
FREQUENT, ENDINGS = 8192, 4096
END_UNIT = FREQUENT + ENDINGS
UNITS = END_UNIT + 1
SLICE = 4_000_000
PARTS = 32  # in which tables of counts are added up


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes], np.ndarray]]:
    """(ids, lower-case texts, held out) of about SLICE bytes each, from (doc_id, text, held_out)."""
    for batch in batches:
        ids, held, texts, first, size = batch.column(0).to_pylist(), batch.column(2).to_pylist(), [], 0, 0
        for i, text in enumerate(batch.column(1), 1):
            texts.append((text.as_buffer().to_pybytes() if text.is_valid else b"").translate(LOWER))
            size += len(texts[-1])
            if size > SLICE or i == len(ids):
                yield ids[first:i], texts, np.array(held[first:i], bool)
                texts, first, size = [], i, 0


def endings(texts: list[bytes]) -> np.ndarray:
    """A number below ENDINGS for the last two bytes of each word."""
    data = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    gap = SPACE[data]
    last = np.flatnonzero(~gap[:-1] & gap[1:])
    return (np.where(gap[last - 1], 0, data[last - 1]).astype(np.int64) * 61 + data[last]) % ENDINGS


def frequent_words(docs: DataFrame) -> np.ndarray:
    """Hashes of the most frequent words, from the most frequent ones of every slice of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, raw, _ in slices(batches):
            words, number = np.unique(word_hashes(raw)[0], return_counts=True)
            top = np.argsort(-number, kind="stable")[:FREQUENT]
            yield pa.record_batch([pa.array(words[top].view(np.int64)), pa.array(number[top])], names=["word", "n"])

    words = docs.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return words.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()["word"].to_numpy(np.int64).view(np.uint64)


def packed(values: np.ndarray) -> bytes:
    """Integers as compressed bytes, those of the same weight side by side."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), "zstd", asbytes=True)


def unpacked(x: bytes, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(pa.CompressedInputStream(pa.BufferReader(x), "zstd").read(), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def in_parts(table: np.ndarray) -> pa.RecordBatch:
    """Rows (part, x) of a table of counts."""
    return pa.record_batch([pa.array(range(PARTS), pa.int32()), pa.array([packed(x) for x in np.array_split(table.ravel(), PARTS)], pa.binary())],
                           names=["part", "x"])


def summed(tables: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """The sum of all tables of counts in ``tables`` (part, x)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, x in zip(*[c.to_pylist() for c in batch.columns]):
                total[part] = total.get(part, 0) + unpacked(x)
        for part, table in total.items():
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([packed(table)], pa.binary())], names=["part", "x"])

    rows = tables.repartition(PARTS, "part").mapInArrow(add, "part int, x binary").collect()
    found = [unpacked(r["x"]) for r in sorted(rows, key=lambda r: r["part"])]
    return np.concatenate(found).reshape(shape) if found else np.zeros(shape, np.int64)


def word_units(x: bytes, y: bytes, units: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, missing ids, held out, numbers of tokens), word numbers and the unit of each word of a slice."""
    return np.frombuffer(x, np.int64).reshape(4, -1), unpacked(y, np.uint32), np.frombuffer(units, np.uint16)


def neighbours(numbered_slices: DataFrame, label: np.ndarray) -> np.ndarray:
    """How often each unit stands before each class, after each class, and before itself."""
    width = 2 * SIZE + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(UNITS * width, np.int64)
        for batch in batches:
            for row in zip(*batch.columns):
                (_, _, held, sizes), code, units = word_units(*[c.as_py() for c in row])
                after = units[code].astype(np.int64)
                before = np.append(END_UNIT, after[:-1])
                training = np.repeat(held == 0, sizes)
                after, before = after[training], before[training]
                for cell in (before * width + label[after], after * width + SIZE + label[before], after[after == before] * width + 2 * SIZE):
                    total += np.bincount(cell, minlength=len(total))
        yield in_parts(total)

    return summed(numbered_slices.select("x", "y", "units").mapInArrow(count, "part int, x binary"), (UNITS, width))


def entropy_terms(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.maximum(n, 1))


def transitions(seen: np.ndarray, label: np.ndarray) -> np.ndarray:
    """How often each class follows each class."""
    table = np.zeros((SIZE, SIZE), np.int64)
    np.add.at(table, label, seen[:, :SIZE])
    return table


def exchange(seen: np.ndarray, label: np.ndarray) -> np.ndarray:
    """The class of each unit after one round of moves, the most frequent unit first.

    ``seen`` counts the neighbours of each unit by the classes they had before the round.
    """
    table, label = transitions(seen, label).astype(float), label.copy()
    terms = entropy_terms(table)
    often = seen[:, :SIZE].sum(axis=1)
    for unit in np.argsort(-often, kind="stable"):
        if unit == END_UNIT or not often[unit]:
            continue
        out, back, own, old = seen[unit, :SIZE].astype(float), seen[unit, SIZE:-1].astype(float), float(seen[unit, -1]), label[unit]
        out[old] = max(0.0, out[old] - own)
        back[old] = max(0.0, back[old] - own)

        def move(to: int, sign: int) -> None:
            table[to] += sign * out
            table[:, to] += sign * back
            table[to, to] += sign * own
            terms[to], terms[:, to] = entropy_terms(table[to]), entropy_terms(table[:, to])

        move(old, -1)
        gain = (entropy_terms(table + out) - terms).sum(axis=1) + (entropy_terms(table + back[:, None]) - terms).sum(axis=0)
        both, rows, columns = np.diag(table), table.sum(axis=1), table.sum(axis=0)
        gain += (entropy_terms(both + out + back + own) - entropy_terms(both + out)
                 - entropy_terms(both + back) + entropy_terms(both))
        gain -= entropy_terms(rows + out.sum() + own) - entropy_terms(rows)
        gain -= entropy_terms(columns + back.sum() + own) - entropy_terms(columns)
        label[unit] = gain[:CLASSES].argmax()
        move(label[unit], 1)
    return label


def find_classes(numbered_slices: DataFrame, rounds: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The class of each unit, and how often each class follows each class in training texts."""
    label = np.append(np.arange(UNITS - 1) % CLASSES, END_CLASS)
    for _ in range(rounds):
        before, label = label, exchange(neighbours(numbered_slices, label), label)
        if (label == before).all():
            break
    return label, transitions(neighbours(numbered_slices, label), label)


def numbered(docs: DataFrame, frequent: np.ndarray, blocks: int) -> DataFrame:
    """Slices of documents with their words as numbers, and the words of each slice by block.

    ``docs`` has doc_id, text and held_out.  Rows of kind 0 hold a slice: ids, marks and numbers
    of tokens (x), word numbers (y) and the unit of each word.  Kind 1 holds its words of one
    block: hashes (x), and counts in training texts, units and places in the slice (y).
    Slices get a random name each time, so write the result before it is read twice.
    """
    rank = np.argsort(frequent)
    shared = docs.sparkSession.sparkContext.broadcast((frequent[rank], rank))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, raw, held in slices(batches):
            yield one(ids, raw, held)

    def one(ids: list, raw: list[bytes], held: np.ndarray) -> pa.RecordBatch:
        spoken, first = word_hashes(raw)
        sizes = np.diff(first) + 1
        ends = np.cumsum(sizes) - 1
        tokens, unit = np.full(sizes.sum(), END), np.full(sizes.sum(), ENDINGS)
        is_word = np.ones(len(tokens), bool)
        is_word[ends] = False
        tokens[is_word], unit[is_word] = spoken, endings(raw)
        words, where, code = np.unique(tokens, return_index=True, return_inverse=True)
        order = np.argsort(-np.bincount(code), kind="stable")  # small numbers for frequent words
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        words, unit, code = words[order], FREQUENT + unit[where[order]], place[code]
        known, rank = shared.value
        if len(known):
            at = np.minimum(np.searchsorted(known, words), len(known) - 1)
            unit = np.where(known[at] == words, rank[at], unit)
        count = np.bincount(code[np.repeat(~held, sizes)], minlength=len(words))
        key = uuid.uuid4().int >> 65  # slices of repeated rows are equal, so their content can't name them
        table = np.stack([np.array([0 if i is None else i for i in ids], np.int64), np.array([i is None for i in ids], np.int64),
                          held.astype(np.int64), sizes])
        rows = [(0, key, 0, table.tobytes(), packed(code.astype(np.uint32)), unit.astype(np.uint16).tobytes())]
        block = (((words >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)).astype(int)
        for b in np.unique(block):
            own = np.flatnonzero(block == b)
            rows.append((1, key, int(b), words[own].tobytes(), packed(np.concatenate([count[own], unit[own], own]).astype(np.int32)), None))
        kinds = [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["kind", "slice", "block", "x", "y", "units"])

    return docs.mapInArrow(number, "kind int, slice long, block int, x binary, y binary, units binary")


def counted(parts: DataFrame, blocks: int) -> DataFrame:
    """Total counts for each slice's words (x: places, y: counts), and per block the number of
    distinct training words of each unit (no slice; x: units, y: numbers)."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple]] = {}
        for batch in batches:
            for key, block, x, y in zip(*[c.to_pylist() for c in batch.columns]):
                held.setdefault(block, []).append((key, x, y))
        for rows in held.values():
            words = [np.frombuffer(x, np.uint64) for _, x, _ in rows]
            cells = np.concatenate([unpacked(y, np.int32).reshape(3, -1) for _, _, y in rows], axis=1)
            _, first, code = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
            count = np.bincount(code, cells[0]).astype(np.int64)
            units, number = np.unique(cells[1][first][count > 0], return_counts=True)
            cuts = np.cumsum([0, *map(len, words)])
            out = [(None, units.astype(np.int32).tobytes(), number.astype(np.int64).tobytes())]
            out += [(key, packed(cells[2, a:b]), packed(count[code[a:b]]))
                    for (key, _, _), a, b in zip(rows, cuts[:-1], cuts[1:])]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), [pa.int64(), pa.binary(), pa.binary()])], names=["slice", "x", "y"])

    return (parts.where("kind = 1").select("slice", "block", "x", "y").repartition(blocks, "block")
            .mapInArrow(total, "slice long, x binary, y binary"))


def words_per_unit(counts: DataFrame) -> np.ndarray:
    """Number of distinct training words of each unit."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(UNITS, np.int64)
        for batch in batches:
            for x, y in zip(*[c.to_pylist() for c in batch.columns]):
                total[np.frombuffer(x, np.int32)] += np.frombuffer(y, np.int64)
        yield in_parts(total)

    return summed(counts.where("slice IS NULL").select("x", "y").mapInArrow(add, "part int, x binary"), (UNITS,))


def score_slices(numbered_slices: DataFrame, counts: DataFrame, labels: np.ndarray, moves: np.ndarray, sorts: np.ndarray, parts: int) -> DataFrame:
    """Score every document of every slice once the counts of its words have come back.

    ``labels`` has the class of each unit, ``moves`` how often classes follow each other and
    ``sorts`` the number of distinct words of each class.
    """
    n, v = int(moves.sum()), int(sorts.sum())
    single = (moves.sum(axis=0) + 0.5) / (n + 0.5 * SIZE)
    move = (moves + 20 * single) / (moves.sum(axis=1, keepdims=True) + 20)
    per_class = moves.sum(axis=0) + 0.5 * (sorts + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple]] = {}
        for batch in batches:
            for key, *row in zip(*[c.to_pylist() for c in batch.columns]):
                held.setdefault(key, []).append(row)
        while held:
            rows = held.popitem()[1]
            places = np.concatenate([unpacked(x, np.int32) for x, _, units in rows if units is None])
            count = np.empty(len(places), np.int64)
            count[places] = np.concatenate([unpacked(y) for _, y, units in rows if units is None])
            for row in rows:
                if row[2] is None:
                    continue
                (ids, missing, held_out, sizes), code, units = word_units(*row)
                label = labels[units]
                base = (count + 0.5) / (n + 0.5 * (v + 1))
                within = (count + 0.5) / per_class[label]
                after = label[code]
                before = np.append(END_CLASS, after[:-1])
                model = np.log10(0.95 * move[before, after] * within[code] + 0.05 * base[code])
                starts = np.cumsum(sizes) - sizes
                yield pa.record_batch([
                    pa.array(ids, mask=missing.astype(bool)), pa.array(held_out.astype(bool)), pa.array(sizes),
                    pa.array(np.add.reduceat((count > 0)[code].astype(np.int64), starts)), pa.array(np.full(len(ids), n)),
                    pa.array(np.add.reduceat(np.log10(base)[code], starts)), pa.array(np.add.reduceat(model, starts))],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    both = numbered_slices.select("slice", "x", "y", "units").unionByName(counts.where("slice IS NOT NULL"), allowMissingColumns=True)
    return both.repartition(parts, "slice").mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_texts(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Score all rows of ``docs`` (doc_id, text, held_out); those not held out are learned from.

    A null text counts as empty and has the end token alone.  Repeated rows count and score
    each on its own.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", "held_out")
    learned = docs.where("NOT held_out")
    blocks = 1 + learned.count() // 5000
    path = new_location(spark, "numbered")
    numbered(docs, frequent_words(learned), blocks).write.parquet(path)
    parts = spark.read.parquet(path)
    path = new_location(spark, "counted")
    counted(parts, blocks).write.parquet(path)
    counts = spark.read.parquet(path)
    labels, moves = find_classes(parts.where("kind = 0"))
    sorts = np.bincount(labels, words_per_unit(counts), SIZE)
    return score_slices(parts.where("kind = 0"), counts, labels, moves, sorts, blocks)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of four fifths of them."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out_part(5, 1))
    return score_texts(spark, docs)
