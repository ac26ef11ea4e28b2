"""Remove passages that documents repeat from documents with smaller ids.

A passage is any string of ``SPAN`` bytes.  Equal strings are found by a distributed merge
sort of suffixes: tasks sort suffixes into runs, send them front-coded (only the part that
differs from the suffix before), and merge runs in a loser tree that knows how long a prefix
each contender shares with the last winner and never compares it again.

Sorting every suffix isn't needed.  Each string of ``SPAN`` bytes has a landmark, its short
``GRAM`` with the least hash, wherever it occurs.  Only suffixes at landmarks that several
documents have are sorted, together with the few bytes before that belong to their strings.
"""

from __future__ import annotations

import math
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.hashing import BYTE, mix, powers
from strata.sources.tables import read_table

SPAN, GRAM = 50, 24
PIECE = 1 << 19
OPENED = 1024  # entries of a run that are decoded at a time
PLACE = np.uint64(21)  # low bits of a packed number: a place in a slice
LOW = np.uint64((1 << 21) - 1)
PACKED = "part long, kind int, x binary, y binary, z binary"


def landmarks(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(key, place, first, last): runs of strings of ``data`` that share a landmark.

    Each string that starts from ``first`` to ``last`` has its landmark at ``place``.
    """
    size = len(data)
    up, down = powers(2 * PIECE)
    total = np.zeros(size + 1, np.uint64)
    np.cumsum(BYTE[data] * up[:size], out=total[1:])
    value = mix((total[GRAM:] - total[:-GRAM]) * down[:size - GRAM + 1]) & ~LOW | np.arange(size - GRAM + 1, dtype=np.uint64)
    width, least = 1, value
    while 2 * width <= SPAN - GRAM + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = SPAN - GRAM + 1 - width
    least = np.minimum(least[:len(least) - rest], least[rest:])
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    return least[first] >> PLACE, (least[first] & LOW).astype(np.int64), first, np.append(first[1:], len(least)) - 1


def text_landmarks(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Landmarks of a whole text, found a piece at a time."""
    found = [tuple(part if i == 0 else part + start for i, part in enumerate(
        landmarks(np.frombuffer(text, np.uint8, min(PIECE + SPAN - 1, len(text) - start), start))))
        for start in range(0, len(text) - SPAN + 1, PIECE)]
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3)


def packed_rows(part: np.ndarray, kind: int, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of numbers packed into one row per part."""
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order])) + 1
    groups = np.split(order, cuts) if len(order) else []
    cells = [[column[group].tobytes() for group in groups] for column in columns] + [[b""] * len(groups)] * (3 - len(columns))
    yield pa.record_batch([pa.array([int(part[g[0]]) for g in groups], pa.int64()), pa.array([kind] * len(groups), pa.int32()),
                           *[pa.array(c, pa.binary()) for c in cells]], names=["part", "kind", "x", "y", "z"])


def shared_landmarks(texts: DataFrame, parts: int) -> DataFrame:
    """Landmarks that several documents have: packed document ids (x) and keys (y) by part."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, size = [], [], 0
            for row, (doc_id, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1))):
                raw = text.as_buffer().to_pybytes()
                found = np.unique(text_landmarks(raw)[0])
                keys.append(found)
                ids.append(np.full(len(found), doc_id))
                size += len(found)
                if size > 500_000 or row == batch.num_rows - 1:
                    all_keys, size = np.concatenate(keys), 0
                    yield from packed_rows((all_keys * np.uint64(parts) >> np.uint64(43)).astype(int), 0, all_keys, np.concatenate(ids))
                    keys, ids = [], []

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(x, y) for batch in batches for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())]
        keys = np.frombuffer(b"".join(x for x, _ in held), np.uint64)
        ids = np.frombuffer(b"".join(y for _, y in held), np.int64)
        del held
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, int)
        ends = np.append(first[1:], len(keys))
        several = np.repeat(ids[first] != ids[ends - 1], ends - first) if len(keys) else np.empty(0, bool)
        yield from packed_rows(ids[several] % parts, 0, ids[several], keys[several])

    return texts.mapInArrow(send, PACKED).repartition(parts, "part").mapInArrow(compare, PACKED)


def beside_texts(texts: DataFrame, packed: DataFrame, parts: int, work, schema: str) -> DataFrame:
    """Run ``work(id, text, numbers of that document)`` beside each text; texts are sorted by id.

    Texts are dealt out by themselves, always in the same way.  Jobs that use this several times
    in one plan so send and store them once.
    """

    def run(named: pa.Table, packed: pa.Table) -> pa.Table:
        ids, *values = [np.frombuffer(b"".join(packed.column(c).to_pylist()), np.int64) for c in "xyz"]
        order = np.argsort(ids, kind="stable")
        ids, values = ids[order], [v[order] if len(v) else v for v in values]

        def rows():
            named_ids, column = named.column("doc_id").to_numpy(), named.column("text").combine_chunks()
            order = np.argsort(named_ids, kind="stable")
            cuts = np.flatnonzero(np.diff(named_ids[order])) + 1
            for same in np.split(order, cuts) if len(order) else []:
                doc_id = int(named_ids[same[0]])
                a, b = np.searchsorted(ids, [doc_id, doc_id + 1])
                text = max(column[i].as_py() for i in same.tolist())  # a repeated id counts once, with its greatest text
                yield doc_id, text, *[v[a:b] for v in values]

        done = list(work(rows()))
        return pa.Table.from_batches(done) if done else pa.table({})

    named = texts.select(F.pmod("doc_id", F.lit(parts)).alias("part"), "doc_id", "text")
    return (named.repartition(parts, "part").groupBy("part")
            .cogroup(packed.repartition(parts, "part").groupBy("part")).applyInArrow(run, schema))


def common_prefix(a: bytes, b: bytes, start: int) -> int:
    """Length of the common prefix, known to be ``start`` at least."""
    end = min(len(a), len(b))
    while start < end:
        if a[start:start + 8] != b[start:start + 8]:
            while start < end and a[start] == b[start]:
                start += 1
            return start
        start += 8
    return end


def merged(runs: list[Iterator[tuple[int, bytes, tuple]]]) -> Iterator[tuple[int, bytes, tuple]]:
    """Merge sorted runs of (prefix shared with the entry before, string, payload), likewise."""
    done = (-1, b"", ())
    size = 1 << max(0, len(runs) - 1).bit_length()
    runs = runs + [iter(()) for _ in range(size - len(runs))]

    def play(x: tuple, y: tuple) -> tuple[tuple, tuple]:
        """Winner and loser; both know the prefix that they share with the last winner."""
        if x[0] != y[0]:
            return (x, y) if x[0] > y[0] else (y, x)
        if x[0] < 0:
            return x, y
        shared = common_prefix(x[1], y[1], x[0])
        if x[1][shared:shared + 1] > y[1][shared:shared + 1]:
            x, y = y, x
        return x, (shared, *y[1:])

    losers: list[tuple] = [done] * size

    def build(node: int) -> tuple:
        if node >= size:
            prefix, text, payload = next(runs[node - size], done)
            return min(prefix, 0), text, payload, node
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    best = build(1)
    while best[0] >= 0:
        yield best[:3]
        node = best[3]
        best = (*next(runs[node - size], done), node)
        node //= 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def suffix_runs(texts: DataFrame, shared: DataFrame, parts: int) -> DataFrame:
    """Sorted, front-coded runs of the suffixes at shared landmarks, by part of the keys."""

    def sort(rows) -> Iterator[pa.RecordBatch]:
        entries: dict[int, list[tuple[bytes, bytes, int, int]]] = {}
        for doc_id, text, keys in ((d, t, k) for d, t, k, *_ in rows):
            if len(keys):
                key, place, first, last = text_landmarks(text)
                chosen = np.isin(key, keys.view(np.uint64))
                part = (key[chosen] * np.uint64(parts) >> np.uint64(43)).tolist()
                for b, p, s, e in zip(part, place[chosen].tolist(), first[chosen].tolist(), last[chosen].tolist()):
                    entries.setdefault(b, []).append((text[p:e + SPAN], text[s:p], doc_id, s))
        for b in list(entries):
            run = sorted(entries.pop(b))
            shares, tails, before = bytearray(), [], b""
            for right, *_ in run:
                shares.append(common_prefix(before, right, 0))
                tails.append(right[shares[-1]:])
                before = right
            sizes = np.array([[len(t), len(r[1])] for t, r in zip(tails, run)], np.uint8).T
            numbers = np.array([r[2:] for r in run], np.int64).T
            yield pa.record_batch([pa.array([b]), pa.array([0], pa.int32()), pa.array([bytes(shares) + sizes.tobytes()]),
                                   pa.array([zlib.compress(b"".join(tails) + b"".join(r[1] for r in run), 1)]),
                                   pa.array([zlib.compress(numbers.tobytes(), 1)])],
                                  names=["part", "kind", "x", "y", "z"])

    return beside_texts(texts, shared, parts, sort, PACKED)


def decoded(x: bytes, y: bytes, z: bytes) -> Iterator[tuple[int, bytes, tuple]]:
    """The entries of a front-coded run; only a few are held as Python objects."""
    sizes = np.frombuffer(x, np.uint8).reshape(3, -1)
    y, numbers = zlib.decompress(y), np.frombuffer(zlib.decompress(z), np.int64).reshape(2, -1)
    at, left, before = 0, int(sizes[1].sum(dtype=np.int64)), b""
    for first in range(0, sizes.shape[1], OPENED):
        some = slice(first, first + OPENED)
        for share, tail, size, doc_id, start in zip(*sizes[:, some].tolist(), *numbers[:, some].tolist()):
            before = before[:share] + y[at:at + tail]
            yield share, before, (y[left:left + size], doc_id, start)
            at, left = at + tail, left + size


def repeated_spans(runs: DataFrame, parts: int) -> DataFrame:
    """Byte ranges that a document repeats: packed ids (x), starts (y) and ends (z) by part."""

    def judge(group: list[tuple[bytes, tuple]], out: array) -> None:
        wholes: dict[bytes, list[tuple[int, int]]] = {}
        for right, (left, doc_id, start) in group:
            wholes.setdefault(left + right, []).append((doc_id, start))
        owner: dict[bytes, int] = {}
        if len(wholes) > 1:
            for whole, places in wholes.items():
                least = min(places)[0]
                for i in range(len(whole) - SPAN + 1):
                    string = whole[i:i + SPAN]
                    owner[string] = min(least, owner.get(string, least))
        for whole, places in wholes.items():
            number = len(whole) - SPAN + 1
            owners = [owner[whole[i:i + SPAN]] for i in range(number)] if owner else [min(places)[0]] * number
            changes = [0, *[i for i in range(1, number) if owners[i] != owners[i - 1]], number]
            for doc_id, start in places:
                for a, b in zip(changes, changes[1:]):  # neighbouring strings with one owner are one span
                    if owners[a] < doc_id:
                        out.extend((doc_id, start + a, start + b - 1 + SPAN))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            for part, _, *cells in zip(*[c.to_pylist() for c in batch.columns]):
                held.setdefault(part, []).append(decoded(*cells))
        def spans(out: array) -> Iterator[pa.RecordBatch]:
            table = np.array(out, np.int64).reshape(-1, 3)
            return packed_rows(table[:, 0] % parts, 0, *np.ascontiguousarray(table.T))

        for part in list(held):
            out = array("q")
            group: list[tuple[bytes, tuple]] = []
            for share, right, payload in merged(held.pop(part)):
                if share < GRAM and group:
                    judge(group, out)
                    group = []
                    if len(out) > 8 * PIECE:
                        yield from spans(out)
                        out = array("q")
                group.append((right, payload))
            if group:
                judge(group, out)
            yield from spans(out)

    return runs.repartition(parts, "part").mapInArrow(merge, PACKED)


def remove_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each doc_id of ``docs`` (doc_id, text).

    ``kept`` is what is left of the text's UTF-8 bytes.  A null text counts as empty.  Rows
    without an id are left out; rows that repeat an id count once, with the greatest text.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 2 + size // 8_000_000
    while any(parts % n == 0 for n in range(2, math.isqrt(parts) + 1)):  # ids with regular gaps spread evenly over a prime number
        parts += 1

    def clean(rows) -> Iterator[pa.RecordBatch]:
        done, size = [], 0

        def batch() -> pa.RecordBatch:
            kinds = [pa.int64()] * 4 + [pa.binary()]
            return pa.record_batch([pa.array(c, k) for c, k in zip(list(zip(*done)) or [()] * 5, kinds)],
                                   names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

        for doc_id, text, starts, ends in rows:
            order = np.argsort(starts, kind="stable")
            starts, reach = starts[order], np.maximum.accumulate(ends[order]) if len(ends) else ends
            new = np.flatnonzero(np.append(True, starts[1:] > reach[:-1])) if len(starts) else np.empty(0, int)
            gaps = list(zip(starts[new].tolist(), reach[np.append(new[1:] - 1, -1)].tolist() if len(new) else []))
            edges = [0, *[edge for gap in gaps for edge in gap], len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            done.append((doc_id, len(text), len(text) - len(kept), len(gaps), kept))
            size += len(text)
            if size > PIECE:
                yield batch()
                done, size = [], 0
        yield batch()

    spans = repeated_spans(suffix_runs(texts, shared_landmarks(texts, parts), parts), parts)
    return beside_texts(texts, spans, parts, clean, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that earlier ones have."""
    return (remove_repeats(spark, read_table(spark, folder, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
