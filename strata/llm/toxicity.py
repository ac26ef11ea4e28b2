"""Score texts for toxicity with averaged subword embeddings and a linear softmax.

Words are bags of hashed character n-grams, so a misspelt insult shares most of its vectors
with the word it hides.  Embeddings and softmax are trained together on a bounded sample of
labelled documents; the trained weight of each n-gram then takes part in one average per text.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.bags import TokenRows
from strata.llm.languages import held_out_part
from strata.sources.tables import read_table

BUCKETS = 1 << 18
#: Neutral subwords added to each average, so that a few odd words don't decide a short text.
NEUTRAL = 300
PUNCTUATION = ".,;:!?()[]{}\"'`*_-"


def subwords(word: str) -> list[int]:
    """Buckets of a word and of its character 3- to 5-grams, edges marked."""
    word = word.strip(PUNCTUATION)
    if not word:
        return []
    edged = f"<{word}>"
    parts = {edged[i: i + n] for n in (3, 4, 5) for i in range(len(edged) - n + 1)} | {edged}
    return [zlib.crc32(part.encode()) % BUCKETS for part in parts]


def text_features(labelled: DataFrame) -> DataFrame:
    """(label, buckets, shares): each text as a sparse average over its subwords."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, np.ndarray] = {}
        for batch in batches:
            buckets, shares = [], []
            for text in batch.column(1).to_pylist():
                words = text.lower().split()
                if len(known) > 200_000:
                    known.clear()
                known.update((w, np.array(subwords(w), np.int32)) for w in set(words) if w not in known)
                found, n = np.unique(np.concatenate([known[w] for w in words] or [np.empty(0, np.int32)]),
                                     return_counts=True)
                buckets.append(found.tobytes())
                shares.append((n / (NEUTRAL + n.sum())).astype(np.float32).tobytes())
            yield pa.record_batch([batch.column(0), pa.array(buckets, pa.binary()), pa.array(shares, pa.binary())],
                                  names=["label", "buckets", "shares"])

    return (labelled.select(F.col("label").cast("int"), "text")
            .mapInArrow(features, "label int, buckets binary, shares binary"))


def train(samples: list[tuple[int, bytes, bytes]], least: int = 20, width: int = 4, epochs: int = 20,
          rate: float = 0.05, decay: float = 3e-5, seed: int = 7) -> tuple[np.ndarray, float]:
    """Weight of each subword bucket in the log-odds of label 1, and the bias.

    Embeddings (buckets x width) and the softmax's two output vectors learn jointly by Adam
    over mini-batches; both labels weigh the same.  Returned is their product.  Subwords found
    in fewer than ``least`` texts (or in under one in a hundred of a small sample) are left out, and weights
    decay, so that a text isn't learned by heart from its rare words.
    """
    labels = np.array([label for label, _, _ in samples], float)
    if len(set(labels)) < 2:
        return np.zeros(BUCKETS), float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    cells = [(np.frombuffer(b, np.int32), np.frombuffer(s, np.float32)) for _, b, s in samples]
    texts = np.zeros(BUCKETS, int)
    for bucket, _ in cells:
        texts[bucket] += 1
    common = texts >= min(least, max(2, len(samples) // 100))
    cells = [(bucket[common[bucket]], share[common[bucket]]) for bucket, share in cells]
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.1, (BUCKETS, width)) * common[:, None]
    output = np.stack([-np.ones(width), np.ones(width)]) * 10
    bias = np.zeros(2)
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (table, output, bias)]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(samples))
        for chosen in np.array_split(order, max(1, len(order) // 512)):
            step += 1
            sizes = [len(cells[i][0]) for i in chosen]
            bucket = np.concatenate([cells[i][0] for i in chosen])
            share = np.concatenate([cells[i][1] for i in chosen]).astype(float)
            row = np.repeat(np.arange(len(chosen)), sizes)
            mean = np.stack([np.bincount(row, share * table[bucket, k], len(chosen)) for k in range(width)], axis=1)
            logits = mean @ output.T + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            error = chance
            error[np.arange(len(chosen)), labels[chosen].astype(int)] -= 1
            error *= balance[chosen, None] / len(chosen)
            pulled = np.stack([np.bincount(bucket, share * error[row, c], BUCKETS) for c in (0, 1)], axis=1)
            slopes = (pulled @ output + decay * table, error.T @ mean, error.sum(axis=0))
            for value, slope, (first, second) in zip((table, output, bias), slopes, moments):
                first += 0.1 * (slope - first)
                second += 0.001 * (slope * slope - second)
                value -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    difference = output[1] - output[0]
    return table @ difference, float(bias[1] - bias[0])


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 3000) -> tuple[np.ndarray, float]:
    """Train on about ``per_label`` texts of each label, 0 or 1: docs (doc_id, text), labels (doc_id, label).

    The documents are drawn from the labels alone, so only the texts of those drawn are gathered.
    Rows without text or label teach nothing; without any row every text scores one half.
    """
    usable = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").select("doc_id", "label")
    sizes = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    if not sizes:
        return np.zeros(BUCKETS), 0.0
    share = F.create_map(*[F.lit(x) for label, n in sizes.items() for x in (label, min(1.0, per_label / n))])
    picked = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("label")] * (1 << 20))
    texts = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    samples = sorted(tuple(r) for r in text_features(texts).collect())
    return train(samples) if samples else (np.zeros(BUCKETS), 0.0)


def score_toxicity(docs: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """(doc_id, score) for every row; a null text counts as empty, and an empty one gets the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        rows = TokenRows(lambda tokens: [(weights[parts := subwords(token)].sum(), len(parts)) for token in tokens], 2)
        for batch in batches:
            odds = []
            for text in batch.column(1).to_pylist():
                total, parts = rows.total(text.lower().split()) if text and not text.isspace() else (0.0, 0.0)
                odds.append(bias + total / (NEUTRAL + parts))
            yield pa.record_batch([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(odds, -50, 50))), pa.float64())],
                                  names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    docs = read_table(spark, folder, "documents", columns=["doc_id", "text"])
    held_out = held_out_part(3, 1)
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label")).where(~held_out)
    scored = score_toxicity(docs, *learn_toxicity(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
