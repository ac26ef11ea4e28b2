"""Identify the language of texts: known words first, then ever shorter character n-grams.

A word seen in training is scored by its log frequency in each language.  An unseen word is
scored by those of its character 4-grams that occurred in training, else by its 3-grams, and
so on down to single letters.  The model holds counts from a bounded sample of labelled
documents, so it fits into every task whatever the size of the corpus.
"""

from __future__ import annotations

import re
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.bags import TokenRows
from strata.sources.tables import read_table

UNKNOWN = "und"
#: Signs for numbers that aren't decimal digits, such as fractions, which \w takes in.
NUMERALS = "".join(c for c in map(chr, range(0x80, sys.maxunicode)) if c.isnumeric() and not c.isalpha() and not c.isdecimal())
LETTERS = re.compile(rf"[^\W\d_{NUMERALS}]+")
LETTERS_OR_NUMERALS = re.compile(r"[^\W\d_]+")
LONGEST = 4


def letter_words(text: str) -> list[str]:
    """Words of letters.  The long list of numerals is slow to match, so it is used only where a text holds some."""
    words = LETTERS_OR_NUMERALS.findall(text)
    return words if all(map(str.isalpha, words)) else LETTERS.findall(text)


def grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word with its edges marked; single letters have no marks."""
    edged = f"<{word}>" if n > 1 else word
    return [edged[i: i + n] for i in range(len(edged) - n + 1)]


def word_counts(sample: DataFrame) -> DataFrame:
    """(lang, word, n): how often each word of letters occurs in each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: defaultdict[str, Counter] = defaultdict(Counter)
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found[lang].update(letter_words(text.lower()))
            rows = [(lang, word, n) for lang, words in found.items() for word, n in words.items()]
            langs, words, numbers = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch([pa.array(langs, pa.string()), pa.array(words, pa.string()),
                                   pa.array(numbers, pa.int64())], names=["lang", "word", "n"])

    return (sample.select("lang", "text").mapInArrow(count, "lang string, word string, n long")
            .groupBy("lang", "word").agg(F.sum("n").alias("n")))


class LanguageModel:
    """Log frequencies of words and character n-grams per language."""

    def __init__(self, counts: list[tuple[str, str, int]], least: int = 2):
        """``counts`` holds (lang, word, n); words seen ``least`` times or more count as known."""
        self.langs = sorted({lang for lang, _, _ in counts})
        place = {lang: i for i, lang in enumerate(self.langs)}
        tables: list[dict[str, list[int]]] = [{} for _ in range(LONGEST + 1)]
        for lang, word, n in counts:
            for size, table in enumerate(tables):
                for key in grams(word, size) if size else [word]:
                    table.setdefault(key, [0] * len(place))[place[lang]] += n
        self.rows: list[dict[str, int]] = []
        scores = [np.zeros((1, len(place)), np.float32)]  # the first row is for words of which nothing is known
        for size, table in enumerate(tables):
            seen = np.array(list(table.values()), float).reshape(len(table), len(place))
            score = np.log((seen + 0.1) / (seen.sum(axis=0) + 0.1 * len(seen)))
            known = np.flatnonzero(seen.sum(axis=1) >= (1 if size else least))
            keys = list(table)
            self.rows.append({keys[i]: row for row, i in enumerate(known, sum(map(len, scores)))})
            scores.append((score - score.mean(axis=1, keepdims=True))[known].astype(np.float32))
        self.scores = np.concatenate(scores)

    def word_rows(self, word: str) -> list[int]:
        """Rows of ``scores`` whose mean is the log-likelihood of a word per language, relative to that of all languages."""
        if word in self.rows[0]:
            return [self.rows[0][word]]
        for size in range(LONGEST, 0, -1):
            known = self.rows[size]
            if found := [known[g] for g in grams(word, size) if g in known]:
                return found
        return [0]

    def token_scores(self, tokens: list[str]) -> np.ndarray:
        """For each token between white space the summed scores of its words, and their number at the end."""
        words = [letter_words(token) for token in tokens]
        numbers = np.array([len(w) for w in words])
        total = np.zeros((len(tokens), len(self.langs) + 1))
        total[:, -1] = numbers
        if rows := [self.word_rows(word) for some in words for word in some]:
            sizes, some = np.array([len(r) for r in rows]), numbers > 0
            means = sums(self.scores[[row for r in rows for row in r]], sizes) / sizes[:, None].astype(np.float32)
            total[some, :-1] = sums(means, numbers[some])
        return total

    def known_scores(self, tokens: list[str]) -> np.ndarray:
        """As ``token_scores``, but only words with a letter seen in training are numbered."""
        total, letters = self.token_scores(tokens), self.rows[1].keys()
        total[:, -1] = [sum(not letters.isdisjoint(word) for word in letter_words(token)) for token in tokens]
        return total


def sums(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive rows, given how many belong to each sum (one at least)."""
    return np.add.reduceat(rows, np.cumsum(sizes) - sizes, axis=0)


def predicted(texts: pa.Array, model: LanguageModel, rows: TokenRows) -> tuple[list[str], list[float]]:
    """Language of each text and its probability; one text at a time is held as a string."""
    langs, scores = [], []
    for text in (value.as_py() for value in texts):
        *total, words = rows.total(text.lower().split()) if text and model.langs else (0,)
        if words:
            chance = np.exp(np.array(total) - max(total))
            langs.append(model.langs[int(chance.argmax())])
            scores.append(float(chance.max() / chance.sum()))
        else:
            langs.append(UNKNOWN)
            scores.append(0.0)
    return langs, scores


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row; the score is the language's probability.

    A null text, one without letters, and any text under a model without languages get
    ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = TokenRows(shared.value.token_scores, len(shared.value.langs) + 1)
        for batch in batches:
            langs, scores = predicted(batch.column(1), shared.value, rows)
            yield pa.record_batch([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                  names=["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(predict, "doc_id long, lang_pred string, score double"))


def in_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text has a predicted language, unchanged.

    A text in which the model knows no word and no n-gram is in none of its languages.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = TokenRows(shared.value.known_scores, len(shared.value.langs) + 1)
        for batch in batches:
            langs, _ = predicted(batch.column("text"), shared.value, rows)
            yield batch.filter(pa.array([lang != UNKNOWN for lang in langs], pa.bool_()))

    return docs.mapInArrow(select, docs.schema)


def learn_languages(labelled: DataFrame, per_language: int = 500) -> LanguageModel:
    """Fit on about ``per_language`` documents of each language, picked by a hash of their id.

    Rows without text or language teach nothing.
    """
    usable = labelled.select("doc_id", "lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([])
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    picked = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    return LanguageModel([tuple(r) for r in word_counts(picked).collect()])


def held_out_part(parts: int, part: int) -> F.Column:
    """Whether a document is kept out of training: the CRC-32 of its id leaves ``part``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, folder, "documents", columns=["doc_id", "text", "lang"])
    held_out = held_out_part(4, 2)
    return (predict_languages(docs, learn_languages(docs.where(~held_out)))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
