"""Record and text-output jobs against plain-Python rules."""

import collections
import hashlib

import duckdb

import brute
from strata.plans import words


def _people(folder):
    return duckdb.sql(f"SELECT line_id, line FROM '{folder}/people_lines.parquet'").fetchall()


def test_word_count_text_lines(spark, folder):
    counts = {r.word: r["count"] for r in words.word_count(spark, folder).collect()}
    lines = collections.Counter(r.line for r in words.word_count_to_text(spark, folder).collect())
    assert lines == collections.Counter(f"({w},{c})" for w, c in counts.items())
