"""Batch word jobs over the comma-separated text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import words as W
from strata.operators.ranking import global_rank
from strata.session import new_location
from strata.sources.tables import read_table
from strata.sources.text import text_scan, text_write

WORD_TABLE = "word_lines"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WORD_TABLE)


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every comma-separated token over all lines."""
    return W.word_count(_lines(spark, folder).select("line"))


def word_count_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """All word counts ranked largest first, ties by word in code-point order."""
    counts = word_count(spark, folder)
    ranked = global_rank(counts, [F.desc("count"), F.asc("word")])
    return ranked.select("rank", "word", "count")


def word_count_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts written as ``(word,count)`` text lines, one file per partition."""
    counts = word_count(spark, folder)
    lines = counts.select(F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("count").cast("string"), F.lit(")")).alias("line"))
    path = new_location(spark, "wordcount-text")
    text_write(lines, path)
    return text_scan(spark, path)


def exclude_blacklisted(spark: SparkSession, folder: str) -> DataFrame:
    """Every token occurrence except the blacklisted punctuation tokens."""
    tokens = W.tokenize(_lines(spark, folder).select("seq", "line"))
    return W.exclude_blacklisted(tokens).select("seq", "pos", "word")


def partition_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct words routed to three partitions by length, each written to its own folder."""
    words = word_count(spark, folder).select("word")
    routed = words.select("word", F.char_length("word").cast("int").alias("len"), W.length_rule(F.col("word")).cast("int").alias("part"))
    path = new_location(spark, "word-parts")
    routed.write.partitionBy("part").parquet(path)
    return spark.read.schema(routed.schema).parquet(path).select("word", "len", "part")


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct import line with the number of rows holding it."""
    lines = read_table(spark, folder, "import_lines").select("line")
    return lines.groupBy("line").agg(F.count(F.lit(1)).alias("copies"))
