"""Message topics: read from the earliest offset, publish keyed string records.

With ``servers`` the Kafka source and sink are used.  Without them a folder of records with
Kafka's columns (topic, partition, offset, key, value, ts) stands in for the topics, which
is also how captured topic contents are replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.logs import is_start_line, split_keep_inner
from strata.sources.tables import stream_table

RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value", "ts"]
RECORD_TABLE = "topic_records"


def topic_stream(spark: SparkSession, topics: list[str], servers: str | None = None,
                 folder: str | None = None, starting: str = "earliest", max_files: int | None = None) -> DataFrame:
    """A stream of ``(topic, partition, offset, key, value, ts)`` records of ``topics``."""
    if servers:
        raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
               .option("subscribe", ",".join(topics)).option("startingOffsets", starting).load())
        return raw.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"), F.col("timestamp").alias("ts"))
    if folder is None:
        raise ValueError("give either Kafka servers or a folder of captured records")
    return stream_table(spark, folder, RECORD_TABLE, max_files).where(F.col("topic").isin(list(topics))).select(*RECORD_COLUMNS)


def _string_member(text: Column, path: str) -> Column:
    """A member of JSON text if it is a string, else NULL."""
    member = F.try_variant_get(F.try_parse_json(text), path, "variant")
    return F.when(F.schema_of_variant(member) == "STRING", F.get_json_object(text, path))


def keyed_log_records(routed: DataFrame, line_col: str = "line") -> DataFrame:
    """``(topic, key, value)`` for routed log lines; the key is the device id (``cm.mid`` of an
    event line's body, ``mid`` of a start line) when that is a string, else NULL."""
    line = F.col(line_col)
    body = F.get(split_keep_inner(line, "|"), 1)
    key = F.when(is_start_line(line), _string_member(line, "$.mid")).otherwise(_string_member(body, "$.cm.mid"))
    return routed.select("topic", key.alias("key"), line.alias("value"))


def topic_write(records: DataFrame, servers: str | None = None, path: str | None = None) -> None:
    """Publish ``(topic, key, value)`` string records to their topics."""
    if servers:
        records.select("topic", "key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers).save()
        return
    if path is None:
        raise ValueError("give either Kafka servers or a folder for the records")
    records.select("topic", "key", "value").write.partitionBy("topic").parquet(path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Records written by :func:`topic_write` to a folder."""
    return spark.read.parquet(path).select("topic", "key", "value")


def distinct_records(records: DataFrame) -> DataFrame:
    """Drop redelivered copies of a record, identified by (topic, partition, offset).

    No watermark limits how late a record may be: topic partitions are read at different
    speeds, so a first-time record can be far older than the newest.  The state holds the
    three key columns of every record.
    """
    return records.dropDuplicates(["topic", "partition", "offset"])
