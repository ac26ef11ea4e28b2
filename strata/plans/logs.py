"""Jobs over the raw app log lines: validation and routing, extraction, the flat event
table, the start table and the daily reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import ascii_digits, utc_date_of_millis, utc_date_of_timestamp
from strata.operators import logs as L
from strata.operators.event_table import EventTable, day_report
from strata.session import new_location
from strata.sources.tables import read_table
from strata.sources.text import partitioned_text_write

LOG_TABLE = "app_log_lines"


def _lines(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, LOG_TABLE, columns=list(columns or ("line_id", "line")))


def _write_partitioned(df: DataFrame, path: str, column: str) -> DataFrame:
    """Write one folder per value of ``column`` and read them; each value's rows are gathered into
    files of a good size, and large values split."""
    df.hint("rebalance", column).sortWithinPartitions(column).write.mode("errorifexists").partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clean_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that pass the start-line or event-line shape test, unchanged."""
    return L.clean_logs(_lines(spark, folder).select("line_id", "line"))


def route_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Every line tagged with its destination topic."""
    return L.route_logs(_lines(spark, folder).select("line_id", "line")).select("line_id", "topic", "line")


def log_ingest_route(spark: SparkSession, folder: str) -> DataFrame:
    """Validate, tag with the topic and deliver each kept line to one folder per topic."""
    routed = L.ingest_route(_lines(spark, folder).select("line_id", "line")).select("line_id", "topic", "line")
    path = new_location(spark, "ingest")
    routed.write.partitionBy("topic").parquet(path)
    return spark.read.schema(routed.schema).parquet(path).select("line_id", "topic", "line")


def sort_out_logs(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Judge every line once and write the kept ones and the rejected ones, which have a
    ``reason``, to folders of their own; returns both."""
    judged = lines.withColumn("reason", L.reject_reason(F.col("line"))).withColumn("kept", F.col("reason").isNull())
    judged.write.partitionBy("kept").parquet(path)
    stored = lines.sparkSession.read.schema(judged.schema).parquet(path)
    return stored.where("kept").drop("reason", "kept"), stored.where("NOT kept").drop("kept")


def log_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Set rejected lines aside, and count them per arrival day, agent and reason."""
    lines = _lines(spark, folder, "line_id", "agent", "received_at", "line")
    _, rejected = sort_out_logs(lines, new_location(spark, "sorted-logs"))
    return rejected.groupBy(utc_date_of_timestamp("received_at").alias("dt"), "agent", "reason").agg(F.count("*").alias("lines"))


def extract_base_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Common fields, the raw event array and the server time of every valid event line."""
    return L.extract_base_fields(_lines(spark, folder).select("line_id", "line"))


def explode_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per named event of each event line's array."""
    base = L.extract_base_fields(_lines(spark, folder).select("line_id", "line"), keys=[])
    return L.explode_events(base.select("line_id", "et")).select("line_id", "pos", "event_name", "event_json")


def flat_events(spark: SparkSession, folder: str) -> DataFrame:
    """The flat event table (not persisted): one row per named event."""
    return L.flatten_event_logs(_lines(spark, folder).select("line_id", "line"))


FLAT_COLUMNS = ["line_id", "pos", "server_time", "dt", *L.COMMON_FIELDS, "event_name", "event_time", "kv"]


def event_log_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten raw event lines and write the event table partitioned by day."""
    path = new_location(spark, "events")
    return _write_partitioned(flat_events(spark, folder), path, "dt").select(*FLAT_COLUMNS)


# Lines that arrive from this instant on (2026-03-28T00:00:00Z) are the last load.
LOAD_TIME = "2026-03-28 00:00:00+00:00"


def event_table_daily_load(spark: SparkSession, folder: str, since: str = LOAD_TIME) -> DataFrame:
    """Load the lines received from ``since`` on into the stored event table that holds those
    before, and report on every day from the table."""
    lines = _lines(spark, folder, "line_id", "received_at", "line")
    new = F.col("received_at") >= F.lit(since).cast("timestamp")
    table = EventTable(spark, new_location(spark, "event-table"))
    table.load(lines.where(~new))
    last = table.load(lines.where(new))
    return day_report(table.events(), last)


def start_rows(spark: SparkSession, folder: str) -> DataFrame:
    return L.start_log_table(_lines(spark, folder).select("line_id", "line"))


START_COLUMNS = ["line_id", *L.COMMON_FIELDS, *L.START_FIELDS]


def start_log_table(spark: SparkSession, folder: str) -> DataFrame:
    """Start lines as a 24-column table, written partitioned by the client day of ``t``."""
    rows = start_rows(spark, folder)
    rows = rows.withColumn("dt", F.when(ascii_digits("t", 1, 18), utc_date_of_millis(F.col("t").cast("bigint"))))
    path = new_location(spark, "starts")
    return _write_partitioned(rows, path, "dt").select(*START_COLUMNS)


def daily_event_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Events and distinct devices per day and event name, from the raw lines."""
    ev = flat_events(spark, folder)
    return ev.groupBy("dt", "event_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.when(F.col("mid") != "", F.col("mid"))).alias("devices"),
    )


def _starts_with_day(spark: SparkSession, folder: str) -> DataFrame:
    rows = start_rows(spark, folder).where(ascii_digits("t", 1, 18))
    return rows.withColumn("dt", utc_date_of_millis(F.col("t").cast("bigint")))


def daily_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Per client day: starts, failed starts, distinct devices and users that started the app."""
    rows = _starts_with_day(spark, folder)
    return rows.groupBy("dt").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count(F.when(F.col("action") == "2", 1)).alias("failed"),
        F.count_distinct(F.when(F.col("mid") != "", F.col("mid"))).alias("devices"),
        F.count_distinct(F.when(F.col("uid") != "", F.col("uid"))).alias("users"),
    )


def approx_daily_devices(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct devices and users per day (HyperLogLog++, ``rsd`` relative error)."""
    ev = flat_events(spark, folder)
    return ev.groupBy("dt").agg(
        F.approx_count_distinct(F.when(F.col("mid") != "", F.col("mid")), rsd).alias("approx_devices"),
        F.approx_count_distinct(F.when(F.col("uid") != "", F.col("uid")), rsd).alias("approx_users"),
    )


def loading_time_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of loading time per event kind and network."""
    ev = flat_events(spark, folder).where(F.col("event_name").isin("loading", "newsdetail"))
    # Only a JSON string of ASCII digits counts; the VARIANT type tells strings from numbers.
    member = F.expr("variant_get(try_parse_json(kv), '$.loading_time', 'variant')")
    lt = F.expr("try_variant_get(try_parse_json(kv), '$.loading_time', 'string')")
    is_text = F.schema_of_variant(member) == "STRING"
    ev = ev.withColumn("_lt", F.when(is_text & ascii_digits(lt), lt.try_cast("bigint"))).where(F.col("_lt").isNotNull())
    return ev.groupBy("event_name", "nw").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_lt", 0.5, accuracy).alias("p50"),
        F.percentile_approx("_lt", 0.95, accuracy).alias("p95"),
    )


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day: kept event lines, those over an hour late, early ones and the largest delay."""
    lines = _lines(spark, folder, "line_id", "line", "received_at")
    ev = L.event_bodies(lines).select("received_at", "server_time")
    ev = (ev.withColumn("_delay", F.unix_micros("received_at") - F.col("server_time") * 1000)
          .withColumn("dt", utc_date_of_timestamp("received_at")))
    return ev.groupBy("dt").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_delay") > 3_600_000_000, 1)).alias("late"),
        F.count(F.when(F.col("_delay") < 0, 1)).alias("early"),
        F.floor(F.max("_delay") / 1000).alias("max_delay_ms"),
    )


def log_archive_by_day(spark: SparkSession, folder: str, today: str = "2026-04-01", keep_days: int = 30) -> DataFrame:
    """Archive raw lines as text, one folder per arrival day, keeping the last ``keep_days`` days.

    Lines older than the window are never written, so the archive holds exactly the window;
    each run writes a fresh archive and returns the lines that it holds.
    """
    lines = _lines(spark, folder, "line_id", "received_at", "line")
    first_day = F.date_sub(F.lit(today).cast("date"), keep_days - 1)
    kept = lines.withColumn("dt", utc_date_of_timestamp("received_at")).where(F.col("dt") >= first_day)
    path = new_location(spark, "archive")
    partitioned_text_write(kept, path, "dt")
    return kept.select("line_id", "dt", "line")
