"""Streaming jobs over the word stream, the raw log stream and the log topics.

Each job reads its table as a stream (``availableNow``: everything present, then stop),
keeps progress in a checkpoint under the shared folder, writes through a restart-safe sink
and returns the sink's resolved content.  Running the same job again on the same
checkpoint resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import int_or_null, split_keep_inner
from strata.operators import logs as L
from strata.session import new_location
from strata.sources import jdbc as J
from strata.sources import topics as T
from strata.sources.tables import read_table, stream_table
from strata.streaming import sinks as S
from strata.streaming import state as ST
from strata.streaming import words as W

WORDS = "word_lines"
SEEDS = {"dummy": 100, "source": 32}
IDLE_MS = 30_000


def _start(df: DataFrame, checkpoint: str, sink, mode: str = "update", interval: str | None = None):
    """Run ``df`` into a ``foreachBatch`` sink.  Without ``interval`` the query consumes what
    is available and stops; with one (e.g. ``"2 seconds"``) it keeps running on that trigger
    and the started query is returned."""
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if interval:
        return w.trigger(processingTime=interval).start()
    S.run_until_done(w.trigger(availableNow=True).start())
    return None


def _word_job(spark: SparkSession, name: str):
    base = new_location(spark, name)
    return base, f"{base}/_checkpoint", f"{base}/log"


def stream_batch_counts(spark: SparkSession, folder: str, seconds: int = 5) -> DataFrame:
    """Word counts per 5-second tumbling window of arrival time."""
    base, ckpt, log = _word_job(spark, "batch-counts")
    counts = W.tumbling_counts(W.stream_tokens(stream_table(spark, folder, WORDS)), seconds)
    _start(counts, ckpt, S.upsert_log_writer(log))
    return S.read_latest(spark, log, ["window_start", "word"], "window_start timestamp, word string, count bigint")


def stream_sliding_counts(spark: SparkSession, folder: str, size_s: int = 6, slide_s: int = 4) -> DataFrame:
    """Every 4 seconds of arrival time, the word counts over the last 6 seconds."""
    base, ckpt, log = _word_job(spark, "sliding-counts")
    counts = W.sliding_counts(W.stream_tokens(stream_table(spark, folder, WORDS)), size_s, slide_s)
    _start(counts, ckpt, S.upsert_log_writer(log))
    return S.read_latest(spark, log, ["window_end", "word"], "window_end timestamp, word string, count bigint")


def stream_blacklist_counts(spark: SparkSession, folder: str, seconds: int = 2) -> DataFrame:
    """Per 2-second window, counts of words not on the blacklist; not cumulative."""
    base, ckpt, log = _word_job(spark, "blacklist-counts")
    counts = W.blacklist_counts(W.stream_tokens(stream_table(spark, folder, WORDS)), seconds)
    _start(counts, ckpt, S.upsert_log_writer(log))
    return S.read_latest(spark, log, ["batch_start", "word"], "batch_start timestamp, word string, count bigint")


# Word totals of one batch of the stream, run on that batch's rows alone.
WORDS_PER_BATCH_SQL = "SELECT batch_start, word, count(*) AS total FROM {words} GROUP BY batch_start, word"


def stream_batch_sql(spark: SparkSession, folder: str, seconds: int = 5) -> DataFrame:
    """A SQL aggregate run on each 5-second batch of the word stream by itself.

    Every micro-batch runs the SQL over its own tokens; a batch window whose lines arrive
    in several micro-batches gets partial totals, which the reader adds up."""
    base, ckpt, log = _word_job(spark, "batch-sql")
    tokens = W.stream_tokens(stream_table(spark, folder, WORDS)).withColumn(
        "batch_start", F.window("arrived_at", f"{seconds} seconds").start
    )

    def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.sparkSession.sql(WORDS_PER_BATCH_SQL, words=batch.select("batch_start", "word"))

    _start(tokens, ckpt, S.upsert_log_writer(log, per_batch), mode="append")
    return S.read_sum(spark, log, ["batch_start", "word"], "total", "batch_start timestamp, word string, total bigint")


def start_running_counts(spark: SparkSession, folder: str, base: str, interval: str = "2 seconds"):
    """Start the running word count as a continuous query that re-emits every word's total
    at each ``interval`` trigger into the upsert log under ``base``; returns the query."""
    counts = W.running_counts(W.stream_tokens(stream_table(spark, folder, WORDS)))
    return _start(counts, f"{base}/_checkpoint", S.upsert_log_writer(f"{base}/log"), mode="complete", interval=interval)


def stream_running_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative word counts; every trigger re-emits every word's total (complete mode)."""
    base, ckpt, log = _word_job(spark, "running-counts")
    counts = W.running_counts(W.stream_tokens(stream_table(spark, folder, WORDS)))
    _start(counts, ckpt, S.upsert_log_writer(log), mode="complete")
    return S.read_latest(spark, log, ["word"], "word string, count bigint")


def recoverable_counts(spark: SparkSession, folder: str, base: str, max_files: int | None = None) -> DataFrame:
    """Cumulative word counts kept in the checkpoint under ``base``; calling it again with the
    same ``base`` after a stop resumes from the checkpoint and counts nothing twice."""
    ckpt, log = f"{base}/_checkpoint", f"{base}/log"
    counts = W.running_counts(W.stream_tokens(stream_table(spark, folder, WORDS, max_files)))
    _start(counts, ckpt, S.upsert_log_writer(log))
    return S.read_latest(spark, log, ["word"], "word string, count bigint")


def stream_recoverable_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative word counts whose totals survive a stop and restart."""
    return recoverable_counts(spark, folder, new_location(spark, "recoverable"))


def _seeds(spark: SparkSession, seed_ms: int) -> DataFrame:
    return spark.createDataFrame([(w, c, seed_ms) for w, c in SEEDS.items()], "word string, seed bigint, seed_ms bigint")


def _seed_instant(spark: SparkSession, folder: str) -> int:
    first = read_table(spark, folder, WORDS).agg(F.min(F.unix_micros("arrived_at"))).first()[0]
    return int(first // 1000) if first is not None else 0


def seeded_counts(spark: SparkSession, folder: str, base: str, idle_ms: int | None = IDLE_MS,
                  max_files: int | None = None) -> DataFrame:
    """Run the seeded counter over the word stream with its state under ``base`` (a second
    call resumes); returns each word's latest total and last occurrence."""
    ckpt, log = f"{base}/_checkpoint", f"{base}/log"
    seeds = _seeds(spark, _seed_instant(spark, folder))
    counted = ST.seeded_counts(W.stream_tokens(stream_table(spark, folder, WORDS, max_files)), seeds, idle_ms)
    with ST.rocksdb_state(spark):
        _start(counted, ckpt, S.upsert_log_writer(log))
    latest = S.read_latest(spark, log, ["word"], "word string, total bigint, last_ms bigint")
    return latest.select("word", "total", F.timestamp_millis("last_ms").alias("last_seen"))


def stream_seeded_counts(spark: SparkSession, folder: str, idle_ms: int = IDLE_MS) -> DataFrame:
    """Cumulative word counts starting from the seed table; words idle for more than 30 s
    are forgotten.  One running total per touched word and batch."""
    return seeded_counts(spark, folder, new_location(spark, "seeded"), idle_ms)


def stream_state_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """All live state of the seeded counter (no idle limit), read from its checkpoint,
    including seed words the stream never mentioned."""
    base, ckpt, log = _word_job(spark, "snapshot")
    seeds = _seeds(spark, _seed_instant(spark, folder))
    counted = ST.seeded_counts(W.stream_tokens(stream_table(spark, folder, WORDS)), seeds, None)
    with ST.rocksdb_state(spark):
        _start(counted, ckpt, S.upsert_log_writer(log))
    return ST.read_counter_state(spark, ckpt)


def counts_to_parquet(spark: SparkSession, folder: str, base: str, seconds: int = 5, max_files: int | None = None) -> S.ResolvedFolder:
    """Write each batch window's word counts to a Parquet folder, with progress under ``base``;
    calling it again with the same ``base`` resumes.  All files of the folder together hold each
    window and word once, with its final count."""
    counts = W.tumbling_counts(W.stream_tokens(stream_table(spark, folder, WORDS, max_files)), seconds)
    rows = counts.select("word", "count", (F.col("window_start") + F.expr(f"INTERVAL {seconds} SECONDS")).alias("ts"))
    result = S.ResolvedFolder(spark, f"{base}/log", new_location(spark, "word-counts"), "word string, count bigint, ts timestamp", ["ts", "word"], "ts")
    _start(rows, f"{base}/_checkpoint", result.write)
    return result


def stream_to_parquet(spark: SparkSession, folder: str, seconds: int = 5) -> DataFrame:
    """Each 5-second batch's word counts in a Parquet folder, kept right when late lines arrive."""
    return counts_to_parquet(spark, folder, new_location(spark, "to-parquet"), seconds).read().select("word", "count", "ts")


def jdbc_upsert_writer(url: str, table: str, keys: list[str], rows_per_commit: int = 500, connections: int = 8):
    """A ``foreachBatch`` function that replaces the batch's keys in a database table.

    The batch is written once, to a staging table, over a few ``connections``.  From there the
    database takes chunks of about ``rows_per_commit`` rows: one transaction each deletes the old
    rows of the chunk's keys and inserts the new ones, so a batch that is repeated after a
    failure leaves its rows once."""
    stage = f"{table}_stage"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        numbered = batch.repartition(connections).withColumn(
            "chunk", F.expr(f"monotonically_increasing_id() div {rows_per_commit}"))
        J.jdbc_write(numbered, url, stage, "overwrite", batch_size=rows_per_commit, column_types="word VARCHAR(32672)")
        columns = ", ".join(f'"{c}"' for c in batch.columns)
        J.execute(spark, url, [f"CREATE TABLE {table} AS SELECT {columns} FROM {stage} WITH NO DATA"], ignore_errors=True)
        J.execute(spark, url, [f'CREATE INDEX {stage}_chunk ON {stage} ("chunk")'])
        same = " AND ".join(f'{table}."{k}" = s."{k}"' for k in keys)
        for row in J.jdbc_query(spark, url, f'SELECT DISTINCT "chunk" FROM {stage}').collect():
            J.execute(spark, url, [
                f'DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {stage} s WHERE s."chunk" = {row.chunk} AND {same})',
                f'INSERT INTO {table} ({columns}) SELECT {columns} FROM {stage} WHERE "chunk" = {row.chunk}',
            ])

    return write


def stream_to_jdbc(spark: SparkSession, folder: str, seconds: int = 5, url: str | None = None) -> DataFrame:
    """Each 5-second batch's word counts in database table ``wordcount`` as (ts, word, count);
    a replayed or updated batch replaces its rows.  Without ``url`` an embedded Derby
    database private to this process is used."""
    url = url or J.private_database_url()
    base = new_location(spark, "to-jdbc")
    counts = W.tumbling_counts(W.stream_tokens(stream_table(spark, folder, WORDS)), seconds)
    rows = counts.select(
        (F.unix_millis("window_start") + seconds * 1000).alias("ts"), "word", F.col("count").cast("int").alias("count")
    )
    _start(rows, f"{base}/_checkpoint", jdbc_upsert_writer(url, "wordcount", ["ts", "word"]))
    return J.jdbc_scan(spark, url, "wordcount", partition_column="ts")


# ---------------------------------------------------------------- log streams

LOGS = "app_log_lines"


FLAT_STREAM_COLUMNS = ["line_id", "pos", "server_time", "dt", "mid", "uid", "event_name", "event_time", "kv"]


def flatten_stream(spark: SparkSession, folder: str, base: str, max_files: int | None = None) -> DataFrame:
    """Flatten the log stream into the day-partitioned event table under ``base``; calling it
    again with the same ``base`` resumes from the checkpoint.  The file sink commits each
    micro-batch together with its offsets, so no row is lost or written twice."""
    lines = stream_table(spark, folder, LOGS, max_files).select("line_id", "line")
    events = L.flatten_event_logs(lines).select(*FLAT_STREAM_COLUMNS)
    q = (events.writeStream.format("parquet").option("checkpointLocation", f"{base}/_checkpoint")
         .partitionBy("dt").trigger(availableNow=True).start(f"{base}/events"))
    S.run_until_done(q)
    return spark.read.schema(events.schema).parquet(f"{base}/events")


def stream_flatten_events(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten raw log lines as they arrive into a day-partitioned event table; a restart
    resumes with no row lost or written twice."""
    return flatten_stream(spark, folder, new_location(spark, "stream-events"))


def dedup_stream(spark: SparkSession, folder: str, base: str, max_files: int | None = None) -> DataFrame:
    """Per distinct line text: first line id, first arrival and copies, kept in state under
    ``base`` so a copy arriving in a later micro-batch, or after a restart, is recognised."""
    lines = stream_table(spark, folder, LOGS, max_files).select("line_id", "received_at", "line")
    per_text = lines.groupBy("line").agg(
        F.min("line_id").alias("line_id"), F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("copies"),
    )
    _start(per_text, f"{base}/_checkpoint", S.upsert_log_writer(f"{base}/log"))
    latest = S.read_latest(spark, f"{base}/log", ["line"],
                           "line string, line_id bigint, first_received_at timestamp, copies bigint")
    return latest.select("line_id", "line", "first_received_at", "copies")


def stream_dedup_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Re-sent copies removed from the log stream: per distinct line text, its first line id,
    first arrival and number of copies."""
    return dedup_stream(spark, folder, new_location(spark, "dedup"))


# ---------------------------------------------------------------- topics

TOPICS = ["topic_start", "topic_event"]


def topic_read(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of both log topics from the earliest offset, each record once."""
    base = new_location(spark, "topic-read")
    records = T.topic_stream(spark, TOPICS, folder=folder)
    once = T.distinct_records(records)
    q = (once.writeStream.format("parquet").option("checkpointLocation", f"{base}/_checkpoint")
         .trigger(availableNow=True).start(f"{base}/records"))
    S.run_until_done(q)
    return spark.read.parquet(f"{base}/records").select(*T.RECORD_COLUMNS)


def topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and route the raw lines, then publish them to the two topics keyed by device."""
    routed = L.ingest_route(read_table(spark, folder, LOGS, columns=["line_id", "line"]))
    records = T.keyed_log_records(routed)
    base = new_location(spark, "topics")
    T.topic_write(records, path=f"{base}/topics")
    return T.read_published(spark, f"{base}/topics")


CONSUMED_COLUMNS = ["partition", "offset", "pos", "server_time", "dt", "mid", "uid", "event_name", "event_time", "kv"]


def consume_events(spark: SparkSession, folder: str, base: str, max_files: int | None = None,
                   servers: str | None = None) -> DataFrame:
    """Consume the event topic into the day-partitioned table under ``base``; calling it again
    with the same ``base`` resumes after the last committed micro-batch.  Redelivered copies
    are dropped on (topic, partition, offset) within the delivery horizon."""
    records = T.topic_stream(spark, ["topic_event"], servers=servers, folder=folder, max_files=max_files)
    once = T.distinct_records(records)
    events = L.flatten_event_logs(once.withColumnRenamed("value", "line"), keep=["partition", "offset"]).select(*CONSUMED_COLUMNS)
    q = (events.writeStream.format("parquet")
         .option("checkpointLocation", f"{base}/_checkpoint").partitionBy("dt")
         .trigger(availableNow=True).start(f"{base}/events"))
    S.run_until_done(q)
    return spark.read.schema(events.schema).parquet(f"{base}/events")


def topic_consume_events(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the event topic at least once and write each record's events exactly once to a
    day-partitioned table: records are de-duplicated on (topic, partition, offset) in state,
    and the file sink commits a batch together with its offsets."""
    return consume_events(spark, folder, new_location(spark, "consume"))


# ---------------------------------------------------------------- person lines

def load_people(spark: SparkSession, folder: str, base: str, max_files: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Load ``id name age`` lines as they arrive; returns the accepted and the refused lines.

    A line is refused as ``short`` (fewer than three parts) or for its ``age`` (no INT).  Both kinds
    go to one table, divided by verdict, that the file sink commits together with its progress
    under ``base``.  So each line is in exactly one of them, however often the load restarts."""
    lines = stream_table(spark, folder, "import_lines", max_files).select("line_id", "line")
    parts = split_keep_inner("line", " ")
    age = int_or_null(F.regexp_replace(F.get(parts, 2), r"\A\+(?=[0-9])", ""))
    judged = lines.select("line_id", "line", F.get(parts, 0).alias("id"), F.get(parts, 1).alias("name"), age.alias("age"),
                          F.when(F.coalesce(F.size(parts), F.lit(0)) < 3, "short").when(age.isNull(), "age").otherwise("accepted").alias("verdict"))
    S.run_until_done(judged.writeStream.format("parquet").option("checkpointLocation", f"{base}/_checkpoint").partitionBy("verdict")
                     .trigger(availableNow=True).start(f"{base}/people"))
    stored = spark.read.schema(judged.schema).parquet(f"{base}/people")
    return (stored.where("verdict = 'accepted'").select("line_id", "id", "name", "age"),
            stored.where("verdict != 'accepted'").select("line_id", "line", F.col("verdict").alias("reason")))


def stream_load_people(spark: SparkSession, folder: str) -> DataFrame:
    """Person lines loaded as they arrive, without those that a strict reader would refuse."""
    return load_people(spark, folder, new_location(spark, "people"))[0]
