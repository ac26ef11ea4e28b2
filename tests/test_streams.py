"""Streaming jobs: batch equivalence over several micro-batches, restart recovery and the
seeded counter against a plain-Python replay."""

import collections
import uuid

import duckdb
from pyspark.sql import functions as F

import brute
from strata.plans import streams, words


def _stage(spark, folder, tmp_path, parts):
    """Copy word_lines into a folder table of several files, split by arrival order."""
    src = spark.read.parquet(f"{folder}/word_lines.parquet")
    staged = tmp_path / f"staged-{uuid.uuid4().hex[:6]}"
    ordered = src.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql").sql.Window.orderBy("arrived_at", "seq")))
    return src, ordered, str(staged)


def _write_part(ordered, staged, k):
    ordered.where(F.col("_part") == k).drop("_part").coalesce(1).write.mode("append").parquet(f"{staged}/word_lines.parquet")


def _counts(df):
    return {r.word: r["count"] for r in df.collect()}


def test_recoverable_counts_survive_restart(spark, folder, tmp_path):
    src, ordered, staged = _stage(spark, folder, tmp_path, 4)
    base = str(tmp_path / "job")
    _write_part(ordered, staged, 1)
    _write_part(ordered, staged, 2)
    streams.recoverable_counts(spark, staged, base, max_files=1)
    _write_part(ordered, staged, 3)
    _write_part(ordered, staged, 4)
    again = streams.recoverable_counts(spark, staged, base, max_files=1)
    assert _counts(again) == _counts(words.word_count(spark, folder))
    replay = streams.recoverable_counts(spark, staged, base, max_files=1)
    assert _counts(replay) == _counts(words.word_count(spark, folder))


def test_window_counts_over_many_batches(spark, folder, tmp_path):
    src, ordered, staged = _stage(spark, folder, tmp_path, 3)
    for k in (1, 2, 3):
        _write_part(ordered, staged, k)
    got = streams.stream_batch_counts(spark, staged)
    once = streams.stream_batch_counts(spark, folder)
    assert collections.Counter(tuple(r) for r in got.collect()) == collections.Counter(tuple(r) for r in once.collect())


def seeded_replay(folder, idle_ms, seeds):
    rows = duckdb.sql(f"SELECT seq, epoch_us(arrived_at) // 1000 AS t, line FROM '{folder}/word_lines.parquet'").fetchall()
    occ = []
    for seq, t, line in rows:
        for pos, w in enumerate(brute.split_keep_inner(line, ",")):
            occ.append((t, seq, pos, w))
    occ.sort()
    start = min(t for t, *_ in occ) if occ else 0
    state = {w: [c, start] for w, c in seeds.items()}
    out = {}
    for t, _seq, _pos, w in occ:
        c, last = state.get(w, [0, None])
        if last is not None and idle_ms is not None and t - last > idle_ms:
            c = 0
        state[w] = [c + 1, t]
        out[w] = (c + 1, t)
    return out, state


def test_seeded_counts_match_replay(spark, folder):
    expected, _ = seeded_replay(folder, streams.IDLE_MS, streams.SEEDS)
    got = {r.word: (r.total, int(r.last_seen.replace(tzinfo=__import__("datetime").timezone.utc).timestamp() * 1000))
           for r in streams.stream_seeded_counts(spark, folder).collect()}
    assert got == expected


def test_state_snapshot_holds_unseen_seeds(spark, folder):
    _, state = seeded_replay(folder, None, streams.SEEDS)
    got = {r.word: r.total for r in streams.stream_state_snapshot(spark, folder).collect()}
    assert got == {w: c for w, (c, _) in state.items()}
    assert got["dummy"] >= 100


def _stage_table(spark, folder, tmp_path, table, order, parts):
    from pyspark.sql import Window
    src = spark.read.parquet(f"{folder}/{table}.parquet")
    staged = str(tmp_path / f"staged-{uuid.uuid4().hex[:6]}")
    ordered = src.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    return ordered, staged


def _append(ordered, staged, table, k):
    ordered.where(F.col("_part") == k).drop("_part").coalesce(1).write.mode("append").parquet(f"{staged}/{table}.parquet")


def _bag(df, cols):
    return collections.Counter(tuple(r) for r in df.select(*cols).collect())


def test_flatten_stream_restart_matches_batch(spark, folder, tmp_path):
    ordered, staged = _stage_table(spark, folder, tmp_path, "app_log_lines", ["received_at", "line_id"], 3)
    base = str(tmp_path / "flat")
    _append(ordered, staged, "app_log_lines", 1)
    streams.flatten_stream(spark, staged, base, max_files=1)
    _append(ordered, staged, "app_log_lines", 2)
    _append(ordered, staged, "app_log_lines", 3)
    got = streams.flatten_stream(spark, staged, base, max_files=1)
    again = streams.flatten_stream(spark, staged, base, max_files=1)
    want = streams.stream_flatten_events(spark, folder)
    cols = streams.FLAT_STREAM_COLUMNS
    assert _bag(got, cols) == _bag(want, cols) == _bag(again, cols)


def test_dedup_stream_recognises_later_copies(spark, folder, tmp_path):
    ordered, staged = _stage_table(spark, folder, tmp_path, "app_log_lines", ["received_at", "line_id"], 2)
    base = str(tmp_path / "dedup")
    _append(ordered, staged, "app_log_lines", 1)
    streams.dedup_stream(spark, staged, base, max_files=1)
    _append(ordered, staged, "app_log_lines", 2)
    got = streams.dedup_stream(spark, staged, base, max_files=1)
    cols = ["line_id", "line", "first_received_at", "copies"]
    assert _bag(got, cols) == _bag(streams.stream_dedup_logs(spark, folder), cols)


def test_topic_consumer_restart_writes_each_record_once(spark, folder, tmp_path):
    ordered, staged = _stage_table(spark, folder, tmp_path, "topic_records", ["ts", "partition", "offset"], 3)
    base = str(tmp_path / "consume")
    _append(ordered, staged, "topic_records", 1)
    streams.consume_events(spark, staged, base, max_files=1)
    _append(ordered, staged, "topic_records", 2)
    _append(ordered, staged, "topic_records", 3)
    got = streams.consume_events(spark, staged, base, max_files=1)
    cols = streams.CONSUMED_COLUMNS
    want = streams.topic_consume_events(spark, folder)
    assert _bag(got, cols) == _bag(want, cols)
    assert max(_bag(got, ["partition", "offset", "pos"]).values(), default=1) == 1


def test_seeded_counts_exact_when_lines_arrive_out_of_order(spark, folder, tmp_path):
    ordered, staged = _stage_table(spark, folder, tmp_path, "word_lines", ["seq"], 3)
    for k in (1, 2, 3):
        _append(ordered, staged, "word_lines", k)
    got = {r.word: (r.total, int(r.last_seen.replace(tzinfo=__import__("datetime").timezone.utc).timestamp() * 1000))
           for r in streams.seeded_counts(spark, staged, str(tmp_path / "seeded"), max_files=1).collect()}
    expected, _ = seeded_replay(folder, streams.IDLE_MS, streams.SEEDS)
    assert got == expected
