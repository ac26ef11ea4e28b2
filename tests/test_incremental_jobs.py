"""Jobs that keep a result right as input arrives or rules change, and searches along paths."""

import collections
import datetime as dt
import random

import duckdb
import pytest
from pyspark.sql import functions as F

import brute
from strata.operators import cells as C
from strata.operators.attribution import credit_latest
from strata.operators.sessions import session_steps, sessions
from strata.plans import cells, events, streams
from strata.sources import cell_tables as T

UTC = dt.timezone.utc


def final_counts(lines):
    counts = collections.Counter()
    for at, line in lines:
        end = (int(at.timestamp()) // 5 + 1) * 5
        for word in brute.split_keep_inner(line, ","):
            counts[dt.datetime.fromtimestamp(end, UTC).replace(tzinfo=None), word] += 1
    return {(word, n, ts) for (ts, word), n in counts.items()}


def all_files(folder):
    rows = duckdb.sql(f"SELECT word, count, epoch_ms(epoch_ms(ts)) FROM read_parquet('{folder.removeprefix('file:')}/**/*.parquet', hive_partitioning=false)")
    rows = rows.fetchall()
    assert len(rows) == len(set(rows))
    return set(rows)


def test_word_counts_folder_with_late_lines_and_restarts(spark, tmp_path):
    """Made-up lines in four files; later files hold lines of earlier windows."""
    rng, start = random.Random(2), dt.datetime(2026, 3, 1, 23, 59, 30, tzinfo=UTC)
    lines, table, base = [], str(tmp_path / "in" / "word_lines.parquet"), str(tmp_path / "job")
    for part in range(4):
        new = [(start + dt.timedelta(seconds=rng.randrange(90)), ",".join(rng.choices("abc", k=3))) for _ in range(30)]
        rows = [(i, at, line) for i, (at, line) in enumerate(new)]
        spark.createDataFrame(rows, "seq long, arrived_at timestamp, line string").coalesce(1).write.mode("append").parquet(table)
        lines += new
        if part != 1:
            result = streams.counts_to_parquet(spark, str(tmp_path / "in"), base, max_files=1)
            assert all_files(result.folder) == final_counts(lines)
    assert all_files(streams.counts_to_parquet(spark, str(tmp_path / "in"), base).folder) == final_counts(lines)


def test_every_page_reads_from_its_first_key(spark, folder):
    stored = spark.read.parquet(f"{folder}/wide_cells.parquet")
    size = 40
    index = C.page_index(C.current_cells(stored, cells.NOW_MS), size).cache()
    pages = index.count()
    assert [r.rows for r in index.orderBy("page").collect()][:-1] == [size] * (pages - 1)
    for page in (1, pages, pages + 1):
        whole = C.page_of_table(stored, cells.NOW_MS, page, size).select(*C.READ_COLUMNS)
        direct = C.indexed_page(stored, index, page, cells.NOW_MS).select(*C.READ_COLUMNS)
        assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, whole.collect()))


def visible(table, rules, now):
    columns = collections.defaultdict(list)
    for (row, family, qualifier, ts), (value, ttl) in table.items():
        if ttl is None or ts + ttl >= now:
            columns[row, family, qualifier].append((ts, value))
    out = set()
    for column, versions in columns.items():
        least, most, seconds = rules.get(column[1], (0, 1, None))
        for rank, (ts, value) in enumerate(sorted(versions, reverse=True), 1):
            if rank <= most and (rank <= least or seconds is None or ts >= now - seconds * 1000):
                out.add((*column, ts, value, rank))
    return out


def test_edited_table_read_by_its_own_rules(spark, folder):
    def rows(table, columns):
        return duckdb.sql(f"SELECT {columns} FROM '{folder}/{table}.parquet'").fetchall()

    stored = brute.merged_table(rows("wide_cells", "row_key, family, qualifier, ts, value, ttl_ms"))
    edited = brute.apply_edits(stored, rows("cell_edits", "edit_id, op, row_key, family, qualifier, ts, value"))
    rules = {r[0]: r[1:] for r in rows("family_policy", "family, min_versions, max_versions, ttl_seconds")}
    got = cells.cells_table_lifecycle(spark, folder).collect()
    assert {(*r[:4], bytes(r.value), r.version) for r in got} == visible(edited, rules, cells.EDITED_NOW_MS)


def test_changed_rules_change_the_same_read(spark, tmp_path):
    policy = spark.createDataFrame([("it's.a", 0, 1, None)], "family string, min_versions int, max_versions int, ttl_seconds long")
    spark.sql("DROP TABLE IF EXISTS ruled_cells")
    for _ in range(2):
        T.create_cell_table(spark, "ruled_cells", str(tmp_path / "empty"), policy)
    made = [("r", f, "q", ts, bytearray(b"v"), None) for f in ("it's.a", "none") for ts in (1000, 2000, 3000)]
    T.replace_cells(spark, "ruled_cells", spark.createDataFrame(made, T.CELLS), str(tmp_path / "cells"))

    def times(now=3000):
        return sorted((r.family, r.ts) for r in T.visible_cells(spark, "ruled_cells", now).collect())

    assert times() == [("it's.a", 3000), ("none", 3000)]
    T.set_family_rules(spark, "ruled_cells", "it's.a", max_versions=3)
    assert times() == [("it's.a", 1000), ("it's.a", 2000), ("it's.a", 3000), ("none", 3000)]
    T.set_family_rules(spark, "ruled_cells", "it's.a", ttl_seconds=1, min_versions=1)
    assert times() == [("it's.a", 2000), ("it's.a", 3000), ("none", 3000)]
    assert times(9000) == [("it's.a", 3000), ("none", 3000)]
    spark.sql("DROP TABLE ruled_cells")


def steps_taken(rows, steps):
    """How many steps in order, trying rows of one time in the order of the steps."""
    done = 0
    for _, name in sorted(rows, key=lambda r: (r[0], steps.index(r[1]) if r[1] in steps else -1)):
        done += done < len(steps) and name == steps[done]
    return done


@pytest.mark.parametrize("batch", ["3", "10000"])
def test_steps_of_sessions_cut_into_slices(spark, batch):
    rng = random.Random(4)
    rows = [("busy" if rng.random() < 0.6 else f"k{rng.randrange(9)}", rng.randrange(900) // 3 * 3, rng.choice("abcx")) for _ in range(900)]
    table = spark.createDataFrame(rows + rows[:50], "k string, t long, name string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    got = {(r.k, r.session_start): r.reached for r in session_steps(table, "k", "t", 4, "name", ["a", "b", "c"], partitions=7).collect()}
    whole = sessions(table, "k", "t", 4).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {(s.k, s.session_start): steps_taken([(t, n) for k, t, n in rows if k == s.k and s.session_start <= t <= s.session_end], ["a", "b", "c"])
                   for s in whole}
    assert {0, 1, 2, 3} == set(got.values())


def flat(folder):
    return [e for i, line in duckdb.sql(f"SELECT line_id, line FROM '{folder}/app_log_lines.parquet'").fetchall() for e in brute.flatten(i, line)]


def test_session_funnel_per_day(spark, folder):
    seen = collections.defaultdict(list)
    for e in flat(folder):
        if e["mid"] and e["event_time"] is not None:
            seen[e["mid"]].append((e["event_time"], e["event_name"]))
    days = collections.defaultdict(lambda: [0, 0, 0, 0])
    for rows in seen.values():
        rows.sort()
        starts = [i for i, (t, _) in enumerate(rows) if i == 0 or t - rows[i - 1][0] > 1_800_000]
        for a, b in zip(starts, [*starts[1:], len(rows)]):
            done = steps_taken(rows[a:b], list(events.FUNNEL.values()))
            for n in range(done + 1):
                days[brute.day_of_ms(rows[a][0])][n] += 1
    assert {r.dt: list(r)[1:] for r in events.session_funnel(spark, folder).collect()} == days


def test_product_performance(spark, folder):
    totals = collections.defaultdict(lambda: [0, 0, 0, 0, 0, set()])
    place = {("display", "1"): 0, ("display", "2"): 1, ("newsdetail", "2"): 2, ("newsdetail", "3"): 3}
    for e in flat(folder):
        kv = e["kv"] if isinstance(e["kv"], dict) else {}
        if e["event_name"] == "favorites":
            product = str(kv["course_id"]) if kv.get("course_id") is not None else None
        else:
            product = brute.json_text(kv.get("goodsid")) if e["event_name"] in ("display", "newsdetail") else None
        if product:
            at = 4 if e["event_name"] == "favorites" else place.get((e["event_name"], brute.json_text(kv.get("action"))))
            if at is not None:
                totals[product][at] += 1
            totals[product][5] |= {e["mid"]} - {""}
    assert {r.product: list(r)[1:] for r in events.product_performance(spark, folder).collect()} == {p: [*t[:5], len(t[5])] for p, t in totals.items()}


def test_saves_credited_to_the_latest_click(spark, folder):
    clicks, saves = set(), set()
    for e in flat(folder):
        kv = e["kv"] if isinstance(e["kv"], dict) else {}
        if e["mid"] and e["event_time"] is not None:
            if e["event_name"] == "ad" and brute.json_text(kv.get("action")) == "5":
                clicks.add((e["mid"], e["event_time"], brute.json_text(kv.get("source"))))
            if e["event_name"] == "favorites":
                saves.add((e["mid"], e["event_time"], kv.get("course_id")))
    totals, credited = collections.defaultdict(lambda: [0, 0, 0]), collections.Counter()
    for mid, at, _ in saves:
        near = [c for c in clicks if c[0] == mid and 0 <= at - c[1] <= events.DAY_MS]
        if near:
            credited[max(near, key=lambda c: (c[1], c[2] is not None, c[2] or ""))] += 1
    for click in clicks:
        for i, n in enumerate((1, int(credited[click] > 0), credited[click])):
            totals[brute.day_of_ms(click[1]), click[2]][i] += n
    assert {(r.dt, r.source): list(r)[2:] for r in events.ad_conversion_attribution(spark, folder).collect()} == totals


def test_credit_at_equal_times_and_at_the_limit(spark):
    causes = spark.createDataFrame([("k", 5, None), ("k", 5, "a"), ("k", 5, "b"), ("k", 29, "c")], "k string, t long, name string")
    effects = spark.createDataFrame([("k", t, t) for t in (4, 5, 15, 16, 29, 39, 40)] + [("other", 5, 0)], "k string, t long, credited int")
    got = credit_latest(causes, effects.withColumnRenamed("credited", "n"), "k", "t", "name", 10).collect()
    assert {(r.k, r.t): r.cause for r in got} == {("k", 4): None, ("k", 5): "b", ("k", 15): "b", ("k", 16): None, ("k", 29): "c",
                                                  ("k", 39): "c", ("k", 40): None, ("other", 5): None}


def test_history_of_records(spark, folder):
    stored = brute.merged_table(duckdb.sql(f"SELECT row_key, family, qualifier, ts, value, ttl_ms FROM '{folder}/wide_cells.parquet'").fetchall())
    columns = {(fam, qual): (i, typ) for i, (_, fam, qual, typ) in enumerate(cells.USER_COLUMNS)}
    versions = collections.defaultdict(list)
    for (row, fam, qual, ts), (value, _) in stored.items():
        if (fam, qual) in columns:
            i, typ = columns[fam, qual]
            text = value.decode("utf-8", errors="replace") if typ == "string" else None
            versions[row].append((ts, i, text if typ == "string" else int.from_bytes(value, "big", signed=True) if len(value) == 4 else None))
    expected = set()
    for row, changes in versions.items():
        states, state = [], [None] * 8
        for ts in sorted({c[0] for c in changes}):
            for _, i, value in (c for c in changes if c[0] == ts):
                state[i] = value
            if not states or states[-1][1] != tuple(state):
                states.append((ts, tuple(state)))
        expected |= {(row, ts, until, *s) for (ts, s), until in zip(states, [*(t for t, _ in states[1:]), None])}
    got = cells.user_history(spark, folder).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_people_lines_are_accepted_or_refused_once(spark, tmp_path):
    """Made-up lines, loaded in two runs."""
    lines = ["1 Ann 33", "1 Ann 33", "2  -4", "3 Bob", "", None, "4 Cy +07 x", "5 Di 4.5", "6 Ed 99999999999", "7\tFay 3", " a 1", "8 Gil ٣", "9 Hal +-1"]
    for run in range(2):
        rows = [(100 * run + i, line) for i, line in enumerate(lines)]
        spark.createDataFrame(rows, "line_id long, line string").coalesce(1).write.mode("append").parquet(str(tmp_path / "import_lines.parquet"))
        accepted, refused = streams.load_people(spark, str(tmp_path), str(tmp_path / "job"), max_files=1)
    good = {0: ("1", "Ann", 33), 1: ("1", "Ann", 33), 2: ("2", "", -4), 6: ("4", "Cy", 7), 10: ("", "a", 1)}
    bad = {3: "short", 4: "short", 5: "short", 7: "age", 8: "age", 9: "short", 11: "age", 12: "age"}
    assert sorted(map(tuple, accepted.collect())) == sorted((100 * run + i, *p) for run in range(2) for i, p in good.items())
    assert sorted((r.line_id, r.reason) for r in refused.collect()) == sorted((100 * run + i, why) for run in range(2) for i, why in bad.items())


def test_ad_attribution_reads_each_event_once(spark, data_root, monkeypatch):
    read = spark.sparkContext.accumulator(0)
    flat = events.flat_events(spark, str(data_root / "sf0.001"))

    def count(value):
        read.add(1)
        return True

    counted = flat.where(F.udf(count, "boolean").asNondeterministic()("line_id"))
    monkeypatch.setattr(events, "flat_events", lambda *_: counted)
    events.ad_conversion_attribution(spark, str(data_root / "sf0.001")).collect()
    assert read.value == flat.count()
