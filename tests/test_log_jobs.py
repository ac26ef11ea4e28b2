"""Log jobs against the plain-Python rules in ``brute``."""

import collections
import json

import duckdb
import pytest

import brute
from strata.operators.events import EVENT_KINDS
from strata.plans import events, logs, streams, words


def raw_lines(folder):
    return duckdb.sql(f"SELECT line_id, line, received_at FROM '{folder}/app_log_lines.parquet'").fetchall()


def flat(folder):
    return [e for i, l, _ in raw_lines(folder) for e in brute.flatten(i, l)]


def as_dicts(df):
    return [r.asDict() for r in df.collect()]


def test_clean_and_route(spark, folder):
    rows = raw_lines(folder)
    kept = {i for i, l, _ in rows if l is not None and brute.shape_ok(l)}
    assert {r.line_id for r in logs.clean_logs(spark, folder).collect()} == kept
    routed = {r.line_id: r.topic for r in logs.log_ingest_route(spark, folder).collect()}
    assert set(routed) == kept
    by_id = {i: l for i, l, _ in rows}
    assert all(t == ("topic_start" if "start" in by_id[i] else "topic_event") for i, t in routed.items())


def _key(row):
    return (row["line_id"], row.get("pos"))


def test_flat_event_table(spark, folder):
    expected = {_key(e): e for e in flat(folder)}
    got = {_key(r): r for r in as_dicts(logs.event_log_flatten(spark, folder))}
    assert set(got) == set(expected)
    for k, e in expected.items():
        g = dict(got[k])
        g["kv"] = json.loads(g["kv"]) if g["kv"] is not None else None
        assert g == e, k


def test_extract_and_explode(spark, folder):
    expected = {}
    for i, l, _ in raw_lines(folder):
        row = brute.base_fields(i, l)
        if row:
            expected[i] = row
    got = {r["line_id"]: r for r in as_dicts(logs.extract_base_fields(spark, folder))}
    assert set(got) == set(expected)
    for i, e in expected.items():
        g = dict(got[i])
        assert (json.loads(g.pop("et")) if g["et"] is not None else None) == (json.loads(e.pop("et")) if e["et"] is not None else None)
        assert g == e
    exploded = {(r.line_id, r.pos): r.event_name for r in logs.explode_events(spark, folder).collect()}
    assert exploded == {(e["line_id"], e["pos"]): e["event_name"] for e in flat(folder)}


def test_start_table(spark, folder):
    expected = [brute.start_row(i, l) for i, l, _ in raw_lines(folder)]
    expected = {r["line_id"]: r for r in expected if r}
    got = {r["line_id"]: r for r in as_dicts(logs.start_log_table(spark, folder))}
    assert got == expected


def _starts_by_day(folder):
    out = []
    for i, l, _ in raw_lines(folder):
        r = brute.start_row(i, l)
        if r and r["t"] is not None and r["t"].isascii() and r["t"].isdigit() and len(r["t"]) <= 18:
            r["dt"] = brute.day_of_ms(int(r["t"]))
            out.append(r)
    return out


def test_daily_active_devices(spark, folder):
    groups = collections.defaultdict(list)
    for r in _starts_by_day(folder):
        groups[r["dt"]].append(r)
    expected = {
        d: (len(rs), sum(r["action"] == "2" for r in rs), len({r["mid"] for r in rs if r["mid"]}),
            len({r["uid"] for r in rs if r["uid"]}))
        for d, rs in groups.items()
    }
    got = {r.dt: (r.starts, r.failed, r.devices, r.users) for r in logs.daily_active_devices(spark, folder).collect()}
    assert got == expected


def test_app_version_adoption(spark, folder):
    rows = [r for r in _starts_by_day(folder) if r["mid"]]
    day = collections.defaultdict(set)
    ver = collections.defaultdict(set)
    for r in rows:
        day[r["dt"]].add(r["mid"])
        ver[(r["dt"], r["vn"])].add(r["mid"])
    got = {(r.dt, r.vn): (r.devices, r.share) for r in events.app_version_adoption(spark, folder).collect()}
    assert set(got) == set(ver)
    for k, mids in ver.items():
        assert got[k][0] == len(mids)
        assert got[k][1] == pytest.approx(len(mids) / len(day[k[0]]))


def test_daily_event_devices_and_estimates(spark, folder):
    groups = collections.defaultdict(list)
    for e in flat(folder):
        groups[(e["dt"], e["event_name"])].append(e)
    expected = {k: (len(v), len({e["mid"] for e in v if e["mid"]})) for k, v in groups.items()}
    got = {(r.dt, r.event_name): (r.events, r.devices) for r in logs.daily_event_devices(spark, folder).collect()}
    assert got == expected
    per_day = collections.defaultdict(lambda: (set(), set()))
    for e in flat(folder):
        if e["mid"]:
            per_day[e["dt"]][0].add(e["mid"])
        if e["uid"]:
            per_day[e["dt"]][1].add(e["uid"])
    approx = {r.dt: (r.approx_devices, r.approx_users) for r in logs.approx_daily_devices(spark, folder).collect()}
    assert set(approx) == {e["dt"] for e in flat(folder)}
    for d, (mids, uids) in per_day.items():
        assert abs(approx[d][0] - len(mids)) <= 0.05 * len(mids)
        assert abs(approx[d][1] - len(uids)) <= 0.05 * len(uids)


def test_loading_time_quantiles(spark, folder):
    groups = collections.defaultdict(list)
    for e in flat(folder):
        lt = e["kv"].get("loading_time") if isinstance(e["kv"], dict) else None
        if e["event_name"] in ("loading", "newsdetail") and isinstance(lt, str) and lt.isascii() and lt.isdigit():
            groups[(e["event_name"], e["nw"])].append(int(lt))
    got = {(r.event_name, r.nw): r for r in logs.loading_time_quantiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[k].n == n
        for q, v in ((0.5, got[k].p50), (0.95, got[k].p95)):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_late_arrival_report(spark, folder):
    groups = collections.defaultdict(list)
    for i, l, received in raw_lines(folder):
        got = l is not None and "start" not in l and brute.shape_ok(l)
        if got:
            server = int(brute.split_keep_inner(l, "|")[0])
            rec_ms = int(received.timestamp() * 1000)
            groups[received.astimezone(brute.dt.timezone.utc).date()].append(rec_ms - server)
    expected = {d: (len(v), sum(x > 3_600_000 for x in v), sum(x < 0 for x in v), max(v)) for d, v in groups.items()}
    got = {r.dt: (r.lines, r.late, r.early, r.max_delay_ms) for r in logs.late_arrival_report(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("kind", sorted(EVENT_KINDS))
def test_typed_event_tables(spark, folder, kind):
    expected = {(e["line_id"], e["pos"]): brute.typed_event(e, EVENT_KINDS[kind]) for e in flat(folder)
                if e["event_name"] == kind}
    job = getattr(events, f"events_{kind}")
    got = {(r["line_id"], r["pos"]): r for r in as_dicts(job(spark, folder))}
    assert got == expected


def test_event_reports(spark, folder):
    displays = [brute.typed_event(e, EVENT_KINDS["display"]) for e in flat(folder) if e["event_name"] == "display"]
    groups = collections.defaultdict(lambda: [0, 0])
    for d in displays:
        g = groups[(d["dt"], d["category"])]
        g[0] += d["action"] == "1"
        g[1] += d["action"] == "2"
    got = {(r.dt, r.category): (r.shown, r.clicked, r.ctr) for r in events.display_click_through(spark, folder).collect()}
    assert got == {k: (s, c, (c / s if s else None)) for k, (s, c) in groups.items()}

    ads = [brute.typed_event(e, EVENT_KINDS["ad"]) for e in flat(folder) if e["event_name"] == "ad"]
    funnel = collections.defaultdict(lambda: [0] * 6)
    for a in ads:
        slot = {"1": 0, "2": 1, "3": 2, "4": 3, "5": 4}.get(a["action"], 5)
        funnel[(a["dt"], a["source"])][slot] += 1
    got = {(r.dt, r.source): [r.requests, r.from_cache, r.slot_shown, r.ad_shown, r.clicks, r.other]
           for r in events.ad_action_funnel(spark, folder).collect()}
    assert got == dict(funnel)


def test_top_error_briefs(spark, folder):
    errs = [brute.typed_event(e, EVENT_KINDS["error"]) for e in flat(folder) if e["event_name"] == "error"]
    groups = collections.defaultdict(list)
    for e in errs:
        if e["errorBrief"] is not None:
            groups[e["errorBrief"]].append(e)
    order = sorted(groups, key=lambda b: (-len(groups[b]), b.encode("utf-8")))[:20]
    expected = [(i + 1, b, len(groups[b]), len({e["mid"] for e in groups[b] if e["mid"]}),
                 min(e["server_time"] for e in groups[b]), max(e["server_time"] for e in groups[b]))
                for i, b in enumerate(order)]
    assert [tuple(r) for r in events.top_error_briefs(spark, folder).orderBy("rank").collect()] == expected


def test_pack_then_flatten_is_identity(spark, folder):
    from pyspark.sql import functions as F
    from strata.operators import logs as L

    flat_df = events.flat_events(spark, folder)
    packed = events.pack_event_logs(spark, folder)
    again = L.flatten_event_logs(packed)
    renumbered = flat_df.withColumn(
        "pos", F.row_number().over(__import__("pyspark.sql").sql.Window.partitionBy("line_id").orderBy("pos")) - 1
    )
    cols = ["line_id", "pos", "server_time", "event_name", "event_time", "mid", "uid", "nw"]
    a = collections.Counter(tuple(r) for r in renumbered.select(*cols).collect())
    b = collections.Counter(tuple(r) for r in again.select(*cols).collect())
    assert a == b
    kv_a = {(r.line_id, r.pos): json.loads(r.kv) if r.kv else None for r in renumbered.collect()}
    kv_b = {(r.line_id, r.pos): json.loads(r.kv) if r.kv else None for r in again.collect()}
    assert kv_a == kv_b


def test_topic_publish_keys(spark, folder):
    expected = collections.Counter()
    for i, l, _ in raw_lines(folder):
        if l is None or not brute.shape_ok(l):
            continue
        key = None
        try:
            if "start" in l:
                obj = json.loads(l)
                key = obj.get("mid") if isinstance(obj, dict) else None
            else:
                body = json.loads(brute.split_keep_inner(l, "|")[1])
                cm = body.get("cm") if isinstance(body, dict) else None
                key = cm.get("mid") if isinstance(cm, dict) else None
        except ValueError:
            key = None
        expected[("topic_start" if "start" in l else "topic_event", key if isinstance(key, str) else None, l)] += 1
    got = collections.Counter(tuple(r) for r in streams.topic_publish(spark, folder).collect())
    assert got == expected


def test_topic_consume_events(spark, folder):
    recs = duckdb.sql(f"SELECT DISTINCT topic, \"partition\", \"offset\", value FROM '{folder}/topic_records.parquet' "
                      "WHERE topic = 'topic_event'").fetchall()
    expected = set()
    for _t, part, off, value in recs:
        for e in brute.flatten(0, value):
            expected.add((part, off, e["pos"], e["server_time"], e["event_name"], e["event_time"], e["mid"]))
    got = {(r.partition, r.offset, r.pos, r.server_time, r.event_name, r.event_time, r.mid)
           for r in streams.topic_consume_events(spark, folder).collect()}
    assert got == expected
    assert streams.topic_consume_events(spark, folder).count() == len(expected)


def test_stream_flatten_matches_batch(spark, folder):
    cols = ["line_id", "pos", "server_time", "dt", "mid", "uid", "event_name", "event_time", "kv"]
    a = collections.Counter(tuple(r) for r in streams.stream_flatten_events(spark, folder).select(*cols).collect())
    b = collections.Counter(tuple(r) for r in events.flat_events(spark, folder).select(*cols).collect())
    assert a == b


def test_device_sessions(spark, folder):
    evs = sorted((e for e in flat(folder) if e["mid"] and e["event_time"] is not None),
                 key=lambda e: (e["mid"], e["event_time"]))
    expected = set()
    cur = None
    for e in evs:
        if cur is None or e["mid"] != cur[0] or e["event_time"] - cur[2] > 1_800_000:
            if cur:
                expected.add((cur[0], cur[1], cur[2], cur[3], len(cur[4])))
            cur = [e["mid"], e["event_time"], e["event_time"], 0, set()]
        cur[2] = e["event_time"]
        cur[3] += 1
        cur[4].add(e["event_name"])
    if cur:
        expected.add((cur[0], cur[1], cur[2], cur[3], len(cur[4])))
    got = {tuple(r) for r in events.device_sessions(spark, folder).collect()}
    assert got == expected


def test_device_retention(spark, folder):
    active = collections.defaultdict(set)
    for e in flat(folder):
        if e["mid"]:
            active[e["mid"]].add(e["dt"])
    cohorts = collections.defaultdict(lambda: [0, 0, 0, 0])
    for mid, days in active.items():
        first = min(days)
        c = cohorts[first]
        c[0] += 1
        for i, n in enumerate((1, 7, 28)):
            c[i + 1] += any((d - first).days == n for d in days)
    got = {r.first_day: [r.devices, r.day_1, r.day_7, r.day_28] for r in events.device_retention(spark, folder).collect()}
    assert got == dict(cohorts)


def test_error_rate_by_version(spark, folder):
    groups = collections.defaultdict(lambda: [0, 0, set()])
    for e in flat(folder):
        g = groups[(e["dt"], e["vn"])]
        g[0] += 1
        if e["event_name"] == "error":
            g[1] += 1
            if e["mid"]:
                g[2].add(e["mid"])
    got = {(r.dt, r.vn): (r.events, r.errors, r.error_devices, r.errors_per_thousand)
           for r in events.error_rate_by_version(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, (n, errs, devs) in groups.items():
        assert got[k][:3] == (n, errs, len(devs))
        assert got[k][3] == pytest.approx(errs * 1000.0 / n)


def test_jobs_on_tables_without_rows(spark, folder, tmp_path):
    for table in ("app_log_lines", "topic_records", "word_lines"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    for job in (logs.event_log_flatten, logs.log_ingest_route, logs.start_log_table, logs.event_table_daily_load, words.partition_by_rule,
                streams.stream_flatten_events, streams.topic_consume_events):
        assert job(spark, str(tmp_path)).count() == 0, job.__name__
    assert {r.rows for r in events.typed_event_tables(spark, str(tmp_path)).collect()} == {0}
