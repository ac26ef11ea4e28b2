"""Property tests with generated rows: the split rule, masking and parsing, codecs, the pack
and flatten round trip, version rules and paging."""

import hashlib
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from strata.functions.text import brace_wrapped, split_keep_inner
from strata.operators import cells as C
from strata.operators import logs

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

pieces = st.lists(st.sampled_from(["a", "b", "", " ", "é", "x y", "|", ",", "\t", "{", "}", "start"]), max_size=8)


@SETTINGS
@given(st.lists(pieces.map("".join), min_size=1, max_size=20))
def test_split_and_brace_rules_match_python(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i long, line string")
    got = df.select("i", split_keep_inner("line", ",").alias("c"), split_keep_inner("line", "|").alias("p"),
                    brace_wrapped(F.col("line")).alias("b")).orderBy("i").collect()
    for r, line in zip(got, lines):
        assert r.c == brute.split_keep_inner(line, ",")
        assert r.p == brute.split_keep_inner(line, "|")
        assert r.b == brute.brace_ok(line)
    kept = {r.line_id for r in logs.clean_logs(df.withColumnRenamed("i", "line_id")).collect()}
    assert kept == {i for i, l in enumerate(lines) if brute.shape_ok(l)}


event = st.fixed_dictionaries({
    "en": st.sampled_from(["display", "ad", "error", "x y"]),
    "ett": st.one_of(st.none(), st.integers(0, 2**40).map(str)),
    "kv": st.one_of(st.none(), st.dictionaries(st.sampled_from(["action", "a b", "n"]),
                                               st.one_of(st.sampled_from(["|", "start", "a|b", "é", "", "x"]), st.text(max_size=3), st.integers(-5, 5)), max_size=3)),
})


@SETTINGS
@given(st.lists(st.tuples(st.dictionaries(st.sampled_from(["mid", "uid", "nw", "t"]), st.text(max_size=4), max_size=4),
                          st.lists(event, min_size=1, max_size=4)), min_size=1, max_size=6))
def test_pack_then_flatten_round_trip(spark, lines):
    rows = []
    for line_id, (cm, evs) in enumerate(lines):
        for pos, e in enumerate(evs):
            rows.append({"line_id": line_id, "pos": pos, "server_time": 1772323200000 + line_id,
                         **{k: cm.get(k, "") for k in logs.COMMON_FIELDS}, "event_name": e["en"],
                         "event_time": int(e["ett"]) if e["ett"] else None,
                         "kv": json.dumps(e["kv"]) if e["kv"] is not None else None})
    schema = ("line_id long, pos int, server_time long, " + ", ".join(f"{k} string" for k in logs.COMMON_FIELDS)
              + ", event_name string, event_time long, kv string")
    flat = spark.createDataFrame(rows, schema)
    again = logs.flatten_event_logs(logs.pack_event_logs(flat))
    got = sorted((r.line_id, r.pos, r.event_name, r.event_time, r.mid, json.loads(r.kv) if r.kv else None)
                 for r in again.collect())
    want = sorted((r["line_id"], r["pos"], r["event_name"], r["event_time"], r["mid"],
                   json.loads(r["kv"]) if r["kv"] else None) for r in rows)
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3", "k10", "2"]), st.sampled_from(["f1", "f2", "ext"]),
                          st.sampled_from(["a", "b"]), st.integers(0, 100), st.binary(min_size=1, max_size=3)),
                min_size=1, max_size=40),
       st.integers(1, 4))
def test_retention_is_idempotent_and_pages_partition(spark, cells, size):
    df = spark.createDataFrame([(r, f, q, t, bytearray(v)) for r, f, q, t, v in cells],
                               "row_key string, family string, qualifier string, ts long, value binary")
    policy = spark.createDataFrame([("f1", 0, 2, None), ("f2", 1, 3, 1)],
                                   "family string, min_versions int, max_versions int, ttl_seconds long")
    once = C.apply_retention(df, policy, 50_000)
    twice = C.apply_retention(once, policy, 50_000)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    cur = C.current_cells(df, 10**9)
    pages, seen, page_no = [], [], 1
    while True:
        rows = C.page(cur, page_no, size).collect()
        if not rows:
            break
        seen += sorted({r.row_key for r in rows})
        pages += [(r.row_key, r.family, r.qualifier) for r in rows]
        page_no += 1
    assert seen == sorted({r[0] for r in cells})
    assert sorted(pages) == sorted((r.row_key, r.family, r.qualifier) for r in cur.collect())


actions = st.lists(st.tuples(st.sampled_from(["u1", "u2", "u3"]), st.sampled_from(["a1", "a2", "u1"]),
                             st.sampled_from(["follow", "follow", "unfollow", "post"])), min_size=1, max_size=25)


cell_rows = st.lists(st.tuples(st.sampled_from(["r1", "r2"]), st.sampled_from(["f1", "f2"]), st.sampled_from(["a", "b"]),
                               st.integers(0, 6), st.binary(min_size=1, max_size=2),
                               st.one_of(st.none(), st.integers(0, 5))), min_size=1, max_size=15)
edit_rows = st.lists(st.tuples(st.sampled_from(["put", "delete_family", "delete_latest", "delete_column"]),
                               st.sampled_from(["r1", "r2", "r3"]), st.sampled_from(["f1", "f2"]),
                               st.sampled_from(["a", "b", "c"]), st.integers(0, 8),
                               st.one_of(st.none(), st.binary(min_size=1, max_size=2))), min_size=1, max_size=12)


@SETTINGS
@given(cell_rows, edit_rows)
def test_edit_replay_matches_python_and_puts_are_idempotent(spark, stored, edits):
    from strata.operators import cell_edits as E

    cells = spark.createDataFrame([(r, f, q, t, bytearray(v), ttl) for r, f, q, t, v, ttl in stored],
                                  "row_key string, family string, qualifier string, ts long, value binary, ttl_ms long")
    rows = [(i + 1, op, r, f, None if op == "delete_family" else q, t, None if v is None else bytearray(v))
            for i, (op, r, f, q, t, v) in enumerate(edits)]
    edit_df = spark.createDataFrame(rows, "edit_id long, op string, row_key string, family string, qualifier string, "
                                          "ts long, value binary")
    base = E.base_table(cells)
    got = {(r.row_key, r.family, r.qualifier, r.ts): (bytes(r.value), r.ttl_ms) for r in E.apply_edits(base, edit_df).collect()}
    want = brute.apply_edits(brute.merged_table(stored), [(i, op, r, f, q, t, None if v is None else bytes(v))
                                                          for i, op, r, f, q, t, v in rows])
    assert got == want
    once = E.put(base, edit_df)
    twice = E.put(once, edit_df)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
