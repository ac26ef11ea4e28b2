"""Wide-column jobs against plain-Python replays, codecs and the small sample table."""

import collections

import duckdb
from pyspark.sql import functions as F

import brute
from strata.operators import cell_edits as E
from strata.operators import cells as C
from strata.plans import cells


def _cells(folder):
    return duckdb.sql(f"SELECT row_key, family, qualifier, ts, value, ttl_ms FROM '{folder}/wide_cells.parquet'").fetchall()


def _edits(folder, op=None):
    rows = duckdb.sql(f"SELECT edit_id, op, row_key, family, qualifier, ts, value FROM '{folder}/cell_edits.parquet'").fetchall()
    return [r for r in rows if op is None or r[1] == op]


def _table(df):
    return {(r.row_key, r.family, r.qualifier, r.ts): (bytes(r.value), r.ttl_ms) for r in df.collect()}


def test_an_expired_copy_hides_no_live_one(spark):
    cell = ("r", "f1", "name", 100)
    stored = spark.createDataFrame([(*cell, bytearray(b"z"), 5), (*cell, bytearray(b"a"), None)],
                                   "row_key string, family string, qualifier string, ts long, value binary, ttl_ms long")
    assert [bytes(r.value) for r in C.current_cells(stored, 1000).collect()] == [b"a"]


def test_puts_without_a_qualifier_are_left_out(spark):
    table = spark.createDataFrame([], "row_key string, family string, qualifier string, ts long, value binary, ttl_ms long")
    edits = spark.createDataFrame([(1, "put", "r", "f1", None, 5, bytearray(b"x")), (2, "put", "r", "f1", "q", 5, bytearray(b""))],
                                  "edit_id long, op string, row_key string, family string, qualifier string, ts long, value binary")
    for edited in (E.put(table, edits), E.apply_edits(table, edits)):
        assert [r.qualifier for r in edited.collect()] == ["q"]


def test_delete_latest_replay(spark, folder):
    expected = brute.apply_edits(brute.merged_table(_cells(folder)), _edits(folder, "delete_latest"))
    got = cells.cells_delete_latest(spark, folder)
    assert got.count() == len(expected)
    assert _table(got) == expected


def test_apply_edits_replay(spark, folder):
    expected = brute.apply_edits(brute.merged_table(_cells(folder)), _edits(folder))
    got = cells.cells_apply_edits(spark, folder)
    assert got.count() == len(expected)
    assert _table(got) == expected


def test_single_op_edits_agree_with_replay(spark, folder):
    base = E.base_table(spark.read.parquet(f"{folder}/wide_cells.parquet"))
    edits = spark.read.parquet(f"{folder}/cell_edits.parquet")
    for op, fn in [("put", E.put), ("delete_family", E.delete_family), ("delete_column", E.delete_column)]:
        only = edits.where(F.col("op") == op)
        assert _table(fn(base, only)) == _table(E.apply_edits(base, only)), op


def _decode_int(b):
    return int.from_bytes(b, "big", signed=True) if b is not None and len(b) == 4 else None


def _decode_text(b):
    return None if b is None else b.decode("utf-8", errors="replace")


def _current(folder):
    live = [c for c in _cells(folder) if c[5] is None or c[3] + c[5] >= cells.NOW_MS]
    cur = {}
    for (rk, fam, q, ts), (value, _ttl) in brute.merged_table(live).items():
        if (rk, fam, q) not in cur or cur[(rk, fam, q)][0] < ts:
            cur[(rk, fam, q)] = (ts, value)
    return cur


def test_cells_to_rows_and_sql(spark, folder):
    cur = _current(folder)
    rows = collections.defaultdict(dict)
    for (rk, fam, q), (_ts, value) in cur.items():
        rows[rk][(fam, q)] = value
    expected = {}
    for rk, cols in rows.items():
        rec = [rk]
        for name, fam, q, typ in cells.USER_COLUMNS:
            v = cols.get((fam, q))
            rec.append(_decode_int(v) if typ == "int" else _decode_text(v))
        expected[rk] = tuple(rec)
    got = {r.row_key: tuple(r) for r in cells.cells_to_rows(spark, folder).collect()}
    assert got == expected
    per_age = collections.defaultdict(list)
    for rec in expected.values():
        per_age[rec[3]].append(rec)
    want = {age: (len(rs), sum(r[7] is not None for r in rs), len({r[2] for r in rs if r[2] is not None}))
            for age, rs in per_age.items()}
    assert {r.age: (r.users, r.with_phone, r.names) for r in cells.cells_sql(spark, folder).collect()} == want


def test_value_filter_reads_bytes(spark, folder):
    expected = {(rk, fam, q, ts) for (rk, fam, q), (ts, v) in _current(folder).items() if "8" in _decode_text(v).lower()}
    got = {(r.row_key, r.family, r.qualifier, r.ts) for r in cells.cells_value_filter(spark, folder).collect()}
    assert got == expected


def orchard(spark):
    """A small table of trees (made up for the test): every third has no note in family f2."""
    rows = []
    for i in range(10):
        key = f"t{i:02d}"
        rows += [(key, "f1", "height", 1, (3 * i + 2).to_bytes(4, "big")), (key, "f1", "name", 1, f"tree {i % 4}".encode())]
        if i % 3:
            rows.append((key, "f2", "note", 1, b"pruned" if i % 2 else b"old graft"))
    return spark.createDataFrame(rows, "row_key string, family string, qualifier string, ts bigint, value binary")


def test_small_table_reads(spark):
    cur = C.current_cells(orchard(spark), 10)
    notes = [i for i in range(10) if i % 3]
    assert cur.count() == 20 + len(notes)
    assert C.select_columns(cur.where("row_key = 't04'"), ["f1"], [("f2", "note")]).count() == 3
    assert C.key_range(cur, "t02", "t05").count() == 6 + sum(2 <= i < 5 for i in notes)
    assert C.row_key_filter(cur, "less", "t03").count() == 6 + sum(i < 3 for i in notes)
    assert C.family_contains(cur, "F2").count() == len(notes)
    assert C.qualifier_contains(cur, "name").count() == 10
    assert C.value_contains(cur, "graft").count() == sum(i % 2 == 0 for i in notes)
    named = [i for i in range(10) if i % 4 == 1]
    want = 2 * len(named) + sum(i in notes for i in named)
    assert C.column_value_filter(cur, "f1", "name", "equal", b"tree 1").count() == want
    assert C.column_value_filter(cur, "f1", "name", "equal", b"tree 1", exclude_tested=True).count() == want - len(named)
    assert C.prefix_filter(cur, "t0").count() == cur.count()
    assert [C.page(cur, p, 4).select("row_key").distinct().count() for p in (1, 2, 3, 4)] == [4, 4, 2, 0]


def test_table_rules_beside_a_temporary_view(spark, folder):
    spark.range(1).createOrReplaceTempView("unrelated_view")
    rows = cells.cells_table_ddl(spark, folder).collect()
    assert {r["table"] for r in rows} == {"users"}
    assert {r["rule"] for r in rows} == {"min_versions", "max_versions", "ttl_seconds"}


def test_version_rules(spark):
    times = [0, 10, 20, 30, 40, 50, 55]
    versions = spark.createDataFrame([("r", "f", "q", t * 1000, b"v") for t in times],
                                     "row_key string, family string, qualifier string, ts bigint, value binary")
    policy = spark.createDataFrame([("f", 3, 5, 30)], "family string, min_versions int, max_versions int, ttl_seconds bigint")
    kept = lambda now: sorted(r.ts // 1000 for r in C.apply_retention(versions, policy, now * 1000).collect())
    assert kept(56) == [30, 40, 50, 55]
    assert kept(1000) == [40, 50, 55]
    no_ttl = spark.createDataFrame([("f", 3, 5, None)], "family string, min_versions int, max_versions int, ttl_seconds bigint")
    assert sorted(r.ts // 1000 for r in C.apply_retention(versions, no_ttl, 56_000).collect()) == [20, 30, 40, 50, 55]
    latest = C.latest_versions(versions, no_ttl, 56_000, 1).collect()
    assert [r.ts for r in latest] == [55_000]
    deleted = E.delete_latest(E.base_table(versions),
                              spark.createDataFrame([(1, "delete_latest", "r", "f", "q", 60_000, None)],
                                                    "edit_id long, op string, row_key string, family string, qualifier string, ts long, value binary"))
    assert [r.ts for r in C.latest_versions(deleted, no_ttl, 56_000, 1).collect()] == [50_000]


def test_bulk_prepare_writes_disjoint_sorted_files(spark, folder, tmp_path):
    lines = spark.read.parquet(f"{folder}/import_lines.parquet").select("line")
    path = str(tmp_path / "prepared")
    cells.bulk_prepare(cells.import_cells(lines), path, files=8)
    import pyarrow.parquet as pq
    import glob
    files = sorted(glob.glob(f"{path}/*.parquet"))
    assert 1 <= len(files) <= 8
    ranges = []
    for f in files:
        t = pq.read_table(f).to_pylist()
        keys = [(r["row_key"], r["family"], r["qualifier"]) for r in t]
        assert keys == sorted(keys)
        ranges.append((keys[0][0], keys[-1][0]))
    ranges.sort()
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
