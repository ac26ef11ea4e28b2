"""Stored tables that grow by loads: equal to one full build, and unmoved by a repeated load."""

import collections
import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

import brute
from strata.operators.event_table import EventTable, day_report
from strata.plans import logs

COLUMNS = ["line_id", "pos", "dt", "mid", "event_name", "event_time", "kv"]


def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_loads_equal_one_build(spark, folder, tmp_path):
    lines = spark.read.parquet(f"{folder}/app_log_lines.parquet")
    late = F.col("received_at") >= "2026-03-28"
    table = EventTable(spark, str(tmp_path / "events"))
    table.load(lines.where(~late))
    old = files(tmp_path)
    second = table.load(lines.where(late))
    assert old <= files(tmp_path)
    whole = EventTable(spark, str(tmp_path / "whole"))
    whole.load(lines)
    expected = rows(whole.events().select(*COLUMNS))
    assert rows(table.events().select(*COLUMNS)) == expected
    report = rows(day_report(table.events(), second))
    table.load(lines.sample(0.5, seed=1))
    assert rows(table.events().select(*COLUMNS)) == expected
    assert rows(day_report(table.events(), second)) == report


def test_day_report_of_the_last_load(spark, folder):
    days = collections.defaultdict(lambda: [0, 0, set(), set()])
    since = dt.datetime(2026, 3, 28, tzinfo=dt.timezone.utc)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for line_id, line, new in con.execute(f"SELECT line_id, line, received_at >= ? FROM '{folder}/app_log_lines.parquet'", [since]).fetchall():
        for event in brute.flatten(line_id, line):
            day = days[event["dt"]]
            day[0] += 1
            day[1] += bool(new)
            day[2] |= {event["mid"]} - {""}
            day[3].add(event["event_name"])
    expected = {(d, n, added, len(mids), len(kinds)) for d, (n, added, mids, kinds) in days.items()}
    assert {tuple(r) for r in logs.event_table_daily_load(spark, folder).collect()} == expected
