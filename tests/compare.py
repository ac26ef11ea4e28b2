"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import json
import os
from pathlib import Path

import duckdb

TABLES = ["app_log_lines", "topic_records", "wide_cells", "family_policy", "cell_edits", "import_lines",
          "feed_posts", "feed_follows", "video_lines", "people_lines", "word_lines", "video_views"]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    return v


def normalize(rows, json_cols=()):
    out = []
    for r in rows:
        vals = []
        for i, v in enumerate(r):
            if i in json_cols and v is not None:
                v = json.dumps(json.loads(v), sort_keys=True)
            vals.append(_norm(v))
        out.append(tuple(vals))
    return collections.Counter(out)


def diff(spark_df, con, sql, json_cols=()):
    """Rows only in Spark's result and rows only in the SQL result (as Counters)."""
    got = normalize([tuple(r) for r in spark_df.collect()], json_cols)
    exp = normalize(con.execute(sql).fetchall(), json_cols)
    return got - exp, exp - got
