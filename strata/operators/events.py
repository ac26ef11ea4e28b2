"""Typed tables cut from the flat event table, one per event kind.

Each kind's ``kv`` payload has a fixed field list.  Fields are text, except the integer
fields of comments, favorites and praise, which accept a JSON integer or a string of ASCII
digits with an optional minus inside INT range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import int_or_null

# Payload fields of each event kind, with their types.
EVENT_KINDS: dict[str, list[tuple[str, str]]] = {
    "display": [("action", "string"), ("goodsid", "string"), ("place", "string"), ("extend1", "string"),
                ("category", "string")],
    "newsdetail": [("entry", "string"), ("action", "string"), ("goodsid", "string"), ("showtype", "string"),
                   ("news_staytime", "string"), ("loading_time", "string"), ("type1", "string"),
                   ("category", "string")],
    "loading": [("action", "string"), ("loading_time", "string"), ("loading_way", "string"),
                ("extend1", "string"), ("extend2", "string"), ("type", "string"), ("type1", "string")],
    "ad": [("entry", "string"), ("action", "string"), ("content", "string"), ("detail", "string"),
           ("source", "string"), ("behavior", "string"), ("newstype", "string"), ("show_style", "string")],
    "notification": [("action", "string"), ("type", "string"), ("ap_time", "string"), ("content", "string")],
    "active_foreground": [("push_id", "string"), ("access", "string")],
    "active_background": [("active_source", "string")],
    "error": [("errorBrief", "string"), ("errorDetail", "string")],
    "comment": [("comment_id", "int"), ("userid", "int"), ("p_comment_id", "int"), ("content", "string"),
                ("addtime", "string"), ("other_id", "int"), ("praise_count", "int"), ("reply_count", "int")],
    "favorites": [("id", "int"), ("course_id", "int"), ("userid", "int"), ("add_time", "string")],
    "praise": [("id", "int"), ("userid", "int"), ("target_id", "int"), ("type", "int"), ("add_time", "string")],
}

EVENT_KEYS = ["line_id", "pos", "dt", "mid", "uid", "server_time", "event_time"]


def event_table(events: DataFrame, kind: str, keys: list[str] = EVENT_KEYS) -> DataFrame:
    """Rows of the flat event table whose ``event_name`` is exactly ``kind``, with the kind's
    payload fields parsed from ``kv`` (NULL when absent, null, or when ``kv`` is not an object)."""
    fields = EVENT_KINDS[kind]
    schema = ", ".join(f"`{name}` string" for name, _ in fields)
    payload = F.from_json(F.col("kv"), schema)
    rows = events.where(F.col("event_name") == kind).select(*keys, payload.alias("_p"))
    cols = []
    for name, typ in fields:
        raw = F.col(f"_p.`{name}`")
        cols.append((int_or_null(raw) if typ == "int" else raw).alias(name))
    return rows.select(*keys, *cols)
