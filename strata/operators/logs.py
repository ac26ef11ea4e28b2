"""App log lines: shape validation, topic routing, field extraction, event explosion,
the flat event table, the start-log table and the inverse packing.

Two line shapes exist.  A *start line* is one flat JSON object.  An *event line* is a
13-digit server time in epoch milliseconds, a ``|``, then a JSON object whose ``cm`` member
holds the device's common fields and whose ``et`` member is an array of events
``{"ett": ms, "en": kind, "kv": {...}}``.  A line is judged a start line whenever its text
contains ``start`` anywhere, which is how the collectors have always classified them.

Everything here is a narrow transformation: no shuffle until a caller aggregates, and the
same functions work unchanged on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.json import json_string, member_json_text, object_elements, sole_objects
from strata.functions.text import ascii_digits, brace_wrapped, split_keep_inner, utc_date_of_millis

# The 17 common fields every log line carries, in their usual order.
COMMON_FIELDS = ["mid", "uid", "vc", "vn", "l", "sr", "os", "ar", "md", "ba", "sv", "g", "hw", "t", "nw", "ln", "la"]

# The fields a start line adds to the common ones.
START_FIELDS = ["entry", "open_ad_type", "action", "loading_time", "detail", "extend1", "en"]

START_TOPIC = "topic_start"
EVENT_TOPIC = "topic_event"


def is_start_line(line: Column) -> Column:
    """Start lines are recognised by the substring ``start`` (case-sensitive, anywhere)."""
    return line.contains("start")


def _event_parts(line: Column) -> Column:
    return split_keep_inner(line, "|")


def event_shape_ok(line: Column) -> Column:
    """Exactly two '|'-separated parts: 13 ASCII digits, then a brace-wrapped text."""
    parts = _event_parts(line)
    return (F.size(parts) == 2) & ascii_digits(F.get(parts, 0), 13, 13) & brace_wrapped(F.get(parts, 1))


def shape_ok(line: Column) -> Column:
    """The validation rule: start lines must be brace-wrapped, other lines event-shaped.
    The JSON itself is not parsed."""
    return F.when(is_start_line(line), brace_wrapped(line)).otherwise(event_shape_ok(line))


def validate_start_logs(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep non-null lines that, stripped of U+0000..U+0020, begin with '{' and end with '}'."""
    line = F.col(line_col)
    return lines.where(line.isNotNull() & brace_wrapped(line))


def validate_event_logs(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep lines of exactly two '|'-separated parts: 13 ASCII digits, then a brace-wrapped text."""
    line = F.col(line_col)
    return lines.where(line.isNotNull() & F.coalesce(event_shape_ok(line), F.lit(False)))


def clean_logs(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep lines that pass the shape test; failures are dropped, repeats stay."""
    line = F.col(line_col)
    return lines.where(line.isNotNull() & F.coalesce(shape_ok(line), F.lit(False)))


def reject_reason(line: Column) -> Column:
    """Why a line fails the shape test, by the first rule that it breaks; NULL for a kept line."""
    parts = _event_parts(line)
    return (F.when(line.isNull(), "parts")
            .when(is_start_line(line), F.when(~brace_wrapped(line), "start_body"))
            .when(F.size(parts) != 2, "parts")
            .when(~ascii_digits(F.get(parts, 0), 13, 13), "server_time")
            .when(~brace_wrapped(F.get(parts, 1)), "event_body"))


def route_logs(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Tag every line with its topic, dropping nothing."""
    line = F.col(line_col)
    return lines.withColumn(
        "topic", F.when(is_start_line(line), F.lit(START_TOPIC)).otherwise(F.lit(EVENT_TOPIC))
    )


def ingest_route(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Validate then route: the collector's two interceptors in one narrow stage."""
    return route_logs(clean_logs(lines, line_col), line_col)


def event_bodies(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Kept event lines with ``server_time`` (BIGINT) and ``body`` (the JSON text)."""
    line = F.col(line_col)
    kept = clean_logs(lines, line_col).where(~is_start_line(line))
    parts = _event_parts(line)
    return kept.withColumn("server_time", F.get(parts, 0).cast("bigint")).withColumn("body", F.get(parts, 1))


def extract_base_fields(lines: DataFrame, keys: list[str] = COMMON_FIELDS, line_col: str = "line") -> DataFrame:
    """From kept event lines, the requested ``cm`` values (``''`` when absent or null), the raw
    ``et`` member as JSON text and the server time.  Lines whose body is not an object holding
    a ``cm`` object are dropped."""
    keys = [k.strip() for k in keys]
    bodies = event_bodies(lines, line_col)
    parsed = bodies.withColumn("_j", sole_objects(F.col("body"), "cm: map<string,string>, et: string"))
    cm = F.get("_j", F.lit(0))["cm"]
    parsed = parsed.where((F.size("_j") == 1) & cm.isNotNull())
    out = [F.col(c) for c in lines.columns if c != line_col]
    out += [F.coalesce(cm.getItem(k), F.lit("")).alias(k) for k in keys]
    out += [member_json_text(F.col("body"), "et", F.get("_j", F.lit(0))["et"]).alias("et"), F.col("server_time")]
    return parsed.select(*out)


def explode_events(df: DataFrame, column: str = "et") -> DataFrame:
    """One row per element of the JSON array in ``column`` that is an object with a non-null
    ``en``; other elements are skipped alone (positions still count).  Adds ``pos``,
    ``event_name`` and ``event_json``; the array column itself is dropped."""
    elems = object_elements(F.col(column), "$", F.from_json(F.col(column), "array<string>"))
    keep = [c for c in df.columns if c != column]
    exploded = df.select(*keep, F.posexplode(elems).alias("pos", "event_json"))
    ev = F.from_json("event_json", "en string")
    return (
        exploded.withColumn("_ev", ev)
        .where(F.col("event_json").startswith("{") & F.col("_ev.en").isNotNull())
        .withColumn("event_name", F.col("_ev.en"))
        .select(*keep, F.col("pos").cast("int").alias("pos"), "event_name", "event_json")
    )


def flatten_event_logs(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Raw log lines to one row per named event with its device's common fields.

    Columns: the ``keep`` input columns, ``pos``, ``server_time``, ``dt`` (UTC date of the
    server time), the 17 common fields (``''`` when absent), ``event_name``, ``event_time``
    (``ett`` as BIGINT, NULL unless digits) and ``kv`` (JSON text).  One parse of each body;
    all in one narrow stage.  The line checks are folded into the array that is exploded
    (a rejected line explodes to nothing) rather than written as filters, so an upstream
    repartition is not undone by filter pushdown and the parse runs where the rows are.
    The common fields and those of the events come from exploded objects too, so that a
    caller's filter on them reads the parsed values and does not parse the text again.
    """
    keep = list(keep) if keep is not None else [c for c in lines.columns if c != line_col]
    line = F.col(line_col)
    parts = _event_parts(line)
    valid = line.isNotNull() & ~is_start_line(line) & F.coalesce(event_shape_ok(line), F.lit(False))
    bodies = lines.select(
        *keep,
        F.when(valid, F.get(parts, 0).cast("bigint")).alias("server_time"),
        F.when(valid, F.get(parts, 1)).alias("_body"),
    )
    parsed = bodies.select("*", sole_objects(F.col("_body"), "cm: map<string,string>, et: array<string>").alias("_j"))
    objects = parsed.select(*keep, "server_time", "_body", F.inline(F.when(F.size("_j") == 1, F.col("_j"))).alias("_cm", "_et"))
    exploded = objects.select(
        *keep,
        "server_time",
        *[F.coalesce(F.col("_cm").getItem(k), F.lit("")).alias(k) for k in COMMON_FIELDS],
        F.posexplode(F.when(F.col("_cm").isNotNull(), object_elements(F.col("_body"), "$.et", F.col("_et")))).alias("pos", "_e"),
    )
    ev = F.when(F.col("_e").startswith("{"), F.from_json("_e", "ett string, en string, kv string"))
    events = exploded.select("*", F.inline(F.array(ev)).alias("_ett", "_en", "_kv")).where(F.col("_en").isNotNull())
    ett = F.col("_ett")
    return events.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        "server_time",
        utc_date_of_millis("server_time").alias("dt"),
        *COMMON_FIELDS,
        F.col("_en").alias("event_name"),
        F.when(ascii_digits(ett), ett.try_cast("bigint")).alias("event_time"),
        member_json_text(F.col("_e"), "kv", F.col("_kv")).alias("kv"),
    )


def start_log_table(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Kept start lines that are JSON objects, as the 24 text fields (NULL when absent)."""
    fields = COMMON_FIELDS + START_FIELDS
    line = F.col(line_col)
    kept = clean_logs(lines, line_col).where(is_start_line(line))
    schema = ", ".join(f"`{f}`: string" for f in fields)
    keep = [c for c in lines.columns if c != line_col]
    parsed = kept.select(*keep, sole_objects(line, schema).alias("_s")).where(F.size("_s") == 1)
    return parsed.select(*keep, *[F.get("_s", F.lit(0))[f].alias(f) for f in fields])


def pack_event_logs(events: DataFrame, key: str = "line_id") -> DataFrame:
    """Nest a flat event table back into event log lines, one per ``key``.

    The line is the server time as 13 digits, ``|``, then ``{"ap":"app","cm":{...},"et":[...]}``
    where ``cm`` holds the non-empty common fields and ``et`` the line's events in ``pos``
    order.  Flattening the result gives the events back with ``pos`` renumbered from 0,
    whatever characters the fields hold.
    """
    cm_entries = F.filter(
        F.array(*[F.struct(F.lit(k).alias("k"), F.col(k).alias("v")) for k in COMMON_FIELDS]),
        lambda e: e["v"].isNotNull() & (e["v"] != ""),
    )
    ev_json = F.concat(
        F.lit("{"),
        F.concat_ws(
            ",",
            F.when(F.col("event_time").isNotNull(),
                   F.concat(F.lit('"ett":'), json_string(F.col("event_time").cast("string")))),
            F.concat(F.lit('"en":'), json_string(F.col("event_name"))),
            F.when(F.col("kv").isNotNull(), F.concat(F.lit('"kv":'), F.col("kv"))),
        ),
        F.lit("}"),
    )
    per_event = events.select(
        key,
        "server_time",
        F.map_from_entries(cm_entries).alias("cm"),
        F.struct(F.col("pos"), ev_json.alias("j")).alias("ev"),
    )
    grouped = per_event.groupBy(key).agg(
        F.first("server_time").alias("server_time"),
        F.first("cm").alias("cm"),
        F.array_sort(F.collect_list("ev")).alias("evs"),
    )
    body = F.concat(
        F.lit('{"ap":"app","cm":'),
        F.to_json("cm"),
        F.lit(',"et":['),
        F.array_join(F.transform("evs", lambda e: e["j"]), ","),
        F.lit("]}"),
    )
    # '|' and 'start' can only occur inside JSON strings; writing them as \u escapes keeps
    # the JSON value and keeps the line an event line, so flattening gives the rows back.
    safe = F.replace(F.replace(body, F.lit("|"), F.lit("\\u007c")), F.lit("start"), F.lit("\\u0073tart"))
    return grouped.select(key, F.concat(F.lpad(F.col("server_time").cast("string"), 13, "0"), F.lit("|"), safe).alias("line"))
