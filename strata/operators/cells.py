"""Versioned wide-column tables kept as long-form cells.

A table is a DataFrame ``cells(row_key, family, qualifier, ts, value BINARY [, ttl_ms])``:
one row per stored version of one column of one row.  Reads pick the newest live version
of each column, row filters keep or drop whole rows, cell filters keep single cells, and
edits are set-at-a-time: they take the table and a DataFrame of changes and return the new
table.  Row keys compare as UTF-8 bytes, which is Spark's default string order; values
compare as unsigned bytes, which is Spark's BINARY order.

Order of operations on a read: drop expired cells, merge duplicate versions, apply the
family version rules, choose versions, apply row filters, then cell filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.binary import bytes_to_int, bytes_to_text, int_to_bytes, text_to_bytes
from strata.operators.ranking import row_numbers

COLUMN_KEY = ["row_key", "family", "qualifier"]
CELL_KEY = [*COLUMN_KEY, "ts"]
CELL_COLUMNS = [*CELL_KEY, "value", "ttl_ms"]
READ_COLUMNS = [*CELL_KEY, "value"]

# Version rules of a family without a policy row: keep one version, no minimum, no expiry.
DEFAULT_MIN_VERSIONS = 0
DEFAULT_MAX_VERSIONS = 1

# Largest family policy that is broadcast to every task instead of joined by a shuffle.
POLICY_BROADCAST_LIMIT = 100_000


def with_ttl(cells: DataFrame) -> DataFrame:
    return cells if "ttl_ms" in cells.columns else cells.withColumn("ttl_ms", F.lit(None).cast("bigint"))


def merge_versions(cells: DataFrame) -> DataFrame:
    """One cell per (row_key, family, qualifier, ts): the greatest value in unsigned byte
    order, then the greatest ttl_ms with NULL lowest.  The aggregate is partial before the
    shuffle, so many stored copies of one cell collapse where they are read."""
    cells = with_ttl(cells)
    best = F.max(F.struct(F.col("value"), F.col("ttl_ms"))).alias("_b")
    return cells.groupBy(*CELL_KEY).agg(best).select(*CELL_KEY, F.col("_b.value").alias("value"),
                                                    F.col("_b.ttl_ms").alias("ttl_ms"))


def live(cells: DataFrame, now_ms: int) -> Column:
    """Predicate: the cell's own time-to-live has not run out at ``now_ms``."""
    return F.col("ttl_ms").isNull() | ((F.col("ts") + F.col("ttl_ms")) >= F.lit(now_ms))


def expire(cells: DataFrame, now_ms: int) -> DataFrame:
    """Drop cells whose ``ttl_ms`` has run out; repeated rows stay repeated."""
    cells = with_ttl(cells)
    return cells.where(live(cells, now_ms))


def live_versions(cells: DataFrame, now_ms: int) -> DataFrame:
    """Versions of the cells that have not expired; an expired copy hides none that lives on."""
    return merge_versions(expire(cells, now_ms))


def current_cells(cells: DataFrame, now_ms: int) -> DataFrame:
    """The newest live version of every column: one aggregate, partial before the shuffle."""
    newest = F.max(F.struct(F.col("ts"), F.col("value"))).alias("_n")
    return (live_versions(cells, now_ms).groupBy(*COLUMN_KEY).agg(newest)
            .select(*COLUMN_KEY, F.col("_n.ts").alias("ts"), F.col("_n.value").alias("value")))


def rank_versions(cells: DataFrame, limit: int | None = None) -> DataFrame:
    """Add ``version``: 1 for the newest version of each column, 2 for the next, ...  With a
    literal ``limit`` Spark trims each column to that many rows before the shuffle."""
    w = Window.partitionBy(*COLUMN_KEY).orderBy(F.desc("ts"))
    ranked = cells.withColumn("version", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("version") <= limit) if limit else ranked


def apply_family_rules(ranked: DataFrame, policy: DataFrame, now_ms: int) -> DataFrame:
    """Keep a version if ``version <= max_versions`` and (``version <= min_versions`` or no
    TTL or ``ts >= now - ttl_seconds*1000``).  The policy has one row per family; it is
    broadcast once its row count is checked.  Families without a row keep one version and
    never expire."""
    rules = policy.select("family", "min_versions", "max_versions", "ttl_seconds")
    if rules.count() <= POLICY_BROADCAST_LIMIT:
        rules = F.broadcast(rules)
    joined = ranked.join(rules, "family", "left")
    mn = F.coalesce(F.col("min_versions"), F.lit(DEFAULT_MIN_VERSIONS))
    mx = F.coalesce(F.col("max_versions"), F.lit(DEFAULT_MAX_VERSIONS))
    ttl = F.col("ttl_seconds")
    keep = (F.col("version") <= mx) & (
        (F.col("version") <= mn) | ttl.isNull() | (F.col("ts") >= F.lit(now_ms) - ttl * 1000)
    )
    return joined.where(keep).drop("min_versions", "max_versions", "ttl_seconds")


def latest_versions(cells: DataFrame, policy: DataFrame, now_ms: int, n: int) -> DataFrame:
    """The newest ``n`` retained versions of every column, with ``version`` (1 = newest)."""
    ranked = rank_versions(live_versions(cells, now_ms))
    return apply_family_rules(ranked, policy, now_ms).where(F.col("version") <= n)


def apply_retention(cells: DataFrame, policy: DataFrame, now_ms: int) -> DataFrame:
    """Apply each family's version limits and TTL to the merged versions (per-cell TTL is
    carried, not applied)."""
    ranked = rank_versions(merge_versions(cells))
    return apply_family_rules(ranked, policy, now_ms).select(*CELL_COLUMNS)


def compact(cells: DataFrame, policy: DataFrame, now_ms: int) -> DataFrame:
    """Expired cells, surplus versions and duplicates removed, in that order."""
    return apply_retention(expire(cells, now_ms), policy, now_ms)


# ---------------------------------------------------------------- filters

def select_columns(cells: DataFrame, families: list[str] = (), columns: list[tuple[str, str]] = ()) -> DataFrame:
    """Whole families together with single ``(family, qualifier)`` columns."""
    cond = F.lit(False)
    if families:
        cond = cond | F.col("family").isin(list(families))
    for fam, qual in columns:
        cond = cond | ((F.col("family") == fam) & (F.col("qualifier") == qual))
    return cells.where(cond)


_COMPARE = {
    "less": lambda c, v: c < v, "less_or_equal": lambda c, v: c <= v,
    "equal": lambda c, v: c == v, "not_equal": lambda c, v: c != v,
    "greater_or_equal": lambda c, v: c >= v, "greater": lambda c, v: c > v,
}


def row_key_filter(cells: DataFrame, op: str, key: str) -> DataFrame:
    """Row filter on the byte order of the key; pushed to the Parquet scan."""
    return cells.where(_COMPARE[op](F.col("row_key"), F.lit(key)))


def key_range(cells: DataFrame, start: str | None = None, stop: str | None = None) -> DataFrame:
    """Half-open key range ``[start, stop)``; a missing bound is open."""
    if start is not None:
        cells = cells.where(F.col("row_key") >= start)
    if stop is not None:
        cells = cells.where(F.col("row_key") < stop)
    return cells


def prefix_filter(cells: DataFrame, prefix: str) -> DataFrame:
    """Rows whose key starts with ``prefix``."""
    return cells.where(F.col("row_key").startswith(prefix))


def family_contains(cells: DataFrame, text: str) -> DataFrame:
    """Cells whose family contains ``text``, ignoring case."""
    return cells.where(F.lower("family").contains(text.lower()))


def qualifier_contains(cells: DataFrame, text: str) -> DataFrame:
    """Cells whose qualifier contains ``text`` (case-sensitive)."""
    return cells.where(F.col("qualifier").contains(text))


def value_contains(cells: DataFrame, text: str) -> DataFrame:
    """Cells whose raw bytes, read as UTF-8 text and lower-cased, contain ``text``."""
    return cells.where(F.lower(bytes_to_text("value")).contains(text.lower()))


def column_value_filter(current: DataFrame, family: str, qualifier: str, op: str, value: bytes,
                        keep_missing: bool = True, exclude_tested: bool = False,
                        tested_current: DataFrame | None = None) -> DataFrame:
    """Row filter on one column's current value.  Rows whose tested column compares true pass;
    rows without the column pass too unless ``keep_missing`` is false.  With
    ``exclude_tested`` the tested column is left out of the result.  ``current`` holds one
    cell per column, so the flag table has one row per row key; ``tested_current`` may give
    the current cells of the tested column alone (read with the column pushed into the
    scan), which spares a second pass over the whole table."""
    tested = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    passes = _COMPARE[op](F.col("value"), F.lit(bytearray(value)))
    # One flag per row that has the tested column; a left join (not a window over whole
    # rows) keeps a very wide row from landing in one task, and adaptive execution can
    # split a skewed join partition.
    source = current if tested_current is None else tested_current
    flags = source.where(tested).select(F.col("row_key").alias("_rk"), passes.alias("_ok"))
    joined = current.join(flags, F.col("row_key") == F.col("_rk"), "left")
    row_ok = F.coalesce(F.col("_ok"), F.lit(False)) | (F.col("_rk").isNull() & F.lit(keep_missing))
    out = joined.where(row_ok).drop("_rk", "_ok")
    if exclude_tested:
        out = out.where(~tested)
    return out


def page_keys(current: DataFrame, page_no: int, size: int) -> DataFrame:
    """``(row_key, row_no)`` of the rows on one 1-based page in key order; at most ``size``
    rows, gathered by a distributed top-k bounded by ``page_no * size``."""
    start = (page_no - 1) * size
    keys = current.select("row_key").distinct().orderBy("row_key").offset(start).limit(size)
    return keys.withColumn("row_no", (F.row_number().over(Window.orderBy("row_key")) + start).cast("int"))


def page(current: DataFrame, page_no: int, size: int) -> DataFrame:
    """One 1-based page of whole rows in key order, with ``row_no``; a page past the end is
    empty.  The page's keys are few (``size``), so they are broadcast."""
    return current.join(F.broadcast(page_keys(current, page_no, size)), "row_key")


def page_of_table(cells: DataFrame, now_ms: int, page_no: int, size: int) -> DataFrame:
    """A page read from stored cells.  One pass over the table finds the page's keys; there
    are at most ``size`` of them, so they come back as a literal list, and the page's current
    cells are then read with that list pushed into the scan as a key filter."""
    found = page_keys(current_cells(cells, now_ms), page_no, size).collect()
    spark = cells.sparkSession
    numbered = spark.createDataFrame([(r.row_key, r.row_no) for r in found], "row_key string, row_no int")
    rows = cells.where(F.col("row_key").isin([r.row_key for r in found]))
    return current_cells(rows, now_ms).join(F.broadcast(numbered), "row_key")


def page_index(current: DataFrame, size: int) -> DataFrame:
    """Every page of ``size`` whole rows in key order: ``page`` (from 1), ``start_key``, ``end_key``,
    ``rows`` and ``cells``.  Keys are numbered where they are sorted, so no task sees them all."""
    rows = row_numbers(current.groupBy("row_key").agg(F.count("*").alias("cells")), [F.asc("row_key")], "row_no")
    return rows.groupBy(F.ceil(F.col("row_no") / size).alias("page")).agg(
        F.min("row_key").alias("start_key"), F.max("row_key").alias("end_key"), F.count("*").alias("rows"), F.sum("cells").alias("cells"))


def indexed_page(cells: DataFrame, index: DataFrame, page_no: int, now_ms: int) -> DataFrame:
    """The current cells of one page, read from stored cells by its keys; none past the last page."""
    found = index.where(F.col("page") == page_no).first()
    rows = cells.where(F.col("row_key").between(found.start_key, found.end_key)) if found else cells.limit(0)
    return current_cells(rows, now_ms)


def multi_get(current: DataFrame, keys: list[str]) -> DataFrame:
    """One result per requested key: its current cells, or one row of NULLs for an unknown key."""
    spark = current.sparkSession
    wanted = spark.createDataFrame([(k,) for k in keys], "request_key string")
    found = current.where(F.col("row_key").isin(list(keys)))
    return F.broadcast(wanted).join(found, F.col("request_key") == F.col("row_key"), "left").drop("row_key")


# ---------------------------------------------------------------- codecs

def cells_to_rows(current: DataFrame, mapping: list[tuple[str, str, str, str]]) -> DataFrame:
    """Decode current cells into one typed row per row key.

    ``mapping`` lists ``(name, family, qualifier, type)`` with type ``int`` (4-byte
    big-endian) or ``string`` (UTF-8, invalid bytes replaced).  Unmapped cells are ignored,
    but a row with only such cells still yields a row of NULLs.
    """
    aggs = []
    for name, fam, qual, _typ in mapping:
        pick = F.when((F.col("family") == fam) & (F.col("qualifier") == qual), F.col("value"))
        aggs.append(F.max(pick).alias(name))
    rows = current.groupBy("row_key").agg(*aggs)
    out = [F.col("row_key")]
    for name, _fam, _qual, typ in mapping:
        out.append((bytes_to_int(name) if typ == "int" else bytes_to_text(name)).alias(name))
    return rows.select(*out)


def rows_to_cells(df: DataFrame, key: str, mapping: list[tuple[str, str, str, str]], ts_ms: int) -> DataFrame:
    """Encode typed records as cells, one per non-null field: ``(column, family, qualifier,
    type)`` with type ``int`` (4-byte big-endian) or ``string`` (UTF-8)."""
    entries = []
    for col, fam, qual, typ in mapping:
        enc = int_to_bytes(col) if typ == "int" else text_to_bytes(F.col(col))
        entries.append(F.struct(F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"), enc.alias("value")))
    exploded = df.select(F.col(key).alias("row_key"), F.inline(F.array(*entries)))
    return exploded.where(F.col("value").isNotNull()).select(
        "row_key", "family", "qualifier", F.lit(ts_ms).cast("bigint").alias("ts"), "value"
    )


def row_history(cells: DataFrame, mapping: list[tuple[str, str, str, str]]) -> DataFrame:
    """Every state that each row has had, decoded as in :func:`cells_to_rows`, with the time from
    which it held (``valid_from``) and that of the next state (``valid_to``, NULL for the last).

    A state takes each column's newest version up to its time.  A version that changes no
    decoded value starts no state.
    """
    at_time = cells.groupBy("row_key", "ts").agg(*[
        F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == qual), F.col("value"))).alias(name) for name, fam, qual, _ in mapping])
    names = [name for name, *_ in mapping]
    in_order = Window.partitionBy("row_key").orderBy("ts")
    known = (at_time.where(F.coalesce(*names).isNotNull())
             .select("row_key", "ts", *[F.last(name, ignorenulls=True).over(in_order).alias(name) for name in names]))
    states = known.select("row_key", "ts", F.struct(*[
        (bytes_to_int(name) if typ == "int" else bytes_to_text(name)).alias(name) for name, _, _, typ in mapping]).alias("state"))
    before = F.lag("state").over(in_order)
    new = states.withColumn("_before", before).where(F.col("_before").isNull() | ~F.col("state").eqNullSafe(F.col("_before")))
    return new.select("row_key", F.col("ts").alias("valid_from"), F.lead("ts").over(in_order).alias("valid_to"), "state.*")
