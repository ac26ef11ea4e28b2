"""Set-at-a-time edits of a wide-column table.

Each function takes the table (merged versions, see :func:`merge_versions`) and a
DataFrame of edits ``(edit_id, op, row_key, family, qualifier, ts, value)`` and returns the
new table.  Puts add a version or replace the version with the same timestamp; deletes
remove versions up to their timestamp and leave no marker, so a later put with an older
timestamp is kept.

Order-free edits (puts alone, family or column deletes alone) are plain joins.  Deleting
only the newest version depends on what earlier edits left, so a mixed batch is replayed
per column in ``edit_id`` order with Spark's ``aggregate`` over that column's versions; a
column's history is small, and only columns that edits touch are replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.cells import CELL_COLUMNS, CELL_KEY, COLUMN_KEY, merge_versions, with_ttl
from strata.session import shared_dir

PUT, DELETE_FAMILY, DELETE_LATEST, DELETE_COLUMN = "put", "delete_family", "delete_latest", "delete_column"


def _valid(edits: DataFrame) -> DataFrame:
    """The edits without puts that lack a value or a qualifier, as every stored cell has both."""
    return edits.where((F.col("op") != PUT) | (F.col("value").isNotNull() & F.col("qualifier").isNotNull()))


def _ops(edits: DataFrame, op: str) -> DataFrame:
    """Valid edits of one kind."""
    return _valid(edits).where(F.col("op") == op)


def put(table: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert the edits' puts; among puts with one cell key the greatest edit_id wins; put
    cells carry no TTL.

    Stored cells and puts are unioned and reduced per cell key in one aggregate, partial
    before its single shuffle: ``max(struct(is_put, edit_id, value, ttl_ms))`` prefers any
    put (the latest one), and among stored copies the greatest value, then TTL.
    """
    stored = with_ttl(table).select(*CELL_KEY, F.lit(0).alias("_put"), F.lit(0).cast("bigint").alias("_eid"),
                                     "value", "ttl_ms")
    puts = _ops(edits, PUT).select(*CELL_KEY, F.lit(1).alias("_put"), F.col("edit_id").cast("bigint").alias("_eid"),
                                   "value", F.lit(None).cast("bigint").alias("ttl_ms"))
    best = F.max(F.struct("_put", "_eid", "value", "ttl_ms")).alias("_b")
    merged = stored.unionByName(puts).groupBy(*CELL_KEY).agg(best)
    return merged.select(*CELL_KEY, F.col("_b.value").alias("value"), F.col("_b.ttl_ms").alias("ttl_ms"))


def _delete_upto(table: DataFrame, deletes: DataFrame, keys: list[str]) -> DataFrame:
    upto = deletes.groupBy(*keys).agg(F.max("ts").alias("_upto"))
    joined = table.join(upto, keys, "left")
    return joined.where(F.col("_upto").isNull() | (F.col("ts") > F.col("_upto"))).select(*CELL_COLUMNS)


def delete_family(table: DataFrame, edits: DataFrame) -> DataFrame:
    """Remove every cell of the row's family with ``ts`` up to the delete's time."""
    return _delete_upto(table, _ops(edits, DELETE_FAMILY), ["row_key", "family"])


def delete_column(table: DataFrame, edits: DataFrame) -> DataFrame:
    """Remove every version of the column with ``ts`` up to the delete's time."""
    return _delete_upto(table, _ops(edits, DELETE_COLUMN), COLUMN_KEY)


def delete_latest(table: DataFrame, edits: DataFrame) -> DataFrame:
    """Each delete removes the newest remaining version with ``ts`` up to its time, in
    ``edit_id`` order; a repeated delete removes one more version."""
    return apply_edits(table, _ops(edits, DELETE_LATEST))


_COLUMN_CELL = "struct<ts:bigint,value:binary,ttl_ms:bigint>"


def _replay(acc, e):
    """One edit applied to one column's versions, an array of (ts, value, ttl_ms)."""
    op, ts = e["op"], e["ts"]
    new_cell = F.struct(ts.alias("ts"), e["value"].alias("value"), F.lit(None).cast("bigint").alias("ttl_ms"))
    after_put = F.concat(F.filter(acc, lambda c: c["ts"] != ts), F.array(new_cell))
    after_delete = F.filter(acc, lambda c: c["ts"] > ts)
    newest = F.array_max(F.transform(F.filter(acc, lambda c: c["ts"] <= ts), lambda c: c["ts"]))
    after_latest = F.when(newest.isNull(), acc).otherwise(F.filter(acc, lambda c: c["ts"] != newest))
    return (
        F.when(op == PUT, after_put)
        .when(op == DELETE_LATEST, after_latest)
        .when(op.isin(DELETE_COLUMN, DELETE_FAMILY), after_delete)
        .otherwise(acc)
    )


def apply_edits(table: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply puts and deletes of any kind in ``edit_id`` order, each to the table left by
    the earlier ones.

    A family delete is first expanded to each column of that row and family that is stored
    or created by a put.  Every edit then concerns one column; the edits are checkpointed
    (they are small next to the table and are used three times), and only the columns they
    touch are replayed, each on its own with Spark's ``aggregate`` over that column's
    versions.  Untouched columns pass through without being grouped.
    """
    e = _valid(edits.select("edit_id", "op", "row_key", "family", "qualifier", "ts", "value"))
    fam = e.where(F.col("op") == DELETE_FAMILY)
    targets = fam.select("row_key", "family").distinct()
    known = (table.select(*COLUMN_KEY).unionByName(e.where(F.col("op") == PUT).select(*COLUMN_KEY))
             .join(targets, ["row_key", "family"], "left_semi").distinct())
    expanded = fam.drop("qualifier").join(known, ["row_key", "family"]).select(*e.columns)
    ops = e.where(F.col("op") != DELETE_FAMILY).unionByName(expanded)
    shared_dir(table.sparkSession)
    ops = ops.checkpoint(eager=True)

    touched = ops.select(*COLUMN_KEY).distinct()
    history = (table.join(touched, COLUMN_KEY, "left_semi").groupBy(*COLUMN_KEY)
               .agg(F.collect_list(F.struct("ts", "value", "ttl_ms")).alias("_cells")))
    steps = ops.groupBy(*COLUMN_KEY).agg(
        F.array_sort(F.collect_list(F.struct("edit_id", "op", "ts", "value"))).alias("_steps")
    )
    start = F.coalesce(F.col("_cells"), F.array().cast(f"array<{_COLUMN_CELL}>"))
    replayed = steps.join(history, COLUMN_KEY, "left").select(
        *COLUMN_KEY, F.aggregate("_steps", start, _replay).alias("_final")
    )
    rebuilt = replayed.select(*COLUMN_KEY, F.inline("_final")).select(*CELL_COLUMNS)
    untouched = table.join(touched, COLUMN_KEY, "left_anti").select(*CELL_COLUMNS)
    return untouched.unionByName(rebuilt)


def base_table(cells: DataFrame) -> DataFrame:
    """The table as stored: duplicates merged, no expiry or family rule applied."""
    return merge_versions(cells).select(*CELL_COLUMNS)
