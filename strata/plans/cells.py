"""Jobs over the wide-column user table ``wide_cells``: reads, filters, version rules,
decoding, SQL, edits, copies, imports and bulk loads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import split_keep_inner
from strata.operators import cell_edits as E
from strata.operators import cells as C
from strata.operators.cleanse import parse_delimited as parse_people
from strata.session import new_location
from strata.sources import cell_tables as T
from strata.sources.tables import read_table

# The instant at which expiry and time-to-live rules are judged (2026-03-29T00:00:00Z).
NOW_MS = 1_774_742_400_000

# Columns of the user table and how their bytes decode.
USER_COLUMNS = [
    ("id", "f1", "id", "int"),
    ("name", "f1", "name", "string"),
    ("age", "f1", "age", "int"),
    ("address", "f1", "address", "string"),
    ("sex", "f2", "sex", "string"),
    ("home_address", "f2", "address", "string"),
    ("phone", "f2", "phone", "string"),
    ("say", "f2", "say", "string"),
]

# How a parsed person record is stored as cells.
PERSON_CELLS = [
    ("name", "f1", "name", "string"),
    ("age", "f1", "age", "int"),
    ("phone", "f2", "phone", "string"),
    ("email", "f2", "email", "string"),
    ("city", "f2", "city", "string"),
]


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wide_cells")


def _policy(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "family_policy")


def _current(spark: SparkSession, folder: str, pre=None) -> DataFrame:
    cells = _cells(spark, folder)
    if pre is not None:
        cells = pre(cells)
    return C.current_cells(cells, NOW_MS)


def _out(df: DataFrame) -> DataFrame:
    return df.select(*C.READ_COLUMNS)


def _write_read(spark: SparkSession, df: DataFrame, name: str, sort: bool = False) -> DataFrame:
    path = new_location(spark, name)
    (df.orderBy(*[c for c in C.CELL_KEY if c in df.columns]) if sort else df).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- reads

def cells_get(spark: SparkSession, folder: str, row: str = "000000000003") -> DataFrame:
    """One row's current cells of family f1 plus column f2:say."""
    def pre(cells: DataFrame) -> DataFrame:
        return C.select_columns(cells.where(F.col("row_key") == row), ["f1"], [("f2", "say")])

    return _out(_current(spark, folder, pre))


MULTI_GET_KEYS = ["000000000003", "000000000010", "000000000017", "3", "999999999999"]


def cells_multi_get(spark: SparkSession, folder: str, keys: list[str] = MULTI_GET_KEYS) -> DataFrame:
    """Current cells of several rows at once; unknown keys give one row of NULLs."""
    current = _current(spark, folder, lambda c: c.where(F.col("row_key").isin(keys)))
    return C.multi_get(current, keys).select("request_key", "family", "qualifier", "ts", "value")


def cells_scan(spark: SparkSession, folder: str, start: str = "000000000003", stop: str = "000000000007",
               versions: int = 2) -> DataFrame:
    """A half-open key range, family f1 and column f2:phone, up to ``versions`` retained versions."""
    cells = C.select_columns(C.key_range(_cells(spark, folder), start, stop), ["f1"], [("f2", "phone")])
    return C.latest_versions(cells, _policy(spark, folder), NOW_MS, versions).select(*C.READ_COLUMNS, "version")


def cells_row_key_filter(spark: SparkSession, folder: str, key: str = "000000000003") -> DataFrame:
    """Whole rows whose key sorts before ``key`` in byte order."""
    return _out(_current(spark, folder, lambda c: C.row_key_filter(c, "less", key)))


def cells_family_filter(spark: SparkSession, folder: str, text: str = "F2") -> DataFrame:
    """Current cells whose family contains ``text``, ignoring case."""
    return _out(_current(spark, folder, lambda c: C.family_contains(c, text)))


def cells_qualifier_filter(spark: SparkSession, folder: str, text: str = "name") -> DataFrame:
    """Current cells whose qualifier contains ``text``."""
    return _out(_current(spark, folder, lambda c: C.qualifier_contains(c, text)))


def cells_value_filter(spark: SparkSession, folder: str, text: str = "8") -> DataFrame:
    """Current cells whose value, read as text, contains ``text``."""
    return _out(C.value_contains(_current(spark, folder), text))


def _name_only(cells: DataFrame) -> DataFrame:
    return C.select_columns(cells, [], [("f1", "name")])


def cells_column_value_filter(spark: SparkSession, folder: str, value: str = "Quzimi") -> DataFrame:
    """Whole rows whose current f1:name equals ``value``, and rows without a current name."""
    cur = _current(spark, folder)
    names = _current(spark, folder, _name_only)
    return _out(C.column_value_filter(cur, "f1", "name", "equal", value.encode("utf-8"), tested_current=names))


def cells_column_value_exclude(spark: SparkSession, folder: str, value: str = "Quzimi") -> DataFrame:
    """As the column value filter, without the tested column in the result."""
    cur = _current(spark, folder)
    names = _current(spark, folder, _name_only)
    return _out(C.column_value_filter(cur, "f1", "name", "equal", value.encode("utf-8"), exclude_tested=True,
                                      tested_current=names))


def cells_prefix_filter(spark: SparkSession, folder: str, prefix: str = "00000000001") -> DataFrame:
    """Whole rows whose key starts with ``prefix``."""
    return _out(_current(spark, folder, lambda c: C.prefix_filter(c, prefix)))


def cells_filter_all(spark: SparkSession, folder: str, prefix: str = "0000000000", value: str = "Quzimi") -> DataFrame:
    """Key prefix AND column value filter; the row filters run before any cell filter."""
    cur = _current(spark, folder, lambda c: C.prefix_filter(c, prefix))
    names = _current(spark, folder, lambda c: _name_only(C.prefix_filter(c, prefix)))
    return _out(C.column_value_filter(cur, "f1", "name", "equal", value.encode("utf-8"), tested_current=names))


def cells_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The user table decoded into one typed row per row key."""
    return C.cells_to_rows(_current(spark, folder), USER_COLUMNS)


# Users, phone holders and distinct names per age, over the decoded user table.
USERS_PER_AGE_SQL = (
    "SELECT age, count(*) AS users, count(phone) AS with_phone, count(DISTINCT name) AS names "
    "FROM {users} GROUP BY age"
)


def cells_sql(spark: SparkSession, folder: str) -> DataFrame:
    """SQL over the decoded user table: users and phone holders per age."""
    return spark.sql(USERS_PER_AGE_SQL, users=cells_to_rows(spark, folder))


def cells_page(spark: SparkSession, folder: str, page_no: int = 2, size: int = 100) -> DataFrame:
    """One page of whole rows in key order with all their current cells."""
    return C.page_of_table(_cells(spark, folder), NOW_MS, page_no, size).select("row_no", *C.READ_COLUMNS)


def cells_latest_versions(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The newest ``n`` retained versions of every column."""
    return C.latest_versions(_cells(spark, folder), _policy(spark, folder), NOW_MS, n).select(*C.READ_COLUMNS, "version")


def cells_apply_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Each family's version limits and time-to-live applied to the stored cells."""
    return C.apply_retention(_cells(spark, folder), _policy(spark, folder), NOW_MS)


def cells_expire(spark: SparkSession, folder: str) -> DataFrame:
    """Stored cells without those whose own time-to-live has run out."""
    return C.expire(_cells(spark, folder), NOW_MS).select(*C.CELL_COLUMNS)


def cells_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the table without expired cells, surplus versions and duplicates, sorted by
    cell key, to a new location."""
    compacted = C.compact(_cells(spark, folder), _policy(spark, folder), NOW_MS)
    return _write_read(spark, compacted, "compacted", sort=True).select(*C.CELL_COLUMNS)


# ---------------------------------------------------------------- edits

def _edits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cell_edits")


def _base(spark: SparkSession, folder: str) -> DataFrame:
    return E.base_table(_cells(spark, folder))


def cells_put(spark: SparkSession, folder: str) -> DataFrame:
    """The table after the batch's puts."""
    return E.put(_cells(spark, folder), _edits(spark, folder)).select(*C.CELL_COLUMNS)


def cells_delete_family(spark: SparkSession, folder: str) -> DataFrame:
    """The table after the batch's family deletes."""
    return E.delete_family(_base(spark, folder), _edits(spark, folder))


def cells_delete_column(spark: SparkSession, folder: str) -> DataFrame:
    """The table after the batch's column deletes."""
    return E.delete_column(_base(spark, folder), _edits(spark, folder))


def cells_delete_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The table after the batch's newest-version deletes, applied in order."""
    return E.delete_latest(_base(spark, folder), _edits(spark, folder)).select(*C.CELL_COLUMNS)


def cells_apply_edits(spark: SparkSession, folder: str) -> DataFrame:
    """All edits in submission order, written as a new table at a new location."""
    edited = E.apply_edits(_base(spark, folder), _edits(spark, folder))
    return _write_read(spark, edited, "edited").select(*C.CELL_COLUMNS)


def cells_copy_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the current f1:name and f1:age cells, timestamps unchanged, into another table."""
    cur = _current(spark, folder, lambda c: C.select_columns(c, [], [("f1", "name"), ("f1", "age")]))
    return _write_read(spark, _out(cur), "copied").select(*C.READ_COLUMNS)


def import_cells(lines: DataFrame, ts_ms: int = NOW_MS, sep: str = " ") -> DataFrame:
    """``row_key name age`` lines to f1:name and f1:age text cells; the greatest line of a key
    (code-point order) supplies both, so identical lines collapse."""
    parts = split_keep_inner(F.col("line"), sep)
    ok = lines.where((F.size(parts) >= 3) & (F.get(parts, 0) != ""))
    best = ok.groupBy(F.get(parts, 0).alias("row_key")).agg(F.max("line").alias("line"))
    p = split_keep_inner(F.col("line"), sep)
    rows = best.select("row_key", F.get(p, 1).alias("name"), F.get(p, 2).alias("age"))
    return C.rows_to_cells(rows, "row_key", [("name", "f1", "name", "string"), ("age", "f1", "age", "string")], ts_ms)


def cells_import_text(spark: SparkSession, folder: str) -> DataFrame:
    """Import space-separated key, name, age lines as text cells into a target table."""
    cells = import_cells(read_table(spark, folder, "import_lines").select("line"))
    return _write_read(spark, cells, "imported").select(*C.READ_COLUMNS)


def bulk_prepare(cells: DataFrame, path: str, files: int = 8) -> None:
    """Write cells as ``files`` files with disjoint, sorted key ranges, ready to load."""
    (cells.repartitionByRange(files, "row_key").sortWithinPartitions("row_key", "family", "qualifier")
     .write.parquet(path))


def cells_bulk_prepare(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the import lines into cells and write them as sorted, range-disjoint files."""
    path = new_location(spark, "prepared")
    bulk_prepare(import_cells(read_table(spark, folder, "import_lines").select("line")), path)
    return spark.read.parquet(path).select(*C.READ_COLUMNS)


def bulk_load(table: DataFrame, prepared: DataFrame) -> DataFrame:
    """Add prepared cells to a table as puts without TTL."""
    puts = prepared.select(F.lit(0).cast("bigint").alias("edit_id"), F.lit(E.PUT).alias("op"), *C.READ_COLUMNS)
    return E.put(table, puts)


def cells_bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare the import files, load them into the user table and write the merged table."""
    path = new_location(spark, "prepared")
    bulk_prepare(import_cells(read_table(spark, folder, "import_lines").select("line")), path)
    merged = bulk_load(_cells(spark, folder), spark.read.parquet(path))
    return _write_read(spark, merged, "loaded").select(*C.CELL_COLUMNS)


def rows_to_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed person records encoded as cells, one per non-null field."""
    people = parse_people(read_table(spark, folder, "people_lines").select("line_id", "line"))
    people = people.where(F.col("id").isNotNull() & (F.col("id") != ""))
    cells = C.rows_to_cells(people, "id", PERSON_CELLS, NOW_MS)
    return cells.groupBy("row_key", "family", "qualifier").agg(F.max("ts").alias("ts"), F.max("value").alias("value"))


def _new_namespace(spark: SparkSession) -> tuple[str, str]:
    """A namespace of its own and its folder."""
    base, name = new_location(spark, "namespace"), f"strata_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION '{base}' WITH DBPROPERTIES ('creator' = 'strata')")
    return name, base


def cells_table_ddl(spark: SparkSession, folder: str) -> DataFrame:
    """Create a namespace and wide-column tables whose families carry the policy's version
    rules (only if absent), drop a table, and list what the catalog then holds."""
    ns, base = _new_namespace(spark)
    for table in ("users", "scratch"):
        T.create_cell_table(spark, f"{ns}.{table}", f"{base}/{table}", _policy(spark, folder))
    spark.sql(f"DROP TABLE IF EXISTS {ns}.scratch")
    tables = [r.tableName for r in spark.sql(f"SHOW TABLES IN {ns}").where("NOT isTemporary").collect()]
    rows = []
    for t in tables:
        for r in spark.sql(f"SHOW TBLPROPERTIES {ns}.{t}").collect():
            if r.key.startswith("family."):
                fam, rule = r.key.removeprefix("family.").rsplit(".", 1)
                rows.append((ns, t, fam, rule, r.value))
    return spark.createDataFrame(rows, "namespace string, table string, family string, rule string, value string")


# The instant at which the edited table is read (2026-03-30T00:00:00Z).
EDITED_NOW_MS = 1_774_828_800_000


def cells_table_lifecycle(spark: SparkSession, folder: str, now_ms: int = EDITED_NOW_MS) -> DataFrame:
    """Create the user table with its families' rules, load the cells, apply all edits in order,
    and read what the table's own rules leave visible."""
    ns, base = _new_namespace(spark)
    users = f"{ns}.users"
    T.create_cell_table(spark, users, f"{base}/users", _policy(spark, folder))
    T.replace_cells(spark, users, _base(spark, folder), f"{base}/loaded")
    T.replace_cells(spark, users, E.apply_edits(spark.table(users), _edits(spark, folder)), f"{base}/edited")
    return T.visible_cells(spark, users, now_ms).select(*C.READ_COLUMNS, "version")


def cells_page_index(spark: SparkSession, folder: str, size: int = 100) -> DataFrame:
    """The first and last key of every page of the user table, with its rows and cells."""
    return _write_read(spark, C.page_index(_current(spark, folder), size), "pages")


def user_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state that each record of the user table has had, with the period in which it held."""
    return C.row_history(_cells(spark, folder), USER_COLUMNS)
