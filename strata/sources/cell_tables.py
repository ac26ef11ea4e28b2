"""Wide-column tables in the catalog that carry the version rules of their families.

The rules are properties of the table, so a read names no limits: it hides what the table's own
rules hide at that time.  Stored cells stay until the table is compacted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators.cells import CELL_COLUMNS, apply_family_rules, expire, rank_versions

CELLS = "row_key STRING, family STRING, qualifier STRING, ts BIGINT, value BINARY, ttl_ms BIGINT"
RULES = ["min_versions", "max_versions", "ttl_seconds"]


def _properties(family: str, rules: dict) -> str:
    """Properties of one family; a null rule is written as an empty text."""
    name = family.replace("\\", "\\\\").replace("'", "\\'")
    return ", ".join(f"'family.{name}.{rule}' = '{'' if value is None else value}'" for rule, value in rules.items())


def create_cell_table(spark: SparkSession, name: str, location: str, policy: DataFrame) -> None:
    """Declare a table if it is absent, with the rules of ``policy``, one row per family."""
    families = [_properties(row.family, {rule: row[rule] for rule in RULES}) for row in policy.orderBy("family").collect()]
    properties = f" TBLPROPERTIES ({', '.join(families)})" if families else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({CELLS}) USING parquet LOCATION '{location}'{properties}")


def set_family_rules(spark: SparkSession, name: str, family: str, **rules: int | None) -> None:
    """Change rules of one family, such as ``max_versions=3``; reads follow them from then on."""
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({_properties(family, rules)})")


def family_rules(spark: SparkSession, name: str) -> DataFrame:
    """The rules stored with a table, one row per family."""
    found: dict[str, dict[str, int]] = {}
    for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect():
        if row.key.startswith("family."):
            family, rule = row.key.removeprefix("family.").rsplit(".", 1)
            found.setdefault(family, {})[rule] = int(row.value) if row.value else None
    rows = [(family, *(rules.get(rule) for rule in RULES)) for family, rules in found.items()]
    return spark.createDataFrame(rows, "family string, min_versions int, max_versions int, ttl_seconds bigint")


def replace_cells(spark: SparkSession, name: str, cells: DataFrame, location: str) -> None:
    """Write new content, which may derive from the old, to a new folder and point the table there."""
    cells.select(*CELL_COLUMNS).write.parquet(location)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)


def visible_cells(spark: SparkSession, name: str, now_ms: int) -> DataFrame:
    """The versions that the table's rules leave at ``now_ms``, each with its rank as ``version``."""
    ranked = rank_versions(expire(spark.table(name), now_ms))
    return apply_family_rules(ranked, family_rules(spark, name), now_ms)
