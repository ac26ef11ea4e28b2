"""Text-backed catalog tables: declare, load a file into, scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PERSON_DDL = "id STRING, name STRING, age INT, phone STRING, email STRING, city STRING"


def create_delimited_table(spark: SparkSession, name: str, ddl: str, sep: str = ",", location: str | None = None) -> None:
    """Declare a delimited text table if it does not exist (no quoting, no header)."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING csv "
        f"OPTIONS (sep '{sep}', quote '', header 'false', ignoreLeadingWhiteSpace 'false', "
        f"ignoreTrailingWhiteSpace 'false'){loc}"
    )


def load_into_table(spark: SparkSession, path: str, name: str) -> None:
    """Append a delimited text file to the table, parsed with the table's own schema and
    options; missing or unparsable fields read as NULL."""
    table = spark.table(name)
    reader = (spark.read.schema(table.schema).option("sep", _table_sep(spark, name)).option("quote", "")
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    reader.option("header", "false").csv(path).write.insertInto(name)


def _table_sep(spark: SparkSession, name: str) -> str:
    props = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect() if r[0]}
    storage = props.get("Storage Properties", "")
    for item in storage.strip("[]").split(", "):
        if item.startswith("sep="):
            return item[len("sep="):]
    return ","


def catalog_scan(spark: SparkSession, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan a catalog table, optionally pruned to ``columns``."""
    t = spark.table(name)
    return t.select(*columns) if columns else t
