"""The flat event table as stored files, loaded with new log lines day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import utc_date_of_timestamp
from strata.operators.logs import COMMON_FIELDS, flatten_event_logs
from strata.sources.stored import GrowingTables

EVENTS = ("line_id bigint, pos int, server_time bigint, " + ", ".join(f"`{c}` string" for c in COMMON_FIELDS)
          + ", event_name string, event_time bigint, kv string, dt date")


class EventTable:
    """One row per event of all log lines loaded so far, in files by day of the server time.

    Each load adds files to the days that its lines belong to, late lines also to old days; files
    of other days stay as they are.  The table keeps a record of the lines it holds, by arrival
    day, and a load leaves lines on record out.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.stored = GrowingTables(spark, path, {"events": EVENTS, "lines": "line_id bigint, arrived date"},
                                    {"events": "dt", "lines": "arrived"})

    def load(self, lines: DataFrame) -> str:
        """Add the events of (line_id, received_at, line); returns the name of the load."""
        lines = lines.select("line_id", "line", utc_date_of_timestamp("received_at").alias("arrived"))
        days = [row.arrived for row in lines.select("arrived").distinct().collect()]
        held = self.stored.read("lines").where(F.col("arrived").isin(days)).select("line_id")
        new = lines.join(held, "line_id", "left_anti")
        return self.stored.add({"events": flatten_event_logs(new.select("line_id", "line")), "lines": new.select("line_id", "arrived")})

    def events(self) -> DataFrame:
        """All events, with the load that brought them as ``step``."""
        return self.stored.read("events")


def day_report(events: DataFrame, load: str) -> DataFrame:
    """Per day: its events, those that ``load`` brought, and its distinct devices and event names."""
    return events.groupBy("dt").agg(
        F.count("*").alias("events"),
        F.count_if(F.col("step") == load).alias("added"),
        F.count_distinct(F.when(F.col("mid") != "", F.col("mid"))).alias("devices"),
        F.count_distinct("event_name").alias("kinds"),
    )
