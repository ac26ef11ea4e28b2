"""Jobs over the flat event table: typed tables per kind and the product reports."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import ascii_digits, int_or_null, utc_date_of_millis
from strata.operators import logs as L
from strata.operators.attribution import credit_latest
from strata.operators.events import EVENT_KINDS, event_table
from strata.operators.sessions import session_steps, sessions
from strata.plans.logs import flat_events, start_rows
from strata.session import new_location


def _kind(kind: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return event_table(flat_events(spark, folder), kind)

    job.__name__ = f"events_{kind}"
    job.__doc__ = f"One typed row per '{kind}' event, with its payload fields."
    return job


events_display = _kind("display")
events_newsdetail = _kind("newsdetail")
events_loading = _kind("loading")
events_ad = _kind("ad")
events_notification = _kind("notification")
events_active_foreground = _kind("active_foreground")
events_active_background = _kind("active_background")
events_error = _kind("error")
events_comment = _kind("comment")
events_favorites = _kind("favorites")
events_praise = _kind("praise")


def typed_event_tables(spark: SparkSession, folder: str, parallel_writes: int = 4) -> DataFrame:
    """Write eleven typed tables side by side, one folder per kind.

    The raw lines are parsed once: the flat table is written partitioned by kind, and each
    typed table then reads only its own partition.  The eleven small writes are submitted
    as concurrent Spark jobs.  Returns ``kind, rows, path``.
    """
    base = new_location(spark, "typed")
    flat = flat_events(spark, folder).where(F.col("event_name").isin(*EVENT_KINDS))
    flat.write.partitionBy("event_name").parquet(f"{base}/_flat")
    staged = spark.read.schema(flat.schema).parquet(f"{base}/_flat")

    def write(kind: str) -> str:
        path = f"{base}/{kind}"
        event_table(staged, kind).write.parquet(path)
        return path

    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        paths = dict(zip(EVENT_KINDS, pool.map(write, EVENT_KINDS)))
    summary = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
               .select(F.lit(kind).alias("kind"), "rows", F.lit(path).alias("path"))
               for kind, path in paths.items()]
    out = summary[0]
    for df in summary[1:]:
        out = out.unionByName(df)
    return out


def display_click_through(spark: SparkSession, folder: str) -> DataFrame:
    """Daily impressions, clicks and click-through rate per display category."""
    d = events_display(spark, folder)
    agg = d.groupBy("dt", "category").agg(
        F.count(F.when(F.col("action") == "1", 1)).alias("shown"),
        F.count(F.when(F.col("action") == "2", 1)).alias("clicked"),
    )
    return agg.withColumn(
        "ctr", F.when(F.col("shown") > 0, F.col("clicked").cast("double") / F.col("shown"))
    )


def ad_action_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Daily ad funnel per source: requests, cached, slot shown, ad shown, clicks, other."""
    a = events_ad(spark, folder)
    steps = [("requests", "1"), ("from_cache", "2"), ("slot_shown", "3"), ("ad_shown", "4"), ("clicks", "5")]
    known = [code for _, code in steps]
    return a.groupBy("dt", "source").agg(
        *[F.count(F.when(F.col("action") == code, 1)).alias(name) for name, code in steps],
        F.count(F.when(F.col("action").isNull() | ~F.col("action").isin(*known), 1)).alias("other"),
    )


def top_error_briefs(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent error briefs with devices reporting them and first/last sighting."""
    e = events_error(spark, folder).where(F.col("errorBrief").isNotNull())
    per_brief = e.groupBy(F.col("errorBrief").alias("brief")).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct(F.when(F.col("mid") != "", F.col("mid"))).alias("devices"),
        F.min("server_time").alias("first_seen"),
        F.max("server_time").alias("last_seen"),
    )
    # A distributed top-k keeps only k rows per task before the final ordering.
    top = per_brief.orderBy(F.desc("occurrences"), F.asc("brief")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("occurrences"), F.asc("brief"))))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "brief", "occurrences", "devices",
                         "first_seen", "last_seen")


def app_version_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Per client day and app version: distinct starting devices and their share of the day."""
    rows = start_rows(spark, folder).where(ascii_digits("t", 1, 18) & (F.col("mid") != ""))
    rows = rows.select(utc_date_of_millis(F.col("t").cast("bigint")).alias("dt"), "vn", "mid")
    pairs = rows.distinct()
    per_version = pairs.groupBy("dt", "vn").agg(F.count(F.lit(1)).alias("devices"))
    per_day = pairs.groupBy("dt").agg(F.count_distinct("mid").alias("_day_devices"))
    return per_version.join(per_day, "dt").select(
        "dt", "vn", "devices", (F.col("devices") / F.col("_day_devices")).cast("double").alias("share")
    )


def device_sessions(spark: SparkSession, folder: str, gap_ms: int = 1_800_000) -> DataFrame:
    """Each device's events grouped into sessions split by more than ``gap_ms`` of inactivity."""
    ev = flat_events(spark, folder).where((F.col("mid") != "") & F.col("event_time").isNotNull())
    return sessions(ev, "mid", "event_time", gap_ms, tag="event_name").select(
        "mid", "session_start", "session_end", "events", "kinds"
    )


def pack_event_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Nest the flat event table back into raw event lines, one per source line."""
    return L.pack_event_logs(flat_events(spark, folder))


__all__ = [n for n in dir() if n.startswith("events_")] + [
    "typed_event_tables", "display_click_through", "ad_action_funnel", "top_error_briefs",
    "app_version_adoption", "device_sessions", "pack_event_logs", "device_retention", "error_rate_by_version",
]


def device_retention(spark: SparkSession, folder: str, days: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Day-N retention of devices by the day they were first seen in the event table.

    For each first-seen day: how many devices it brought, and how many of them were active
    again exactly ``N`` days later for each N in ``days``.  Device activity is reduced to
    distinct (device, day) pairs first, so a very active device costs no more than a quiet
    one after the first, partial aggregation.
    """
    active = flat_events(spark, folder).where(F.col("mid") != "").select("mid", "dt").distinct()
    first = active.groupBy("mid").agg(F.min("dt").alias("first_day"))
    marked = active.join(first, "mid").withColumn("_age", F.datediff("dt", "first_day"))
    per_device = marked.groupBy("mid", "first_day").agg(
        *[F.max(F.when(F.col("_age") == n, 1).otherwise(0)).alias(f"_d{n}") for n in days]
    )
    return per_device.groupBy("first_day").agg(
        F.count(F.lit(1)).alias("devices"),
        *[F.sum(f"_d{n}").cast("bigint").alias(f"day_{n}") for n in days],
    )


def error_rate_by_version(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and app version: events, error events, errors per thousand events and the
    distinct devices that reported an error.  One partial aggregate over the flat events."""
    ev = flat_events(spark, folder)
    is_error = F.col("event_name") == "error"
    agg = ev.groupBy("dt", "vn").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(is_error, 1)).alias("errors"),
        F.count_distinct(F.when(is_error & (F.col("mid") != ""), F.col("mid"))).alias("error_devices"),
    )
    return agg.withColumn("errors_per_thousand", (F.col("errors") * 1000.0 / F.col("events")).cast("double"))


FUNNEL = {"displayed": "display", "viewed": "newsdetail", "favorited": "favorites"}


def session_funnel(spark: SparkSession, folder: str, gap_ms: int = 1_800_000) -> DataFrame:
    """Per day on which sessions start: how many there are, and how many go from a product display
    to a detail page and on to a saved product."""
    ev = flat_events(spark, folder).where((F.col("mid") != "") & F.col("event_time").isNotNull())
    steps = session_steps(ev, "mid", "event_time", gap_ms, "event_name", list(FUNNEL.values()))
    return steps.groupBy(utc_date_of_millis("session_start").alias("dt")).agg(
        F.count("*").alias("sessions"), *[F.count_if(F.col("reached") >= n).alias(name) for n, name in enumerate(FUNNEL, 1)])


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: displays, clicks, detail pages opened and failed, saves, and distinct devices."""
    ev = flat_events(spark, folder).where(F.col("event_name").isin(*FUNNEL.values()))
    kv = F.from_json("kv", "goodsid string, action string, course_id string")
    ev = ev.select("event_name", "mid", kv.alias("kv"))
    saved = int_or_null(F.col("kv.course_id")).cast("string")
    ev = ev.withColumn("product", F.when(F.col("event_name") == "favorites", saved).otherwise(F.col("kv.goodsid"))).where("product != ''")

    def count(kind: str, action: str | None = None) -> Column:
        return F.count_if((F.col("event_name") == kind) & (F.lit(True) if action is None else F.col("kv.action").eqNullSafe(action)))

    return ev.groupBy("product").agg(
        count("display", "1").alias("shown"), count("display", "2").alias("clicked"),
        count("newsdetail", "2").alias("opened"), count("newsdetail", "3").alias("failed"), count("favorites").alias("saved"),
        F.count_distinct(F.when(F.col("mid") != "", F.col("mid"))).alias("devices"))


DAY_MS = 86_400_000


def ad_conversion_attribution(spark: SparkSession, folder: str, within_ms: int = DAY_MS) -> DataFrame:
    """Per day and ad source: ad clicks, those that led to a saved product, and the products saved.

    A saved product is credited to the device's latest click in the day before it.  Every save is
    written with its click; re-sent copies of clicks and saves count once."""
    ev = flat_events(spark, folder).where((F.col("mid") != "") & F.col("event_time").isNotNull() & F.col("event_name").isin("ad", "favorites"))
    keys, parsed, path = ["mid", "event_time"], new_location(spark, "ad-events"), new_location(spark, "credited-saves")
    ev.select(*keys, "event_name", "kv").write.parquet(parsed)  # the log lines are parsed only once
    ev = spark.read.parquet(parsed)
    clicks = event_table(ev, "ad", keys).where("action = '5'").select(*keys, "source").distinct()
    saves = event_table(ev, "favorites", keys).select(*keys, "course_id").distinct()
    credit_latest(clicks, saves, "mid", "event_time", "source", within_ms).write.parquet(path)
    credited = spark.read.parquet(path).where("credited").groupBy("mid", F.col("cause_time").alias("event_time"), F.col("cause").alias("source"))
    rows = (clicks.select("event_time", "source", F.lit(1).alias("clicks"), F.lit(0).alias("converted"), F.lit(0).cast("bigint").alias("saves"))
            .union(credited.agg(F.count("*").alias("saves")).select("event_time", "source", F.lit(0), F.lit(1), "saves")))
    return rows.groupBy(utc_date_of_millis("event_time").alias("dt"), "source").agg(*[F.sum(c).alias(c) for c in ("clicks", "converted", "saves")])
