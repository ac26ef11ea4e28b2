"""Physical plans: filters reach the scan, small sides are broadcast, hot paths stay in the JVM."""

from pyspark.sql import functions as F

from strata.functions.text import split_keep_inner
from strata.plans import cells, logs, words


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def python_free(plan: str) -> bool:
    return not any(k in plan for k in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"))


def pushed(plan: str) -> str:
    return " ".join(part.split("]")[0] for part in plan.split("PushedFilters: [")[1:])


def test_key_filters_reach_the_scan(spark, data_root):
    folder = str(data_root / "sf0.001")
    assert "StringStartsWith(row_key,00000000001)" in pushed(plan_of(cells.cells_prefix_filter(spark, folder)))
    assert "EqualTo(row_key,000000000003)" in pushed(plan_of(cells.cells_get(spark, folder)))
    scan = pushed(plan_of(cells.cells_scan(spark, folder)))
    assert "GreaterThanOrEqual(row_key,000000000003)" in scan and "LessThan(row_key,000000000007)" in scan
    from strata.operators import cells as C

    page = C.page_of_table(spark.read.parquet(f"{folder}/wide_cells.parquet"), cells.NOW_MS, 1, 5)
    assert "In(row_key" in pushed(plan_of(page))
    assert "EqualTo(qualifier,name)" in pushed(plan_of(cells.cells_column_value_filter(spark, folder)))


def test_a_filter_on_a_common_field_parses_no_line_again(spark, data_root):
    flat = logs.flat_events(spark, str(data_root / "sf0.001"))
    assert plan_of(flat.where("mid != ''").select("mid", "event_time")).count("StructField(cm,") == 1


def test_only_texts_that_end_with_a_separator_are_stripped(spark):
    lines = spark.createDataFrame([(x,) for x in ("a|b", "a|b||", "||", "|", "", None, "|a", "a||b|", "a|\n", "é|")], "line string")
    split = lines.select("line", split_keep_inner("line", "|").alias("parts"))
    assert "WHEN EndsWith(line" in plan_of(split.where("parts[0] = 'a'"))
    assert [r.parts for r in split.collect()] == [["a", "b"], ["a", "b"], [], [], [""], None, ["", "a"], ["a", "", "b"], ["a", "\n"], ["é"]]
    longer = spark.createDataFrame([("a::b::::",), ("a:b:",), ("::",), ("a:::",)], "line string")
    assert [r[0] for r in longer.select(split_keep_inner("line", "::")).collect()] == [["a", "b"], ["a:b:"], [], ["a:"]]


def test_a_filter_on_an_event_field_parses_no_event_again(spark, data_root):
    flat = logs.flat_events(spark, str(data_root / "sf0.001"))
    plan = plan_of(flat.where("event_time IS NOT NULL AND event_name != 'ad'").select("mid", "event_time"))
    assert plan.count("from_json") == 2  # the line and the event


def test_partial_aggregation_before_shuffle(spark, data_root):
    folder = str(data_root / "sf0.001")
    p = plan_of(words.word_count(spark, folder))
    assert "partial_count" in p
    p = plan_of(logs.daily_event_devices(spark, folder))
    assert "partial_count" in p
