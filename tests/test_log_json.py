"""JSON types and leftovers in log lines.  All lines are made up for the tests."""

import json

from strata.operators import logs

STAMP = "1772500000000|"
GHOST = json.dumps({"en": "ghost"})


def lines_of(spark, *lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")


def test_strings_are_not_events(spark):
    body = {"cm": {"mid": "d1"}, "et": [GHOST, {"ett": "5", "en": "ad", "kv": "plain"}, {"en": "ad", "kv": '{"a":1}'},
                                        {"en": "ad", "kv": {"a": "1"}}, {"en": "ad"}]}
    lines = lines_of(spark, STAMP + json.dumps(body))
    rows = sorted(logs.flatten_event_logs(lines).collect(), key=lambda r: r.pos)
    assert [(r.pos, r.event_name) for r in rows] == [(1, "ad"), (2, "ad"), (3, "ad"), (4, "ad")]
    assert [r.kv and json.loads(r.kv) for r in rows] == ["plain", '{"a":1}', {"a": "1"}, None]
    exploded = logs.explode_events(logs.extract_base_fields(lines)).collect()
    assert sorted(r.pos for r in exploded) == [1, 2, 3, 4]


def test_a_string_that_holds_an_array_stays_a_string(spark):
    lines = lines_of(spark, STAMP + json.dumps({"cm": {"mid": "d1"}, "et": f"[{GHOST}]"}))
    base = logs.extract_base_fields(lines)
    assert json.loads(base.first().et) == f"[{GHOST}]"
    assert logs.explode_events(base).count() == 0
    assert logs.flatten_event_logs(lines).count() == 0


def test_text_after_the_object_rejects_the_line(spark):
    body = json.dumps({"cm": {"mid": "d1"}, "et": [{"en": "ad"}]})
    lines = lines_of(spark, STAMP + body + " x {}", STAMP + body + ",{}", STAMP + body)
    assert [r.line_id for r in logs.extract_base_fields(lines).collect()] == [2]
    assert [r.line_id for r in logs.flatten_event_logs(lines).collect()] == [2]
    start = json.dumps({"en": "start", "mid": "d1"})
    starts = logs.start_log_table(lines_of(spark, start + " x {}", start + ",{}", start)).collect()
    assert [(r.line_id, r.mid, r.entry) for r in starts] == [(2, "d1", None)]


def test_filters_on_odd_lines(spark):
    ad = {"ett": "5", "en": "ad"}
    bodies = [{"cm": {"mid": "d1"}, "et": [ad, None, 3, {"ett": "x", "en": "ad"}]}, {"cm": {"mid": None}, "et": [ad]}, {"cm": {}, "et": [ad]},
              {"cm": None, "et": [ad]}, {"et": [ad]}, {"cm": "d1", "et": [ad]}, {"cm": {"mid": "d1"}, "et": None}, {"cm": {"mid": "d1"}}, {}]
    texts = [STAMP + json.dumps(b) for b in bodies]
    lines = lines_of(spark, *texts, None, "", STAMP, STAMP + "{", STAMP + "{]}", "|" + texts[0], texts[0] + "||", texts[0])
    flat = logs.flatten_event_logs(lines)
    last = len(bodies) + 6
    kept = [(0, 0, 5), (0, 3, None), (last, 0, 5), (last, 3, None), (last + 1, 0, 5), (last + 1, 3, None)]
    assert sorted(flat.where("mid != ''").select("line_id", "pos", "event_time").collect(), key=lambda r: r[:2]) == kept
    assert sorted(r.line_id for r in flat.where("mid = ''").collect()) == [1, 2]
    assert sorted(map(tuple, flat.where("mid != '' AND event_time IS NOT NULL").select("line_id", "pos").collect())) == [k[:2] for k in kept if k[2]]


def test_filters_on_odd_events(spark):
    found = ["{ not an event", "[]", {"ett": "7", "en": "ad"}, {"ett": 8, "en": "ad"}, {"ett": None, "en": ""}, {"ett": "", "en": "ad"}, {"ett": "9", "en": None},
             {"ett": "9" * 30, "en": "ad"}, {"ett": ["1"], "en": {"a": 1}}, None, 5, True, [{"en": "ad"}], {}, {"ett": "7", "en": "ad"}]
    flat = logs.flatten_event_logs(lines_of(spark, STAMP + json.dumps({"cm": {"mid": "d1"}, "et": found})))
    rows = {r.pos: (r.event_name, r.event_time) for r in flat.collect()}
    assert rows == {2: ("ad", 7), 3: ("ad", 8), 4: ("", None), 5: ("ad", None), 7: ("ad", None), 8: ('{"a":1}', None), 14: ("ad", 7)}
    assert sorted(r.pos for r in flat.where("event_time IS NOT NULL").collect()) == [2, 3, 14]
    assert sorted(r.pos for r in flat.where("event_name = 'ad'").collect()) == [2, 3, 5, 7, 14]
