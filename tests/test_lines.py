"""Landed lines: typed reading by JSON kind, quarantine reasons and field-kind profiles."""

from __future__ import annotations

import datetime as dt
import json

from spokeline.operators.lines import bad_lines, json_scan, schema_drift

DAY = dt.date(2025, 3, 1)

# Made-up lines for the test, including malformed and mistyped ones.
LINES = [
    '{"id": 1, "type": "Theft", "title": "a\\u00e9", "media": {"image_url": "u"}, "occurred_at": 5, '
    '"updated_at": 6, "type_properties": {"lock": "cable"}, "unknown": [1]}',
    '{"id": "2", "title": "b", "occurred_at": "2025-03-01T00:00:00Z", "updated_at": 7}',
    '{"id": 3, "title": 4, "media": "x", "occurred_at": 1.5}',
    '{"id": 4, "title": "cut',
    "",
    "   ",
    '[1, 2]',
    '{"id": null, "type": null, "occurred_at": null}',
]


def _lines(spark):
    rows = [(DAY, "f.json", i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "batch_date date, file_path string, line_no bigint, line string")


def test_json_scan_reads_by_kind(spark):
    got = {r.line_no: r for r in json_scan(_lines(spark)).collect()}
    assert sorted(got) == [1, 2, 3, 4, 7, 8]
    one = got[1]
    assert (one.id, one.title, one.image_url, one.occurred_at, one.corrupt) == (1, "aé", "u", 5, False)
    assert json.loads(one.type_properties) == {"lock": "cable"}
    two = got[2]
    assert (two.id, two.title, two.occurred_at, two.updated_at, two.corrupt) == (None, "b", None, 7, False)
    three = got[3]
    assert (three.id, three.title, three.image_url, three.occurred_at) == (3, None, None, None)
    assert got[4].corrupt and got[4].id is None and got[4].title is None
    assert got[7].corrupt
    assert not got[8].corrupt and got[8].id is None


def test_quarantine_reasons(spark):
    got = {r.line_no: r.reason for r in bad_lines(_lines(spark)).collect()}
    assert got == {2: "bad_type", 3: "bad_type", 4: "malformed", 5: "blank", 6: "blank", 7: "malformed"}


def test_each_line_is_parsed_once_to_judge_it(spark):
    plan = bad_lines(_lines(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1


def test_judging_keeps_missing_texts_and_repeated_lines(spark):
    # Made-up lines: without text, file or number, and delivered twice.
    rows = [(DAY, "f", 1, None), (DAY, None, 2, '{"id": "2"}'), (DAY, "f", None, "{"), (DAY, "f", 4, "{"), (DAY, "f", 4, "{"),
            (DAY, "f", 5, '{"id": 5} {"id": 6}'), (DAY, "f", 6, '{"ID": "6"}'), (DAY, "f", 7, "{}"), (DAY, "f", 8, "null")]
    lines = spark.createDataFrame(rows, "batch_date date, file_path string, line_no bigint, line string")
    found = sorted((str(row.file_path), str(row.line_no), row.reason) for row in bad_lines(lines).collect())
    assert found == [("None", "2", "bad_type"), ("f", "1", "malformed"), ("f", "4", "malformed"), ("f", "4", "malformed"),
                     ("f", "5", "malformed"), ("f", "8", "malformed"), ("f", "None", "malformed")]
    assert {row.line_no: row.corrupt for row in json_scan(lines.where("file_path = 'f' AND line_no > 4")).collect()} == {5: True, 6: False, 7: False, 8: True}


def test_schema_drift_kinds(spark):
    got = {(r.field, r.kind): r.lines for r in schema_drift(_lines(spark)).collect()}
    assert got[("id", "number")] == 2 and got[("id", "string")] == 1 and got[("id", "null")] == 1
    assert got[("media", "object")] == 1 and got[("media", "string")] == 1
    assert got[("unknown", "array")] == 1 and got[("occurred_at", "string")] == 1
    assert ("title", "number") in got
