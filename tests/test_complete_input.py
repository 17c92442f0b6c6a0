"""Nothing is taken for complete that isn't, and nothing complete is left out."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from spokeline.operators.feed import day_completeness, response_status, split_responses
from spokeline.operators.ledger import import_documents
from spokeline.operators.lines import bad_lines, json_scan
from spokeline.plans import runs
from spokeline.plans.refine import read_final_days
from spokeline.session import read_table, use_utc
from spokeline.sources import layers as LY
from spokeline.sources.feed_source import scan_feed

DAY = dt.date(2025, 3, 1)


def test_text_after_a_json_value_is_rejected(spark):
    use_utc(spark)
    # Lines made up for this test.
    texts = {'{"id":1}': (False, 1), ' {"id":2,"type":"a","type":"b"} ': (False, 2), '{"id":1} xyz': (True, None),
             '{"id":1},{"id":2}': (True, None), '{"id":1}],[5': (True, None), '{"id":': (True, None)}
    lines = spark.createDataFrame([("f", i, DAY, text) for i, text in enumerate(texts)],
                                  "file_path string, line_no long, batch_date date, line string")
    assert [(row.corrupt, row.id) for row in json_scan(lines).orderBy("line_no").collect()] == list(texts.values())


def test_bodies_and_ledger_documents_must_be_complete(spark):
    bodies = ['{"incidents": [{"id": 1}]}', '{"incidents": []} trailing', '{"incidents": []}, 1']
    rows = [(i, "a", DAY, 1, 200, body) for i, body in enumerate(bodies)]
    answers = spark.createDataFrame(rows, "response_id long, area string, batch_date date, page int, status int, body string")
    assert [row.outcome for row in split_responses(answers).orderBy("response_id").collect()] == ["ok", "bad_body", "bad_body"]
    files = spark.createDataFrame([(1, "a", '{"2025-03-01": [1, 2, "2025-03-01", 1, 0, 0]}'), (2, "b", "{} {}")],
                                  "file_id long, file_name string, content string")
    found, rejected = import_documents(files)
    assert [row.file_id for row in found.collect()] == [1]
    assert [row.file_id for row in rejected.collect()] == [2]


def test_bodies_and_ledger_documents_must_be_strict_json(spark):
    use_utc(spark)
    # Bodies and documents made up for this test.
    bodies = ['{"incidents": []}, "next": 2', "{'incidents': []}", '{"incidents": [{"id": NaN}]}', '{"incidents": {"0": 1}}', '{"incidents": null}']
    rows = [(i, "a", DAY, 1, 200, body) for i, body in enumerate(bodies)]
    answers = spark.createDataFrame(rows, "response_id long, area string, batch_date date, page int, status int, body string")
    assert [row.outcome for row in split_responses(answers).collect()] == ["bad_body"] * len(bodies)
    texts = ['{"2025-03-01": [1, 2, "2025-03-01", 1, 0, 0]}, "2025-03-02": []', "{'2025-03-01': [1, 2, '2025-03-01', 1, 0, 0]}",
             '{"2025-03-01": [NaN, 2, "2025-03-01", 1, 0, 0]}']
    files = spark.createDataFrame([(i, "f", text) for i, text in enumerate(texts)], "file_id long, file_name string, content string")
    found, rejected = import_documents(files)
    assert found.count() == 0 and rejected.count() == len(texts)


def test_integers_of_any_size_are_no_bad_type(spark):
    use_utc(spark)
    lines = spark.createDataFrame([("f", i, DAY, f'{{"id":{n}}}') for i, n in enumerate(["9223372036854775808", "7", "7.5", '"7"'])],
                                  "file_path string, line_no long, batch_date date, line string")
    assert {row.line_no: row.reason for row in bad_lines(lines).collect()} == {2: "bad_type", 3: "bad_type"}
    assert json_scan(lines).where("id IS NOT NULL").count() == 1


def test_draining_loads_every_line_and_leaves_lost_days_pending(spark, sf01, monkeypatch):
    lakes, fresh = [], LY.fresh_lake
    monkeypatch.setattr(LY, "fresh_lake", lambda *a, **k: lakes.append(fresh(*a, **k)) or lakes[-1])
    before = {row.batch_date: row for row in spark.read.parquet(f"{sf01}/ledger_entries.parquet").collect()}
    after = {row.batch_date: row for row in runs.run_drain_backlog(spark, sf01).collect()}
    lines = spark.read.parquet(f"{sf01}/landed_lines.parquet").where(F.col("line").rlike(r"\S"))
    landed = {row.batch_date: row["count"] for row in lines.groupBy("batch_date").count().collect()}
    fed = {row.batch_date for row in day_completeness(response_status(read_table(spark, sf01, "feed_responses"))).where("complete").collect()}
    final = {dt.date(int(row.year), int(row.month), int(row.day)): row["count"]
             for row in spark.table(lakes[0].table("final")).groupBy("year", "month", "day").count().collect()}
    loaded = [day for day in after if after[day].loaded and not before[day].loaded]
    assert loaded and all(day in landed or day in fed for day in loaded)
    kept = [day for day in loaded if before[day].fetched and day in landed]
    assert kept and {day: final[day] for day in kept} == {day: landed[day] for day in kept}
    assert not any(after[day].loaded for day in after if day not in landed and day not in fed and not before[day].loaded)


def test_long_feeds_and_late_successes_are_read_to_the_end(spark, tmp_path):
    good = lambda page: json.dumps({"incidents": [{"id": page}]})
    answers = [(page, 200, good(page)) for page in range(1, 1102)] + [(1102, 200, '{"incidents": []}')]
    answers = [(3, 503, None)] * 6 + answers
    rows = [(i, "a", DAY, page, status, body, dt.datetime(2025, 3, 2) + dt.timedelta(seconds=i))
            for i, (page, status, body) in enumerate(answers)]
    path = str(tmp_path / "recorded")
    spark.createDataFrame(rows, "response_id long, area string, batch_date date, page int, status int, body string, "
                                "received_at timestamp").write.parquet(path)
    windows = spark.createDataFrame([("a", DAY, 0, 86400)], "area string, batch_date date, occurred_after long, occurred_before long")
    assert scan_feed(spark, windows, replay=path).where("status = 200").select("page").distinct().count() == 1102


def test_nightly_run_loads_every_line_of_landed_days(spark, sf01, monkeypatch):
    lakes, fresh = [], LY.fresh_lake
    monkeypatch.setattr(LY, "fresh_lake", lambda *a, **k: lakes.append(fresh(*a, **k)) or lakes[-1])
    before = spark.read.parquet(f"{sf01}/ledger_entries.parquet").where("landed AND NOT loaded AND fetched")
    days = [row.batch_date for row in before.collect()]
    assert days
    runs.run_nightly_run(spark, sf01)
    lines = spark.read.parquet(f"{sf01}/landed_lines.parquet").where(F.col("batch_date").isin(days) & F.col("line").rlike(r"\S"))
    assert read_final_days(spark, lakes[0], days).count() == lines.count() > 0
