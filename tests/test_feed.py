"""Feed responses: classification, completeness, landing rules and the paged data source."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from spokeline.operators import feed as FD
from spokeline.sources.feed_source import scan_feed

DAY = dt.date(2025, 3, 1)
T0 = dt.datetime(2025, 3, 2, 0, 30)
SCHEMA = ("response_id bigint, area string, batch_date date, page int, per_page int, occurred_after bigint, "
          "occurred_before bigint, status int, body string, received_at timestamp")


def _body(n: int, start: int = 0) -> str:
    # Made-up records for the test.
    return json.dumps({"incidents": [{"id": start + i, "title": f"r{start + i}", "extra": None} for i in range(n)]})


def _responses(spark, rows):
    full = [(rid, area, day, page, 2, 1740787200, 1740873600, status, body, T0 + dt.timedelta(seconds=rid))
            for rid, area, day, page, status, body in rows]
    return spark.createDataFrame(full, SCHEMA)


def test_outcomes(spark):
    rows = [(1, "a", DAY, 1, 200, _body(3)), (2, "a", DAY, 2, 200, '{"incidents": []}'),
            (3, "a", DAY, 3, 500, "oops"), (4, "a", DAY, 4, None, None),
            (5, "a", DAY, 5, 200, "<html>"), (6, "a", DAY, 6, 200, '{"meta": 1}'),
            (7, "a", DAY, 7, 200, '{"incidents": [1, 2'), (8, "a", DAY, 8, 200, '[{"incidents": []}]')]
    got = {r.response_id: (r.outcome, r.n_records) for r in FD.split_responses(_responses(spark, rows)).collect()}
    assert got == {1: ("ok", 3), 2: ("ok", 0), 3: ("http_error", None), 4: ("transport_error", None),
                   5: ("bad_body", None), 6: ("bad_body", None), 7: ("bad_body", None), 8: ("bad_body", None)}


def test_unnest_keeps_unknown_fields_and_nulls(spark):
    rec = FD.unnest_envelope(_responses(spark, [(1, "a", DAY, 1, 200, _body(2))])).orderBy("position").collect()
    assert [json.loads(r.record) for r in rec] == [{"id": 0, "title": "r0", "extra": None},
                                                  {"id": 1, "title": "r1", "extra": None}]


def test_five_records_over_three_pages_land_whole(spark):
    rows = [(1, "a", DAY, 1, 200, _body(2, 0)), (2, "a", DAY, 2, 500, "x"), (3, "a", DAY, 2, 200, _body(2, 2)),
            (4, "a", DAY, 3, 200, _body(1, 4)), (5, "a", DAY, 4, 200, '{"incidents": []}'),
            (6, "a", DAY, 1, 200, _body(2, 100))]
    resp = _responses(spark, rows)
    comp = FD.fetch_completeness(resp).collect()[0]
    assert (comp.attempts, comp.pages_ok, comp.complete, comp.records) == (6, 4, True, 5)
    landed = FD.complete_day_records(resp).collect()
    assert sorted(json.loads(r.line)["id"] for r in landed) == [0, 1, 2, 3, 4]


def test_a_failed_page_lands_nothing(spark):
    rows = [(1, "a", DAY, 1, 200, _body(2)), (2, "a", DAY, 2, 503, "x"),
            (3, "b", DAY, 1, 200, '{"incidents": []}')]
    resp = _responses(spark, rows)
    assert FD.complete_day_records(resp).count() == 0
    day = FD.day_completeness(FD.response_status(resp)).collect()[0]
    assert (day.complete, day.incomplete_areas) == (False, 1)


def test_empty_day_is_complete_with_no_rows(spark):
    resp = _responses(spark, [(1, "a", DAY, 1, 200, '{"incidents": []}')])
    assert FD.day_completeness(FD.response_status(resp)).collect()[0].complete
    assert FD.complete_day_records(resp).count() == 0


def test_data_source_pages_and_retries_from_recorded_answers(spark, tmp_path):
    rows = [(1, "a", DAY, 1, 429, "busy"), (2, "a", DAY, 1, 200, _body(2, 0)),
            (3, "a", DAY, 2, 200, _body(1, 2)), (4, "a", DAY, 3, 200, '{"incidents": []}'),
            (5, "b", DAY, 1, 500, "x"), (6, "b", DAY, 1, 500, "x")]
    path = str(tmp_path / "recorded")
    _responses(spark, rows).write.parquet(path)
    windows = spark.createDataFrame([("a", DAY, 1740787200, 1740873600), ("b", DAY, 1740787200, 1740873600)],
                                    "area string, batch_date date, occurred_after bigint, occurred_before bigint")
    scanned = scan_feed(spark, windows, replay=path, per_page=2).orderBy("area", "page", "attempt").collect()
    assert [(r.area, r.page, r.attempt, r.status) for r in scanned] == [
        ("a", 1, 1, 429), ("a", 1, 2, 200), ("a", 2, 1, 200), ("a", 3, 1, 200), ("b", 1, 1, 500), ("b", 1, 2, 500)]
    answers = scan_feed(spark, windows, replay=path)
    assert sorted(r.response_id for r in answers.collect()) == [1, 2, 3, 4, 5, 6]
    assert FD.complete_day_records(answers).count() == 0
    only_a = scan_feed(spark, windows.where("area = 'a'"), replay=path)
    assert sorted(json.loads(r.line)["id"] for r in FD.complete_day_records(only_a).collect()) == [0, 1, 2]


def test_live_answer_ids_are_stable():
    from spokeline.sources.feed_source import answer_id

    assert answer_id("a", "2025-03-01", 1, 1) == answer_id("a", "2025-03-01", 1, 1)
    assert answer_id("a", "2025-03-01", 1, 1) != answer_id("a", "2025-03-01", 1, 2)


def test_scanned_answers_land_like_the_recorded_table(spark, sf01):
    from collections import Counter

    from spokeline.plans.ingest import ingest_pending
    from spokeline.plans.runs import open_ledger
    from spokeline.session import read_table
    from spokeline.sources import layers as LY

    recorded_path = f"{sf01}/feed_responses.parquet"
    recorded = read_table(spark, sf01, "feed_responses")
    areas = sorted(r.area for r in recorded.select("area").distinct().collect())

    def landed(answers_for):
        lake = LY.fresh_lake(spark, "t_scan_ingest")
        log = open_ledger(spark, lake, sf01)
        records, _, days = ingest_pending(spark, log, answers_for(log), lake.landing_path, dt.date(2025, 3, 31))
        return days, Counter((r.batch_date, r.area, r.page, r.position, r.line) for r in records.collect())

    by_table = landed(lambda log: recorded)
    by_scan = landed(lambda log: scan_feed(spark, FD.feed_windows(log.read(), areas), replay=recorded_path))
    assert by_scan == by_table and by_table[0]
