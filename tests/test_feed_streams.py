"""The feed as a stream: pages once whatever the restarts, and area-days that fall silent."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spokeline.schema import FEED_RESPONSE_SCHEMA
from spokeline.sources.feed_source import record_by_window
from spokeline.streaming import feed as FE
from tests.compare import duck_rows

DAY = dt.date(2021, 7, 13)
NOON = dt.datetime(2021, 7, 14, 12, tzinfo=dt.timezone.utc)
# Bodies made up for the test.
FULL, EMPTY, BROKEN = '{"incidents":[{"id":1},{"id":2}]}', '{"incidents":[]}', '{"incidents":[NaN]}'


def _responses(spark, rows):
    """Responses from (area, days after DAY, page, minutes after noon, status, body)."""
    return spark.createDataFrame(
        [{"response_id": i, "area": area, "batch_date": DAY + dt.timedelta(days=day), "page": page, "per_page": 100,
          "occurred_after": 0, "occurred_before": 1, "status": status, "body": body, "received_at": NOON + dt.timedelta(minutes=minutes)}
         for i, (area, day, page, minutes, status, body) in enumerate(rows)], FEED_RESPONSE_SCHEMA)


def test_following_reads_each_page_once_across_restarts(spark, tmp_path):
    responses = _responses(spark, [
        ("a", 0, 1, 0, 500, None), ("a", 0, 1, 1, 200, BROKEN), ("a", 0, 1, 2, 200, FULL), ("a", 0, 1, 3, 200, EMPTY),
        ("a", 0, 2, 4, 200, FULL), ("a", 0, 3, 5, 200, EMPTY), ("a", 0, 4, 6, 200, FULL),
        ("b", 0, 1, 0, 200, FULL), ("b", 0, 2, 1, 503, "busy"), ("b", 0, 2, 2, None, None), ("b", 0, 3, 3, 200, EMPTY),
        ("a", 2, 1, 0, 200, EMPTY), ("b", 2, 2, 0, 200, EMPTY)])
    recording, out, ck = (str(tmp_path / name) for name in ("recording", "out", "ck"))
    record_by_window(responses, responses.select("area", "batch_date").distinct(), recording)

    def follow(last_day):
        FE.follow_feed(spark, out, ck, ["a", "b"], DAY.isoformat(), last_day=last_day, replay=recording).awaitTermination()
        return sorted((r.area, (r.batch_date - DAY).days, r.page, r.response_id, r.n_records) for r in FE.followed_pages(spark, out).collect())

    first = [("a", 0, 1, 2, 2), ("a", 0, 2, 4, 2), ("a", 0, 3, 5, 0), ("b", 0, 1, 7, 2)]
    assert follow("2021-07-13") == first
    assert follow("2021-07-13") == first
    assert follow("2021-07-15") == sorted([*first, ("a", 2, 1, 11, 0)])
    assert [tuple(r) for r in FE.unanswered_pages(spark, out).collect()] == [("b", DAY, 2, 2)]


@pytest.mark.parametrize("stops", [(), (3,), (1, 2, 3, 4, 5, 6, 7, 8)])
def test_a_silent_area_day_is_reported_once(spark, tmp_path, stops):
    rows = [("late", 0, 1, 0, 200, FULL), ("gone", 0, 1, 1, 200, FULL), ("gone", 0, 3, 2, 200, EMPTY), ("done", 0, 1, 3, 200, EMPTY),
            ("late", 0, 2, 121, 200, EMPTY), ("edge", 0, 1, 200, 500, None), ("late", 0, 2, 300, 200, EMPTY),
            ("gone", 0, 2, 310, 200, FULL), ("last", 0, 1, 320, 200, FULL)]
    src, out, ck = (str(tmp_path / name) for name in ("src", "out", "ck"))
    responses = _responses(spark, rows)
    for start, end in zip((0, *stops), (*stops, len(rows))):
        responses.where(f"response_id >= {start} AND response_id < {end}").coalesce(1).write.mode("append").parquet(src)
        if start % 2 == 0:
            FE.stream_stuck_area_days(spark, src, out, ck, max_files=1).awaitTermination()
    FE.stream_stuck_area_days(spark, src, out, ck, max_files=1).awaitTermination()
    minutes = (F.unix_timestamp("silent_since") - int(NOON.timestamp())) / 60
    got = sorted(map(tuple, FE.stuck_area_days(spark, out).select("area", minutes, "attempts", "missing_page").collect()))
    # "edge" was silent for exactly two hours when the last response came, which is not longer than the patience.
    assert got == [("gone", 2, 2, 2), ("late", 0, 1, 2)]


def test_patience_must_exceed_the_disorder(spark, tmp_path):
    with pytest.raises(ValueError):
        FE.stream_stuck_area_days(spark, str(tmp_path), str(tmp_path / "o"), str(tmp_path / "c"), patience_s=1)


def test_followed_feed_matches_sql(spark, sf001):
    got = {(r.area, r.batch_date, r.page, r.response_id, r.n_records, r.body) for r in FE.run_follow_feed(spark, sf001).collect()}
    assert got == set(duck_rows(sf001, FE.FOLLOW_FEED_SQL)[1])
