"""Golden two-day cases: layers, partitions, the report and the latest set."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from spokeline.operators.lines import read_records
from spokeline.operators.projections import final_projection, initial_projection, stamp_partitions
from spokeline.operators.reports import daily_report
from spokeline.operators.versions import latest_records
from tests.fixtures import landed_lines


def _versions(spark):
    return read_records(landed_lines(spark), keep=["batch_date"])


def test_layers_keep_every_row(spark):
    raw = stamp_partitions(_versions(spark))
    initial = initial_projection(raw)
    final = final_projection(initial)
    assert raw.count() == initial.count() == final.count() == 14


def test_final_times_are_utc_text(spark):
    final = final_projection(initial_projection(stamp_partitions(_versions(spark))))
    a = final.where(F.col("title") == "a").collect()[0]
    assert (a.occurred_at, a.updated_at) == ("2021-07-12 00:00:00", "2021-07-12 01:00:00")
    assert a.image_url == "https://example.org/1.jpg"


def test_partitions_follow_the_batch_day(spark):
    g = stamp_partitions(_versions(spark)).where(F.col("title") == "g").collect()[0]
    assert (g.year, g.month, g.day) == ("2021", "07", "13")


def test_report_counts_rows_before_dedup(spark):
    rep = {(r.day, r.type): r["count"] for r in daily_report(_versions(spark)).collect()}
    assert rep == {("12", "Theft"): 3, ("12", "Hazard"): 1, ("12", "Crash"): 1, ("12", None): 1,
                   ("13", "Theft"): 3, ("13", "Hazard"): 1, ("13", "Crash"): 3, ("13", None): 1}


def test_latest_set(spark):
    titles = Counter(r.title for r in latest_records(_versions(spark)).collect())
    assert titles == Counter("bdfghijkll")
