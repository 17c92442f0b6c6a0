"""Fetching days again, merging files and moving an installation: results, reruns and stops after every write."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spokeline import session
from spokeline.operators.versions import latest_changes, latest_records, renew_latest
from spokeline.plans import compact
from spokeline.plans.compact import crowded_days, merge_small_files, remove_superseded
from spokeline.plans.migrate import loaded_rows, migrate_history
from spokeline.plans.refetch import refetch_days
from spokeline.plans.refine import refine
from spokeline.schema import LATEST_COLUMNS
from spokeline.sources import layers as LY
from spokeline.sources.landing import stage_lines
from spokeline.sources.ledger_store import LedgerLog

DAYS = [dt.date(2025, 3, day) for day in (1, 2, 3)]
RESPONSES = "response_id long, area string, batch_date date, page int, status int, body string, received_at timestamp"
VERSIONS = "id long, updated_at long, title string, batch_date date"


class Stopped(Exception):
    pass


def _stop_after(n: int):
    seen = []

    def hook(name: str) -> None:
        seen.append(name)
        if len(seen) == n:
            raise Stopped(name)
    return hook


def _rows(df) -> Counter:
    return Counter(tuple(row) for row in df.collect())


def _lines(spark, records: dict[dt.date, list[dict]]):
    # Records made up for these tests.
    return spark.createDataFrame([(day, f"{day}.json", i, json.dumps(record)) for day, found in records.items() for i, record in enumerate(found)],
                                 "batch_date date, file_path string, line_no long, line string")


def _answers(spark, records: dict[dt.date, list[dict] | None]):
    """One page with the day's records and an empty one; None is a feed that fails."""
    rows = []
    for day, found in records.items():
        bodies = [(503, None)] if found is None else [(200, json.dumps({"incidents": part})) for part in ([found, []] if found else [[]])]
        rows += [(len(rows) + i, "a", day, i + 1, status, body, dt.datetime(2025, 4, 1)) for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, RESPONSES)


def _loaded_lake(spark):
    lake = LY.fresh_lake(spark, "t_upkeep", zones=True)
    lines = _lines(spark, {DAYS[0]: [{"id": 1, "updated_at": 10, "title": "old"}, {"id": 2, "updated_at": 10}],
                           DAYS[1]: [{"id": 1, "updated_at": 20, "title": "new"}, {"id": 3, "updated_at": 5}, {"id": None, "updated_at": 7}],
                           DAYS[2]: [{"id": 3, "updated_at": 5}, {"id": 4, "updated_at": None}]})
    stage_lines(lines, lake.raw_zone_path)
    refine(spark, lake, lines, DAYS)
    return lake


def _latest(spark, lake) -> Counter:
    return _rows(spark.table(lake.latest_table).select("id", "updated_at", "title", F.day("batch_date")))


@pytest.mark.parametrize("stop", [None, 1, 2, 5, 9])
def test_a_day_fetched_again_replaces_the_old_one_everywhere(spark, stop):
    lake = _loaded_lake(spark)
    answers = _answers(spark, {DAYS[1]: [{"id": 3, "updated_at": 6}], DAYS[2]: None})
    if stop:
        with pytest.raises(Stopped):
            refetch_days(spark, lake, answers, DAYS[1:], repeatable=True, on_write=_stop_after(stop))
    for _ in range(2):
        left = refetch_days(spark, lake, answers, DAYS[1:], repeatable=True)
        assert [(row.batch_date, row.reason) for row in left.collect()] == [(DAYS[2], "incomplete_feed: 1 area(s)")]
        # Incident 1 falls back to its older row; the null id had rows on that day only.
        assert _latest(spark, lake) == Counter({(1, 10, "old", 1): 1, (2, 10, None, 1): 1, (3, 6, None, 2): 1, (4, None, None, 3): 1})
        for layer in LY.LAYERS:
            assert _rows(spark.table(lake.table(layer)).groupBy("day").count()) == Counter({("01", 2): 1, ("02", 1): 1, ("03", 2): 1})
        assert spark.table(lake.report_table).where("day = '02'").agg(F.sum("count")).first()[0] == 1


def test_a_complete_feed_without_records_empties_its_day(spark):
    lake = _loaded_lake(spark)
    refetch_days(spark, lake, _answers(spark, {DAYS[1]: []}), [DAYS[1]], repeatable=True)
    assert spark.table(lake.table("final")).where("day = '02'").count() == 0
    assert (1, 10, "old", 1) in _latest(spark, lake)


def test_the_renewed_latest_table_equals_a_rebuilt_one(spark):
    import random

    rng = random.Random(4)
    def day_rows(day):
        return [(rng.choice([None, 1, 2, 3, 4, 5]), rng.choice([None, *range(6)]), rng.choice("ab"), DAYS[day]) for _ in range(8)]
    blank = [F.lit(None).cast("string").alias(c) for c in ("type", "description", "location_description", "image_url")]
    for _ in range(4):
        kept, old, new = day_rows(0) + day_rows(2), day_rows(1), day_rows(1)
        before, after = (spark.createDataFrame(rows, VERSIONS).select("*", *blank, F.lit(0).cast("long").alias("occurred_at"))
                         for rows in (kept + old, kept + new))
        renewed = renew_latest(latest_records(before), after, F.col("batch_date") == F.lit(DAYS[1]))
        assert _rows(renewed.select(*LATEST_COLUMNS)) == _rows(latest_records(after))


def test_changes_turn_one_latest_table_into_the_other(spark, sf001):
    rows = session.read_table(spark, sf001, "incident_versions")
    a, b = (latest_records(rows.where(F.col("batch_date") <= F.lit(day))) for day in ("2025-03-10", "2025-03-20"))
    changes = latest_changes(rows, "2025-03-10", "2025-03-20").collect()
    result = _rows(a)
    result.update({tuple(row)[:-1]: row.change for row in changes})
    assert +result == _rows(b) and all(n >= 0 for n in result.values())
    assert all(row.change for row in changes)
    back = latest_changes(rows, "2025-03-20", "2025-03-10").collect()
    assert {tuple(row)[:-1]: -row.change for row in back} == {tuple(row)[:-1]: row.change for row in changes}
    assert latest_changes(rows, "2025-03-10", "2025-03-10").count() == 0


def _crowded_lake(spark):
    lake = LY.fresh_lake(spark, "t_compact")
    rows = spark.range(60).select("id", *[F.lit(None).cast("string").alias(c) for c in ("type", "title", "description", "location_description",
                                                                                     "image_url", "occurred_at", "updated_at")],
                                  F.lit("2025").alias("year"), F.lit("03").alias("month"), F.format_string("%02d", F.col("id") % 2 + 1).alias("day"))
    for part in range(3):
        LY.write_layer(spark, lake, "final", rows.where(F.col("id") % 3 == part).coalesce(1), replace=False)
    return lake


def _files(spark, lake) -> int:
    return len(spark.read.parquet(lake.table_path("final")).inputFiles())


@pytest.mark.parametrize("stop", [None, 1, 2, 3, 4, 5])
def test_merging_files_keeps_every_row_whenever_it_stops(spark, stop):
    lake = _crowded_lake(spark)
    before, name = _rows(spark.table(lake.table("final"))), lake.table("final")
    assert _files(spark, lake) == 6
    if stop:
        with pytest.raises(Stopped):
            merge_small_files(spark, lake, "final", on_write=_stop_after(stop))
        assert _rows(spark.table(name)) == before
    assert merge_small_files(spark, lake, "final") == []
    assert _rows(spark.table(name)) == before == _rows(spark.read.schema(spark.table(name).schema).parquet(lake.table_path("final")))
    assert _files(spark, lake) == 2 and crowded_days(spark.table(name)).isEmpty()
    left = spark.read.parquet(lake.table_path("final")).inputFiles()
    assert merge_small_files(spark, lake, "final") == []
    assert spark.read.parquet(lake.table_path("final")).inputFiles() == left


def test_only_rows_of_crowded_days_are_read_to_merge_files(spark, monkeypatch):
    lake = _crowded_lake(spark)
    name, looked, written = lake.table("final"), [], []
    look, write = compact.crowded_days, compact._write
    monkeypatch.setattr(compact, "crowded_days", lambda *a: looked.append(1) or look(*a))
    monkeypatch.setattr(compact, "_write", lambda rows, *a: written.append(rows._jdf.queryExecution().executedPlan().toString()) or write(rows, *a))
    merge_small_files(spark, lake, "final")
    merge_small_files(spark, lake, "final")
    assert len(looked) == 1
    LY.write_layer(spark, lake, "final", spark.table(name).where("day = '01'").limit(1), replace=False)
    before = _rows(spark.table(name))
    merge_small_files(spark, lake, "final")
    assert "IN (2025-03-01)" in written[2] or "= 2025-03-01" in written[2]
    assert _rows(spark.table(name)) == before and _files(spark, lake) == 2


def test_only_copies_made_by_this_application_are_removed(spark, monkeypatch):
    lake = LY.fresh_lake(spark, "t_superseded")
    versions = [LY.replace_table(spark, lake.latest_table, lake.latest_path, spark.range(n)) for n in (1, 2, 3)]
    monkeypatch.setattr(session, "_MADE", session.made_folders() - {versions[0]})
    assert remove_superseded(spark, lake) == [versions[0]]
    stored = spark.read.option("recursiveFileLookup", "true").schema("id long").parquet(lake.latest_path)
    assert spark.table(lake.latest_table).count() == 3 and stored.count() == 4
    assert remove_superseded(spark, lake) == [versions[0]]


@pytest.mark.parametrize("stop", [None, 1, 4, 8])
def test_moving_an_installation_loads_what_documents_and_lines_agree_on(spark, stop):
    lake = LY.fresh_lake(spark, "t_migrate")
    log = LedgerLog(spark, lake.ledger_path)
    # Documents made up for this test.
    files = spark.createDataFrame(
        [(1, "a", '{"2025-03-01": [1, 2, "", 1, 0, 0], "2025-03-02": [1, 2, "", 1, 1, 1]}'),
         (2, "b", '{"2025-03-01": [7, 7, "", 1, 0, 0], "2025-03-01": [3, 4, "", 0, 0, 0], "2025-02-01": [5, 6, "", 0, 0, 0]}'), (3, "c", "{")],
        "file_id long, file_name string, content string")
    lines = _lines(spark, {DAYS[0]: [{"id": 1}, {"id": 1}], DAYS[2]: [{"id": 2}]})
    if stop:
        with pytest.raises(Stopped):
            migrate_history(spark, lake, log, files, lines, on_write=_stop_after(stop))
    for _ in range(2):
        rejected, unnamed = migrate_history(spark, lake, log, files, lines)
        assert [row.file_id for row in rejected.collect()] == [3] and [row.batch_date for row in unnamed.collect()] == [DAYS[2]]
        assert _rows(loaded_rows(spark, lake, log)) == Counter([
            (DAYS[0], 3, 4, True, True, True, 2), (DAYS[1], 1, 2, False, False, False, 0), (dt.date(2025, 2, 1), 5, 6, False, False, False, 0)])
