"""Ledger operators on the legacy five-day fixture and small made-up rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from spokeline.operators import ledger as LG
from spokeline.schema import LEDGER_SCHEMA
from spokeline.sources.ledger_store import LedgerLog
from tests.fixtures import LEDGER_DOC, ledger


def _days(df, col="batch_date"):
    return [r[col].isoformat()[5:] for r in df.collect()]


def test_pending_newest_first(spark):
    pend = LG.pending_batches(ledger(spark)).orderBy("stage", "position")
    got = {}
    for r in pend.collect():
        got.setdefault(r.stage, []).append(r.batch_date.isoformat()[5:])
    assert got == {"fetch": ["08-04"], "land": ["08-04", "08-03"], "load": ["08-05", "08-04", "08-03", "08-02"]}


def test_eligible_days_per_stage(spark):
    led = ledger(spark)
    assert _days(LG.eligible_days(led, "fetch")) == ["08-04"]
    assert _days(LG.eligible_days(led, "land")) == ["08-03"]
    assert sorted(_days(LG.eligible_days(led, "load"))) == ["08-02", "08-05"]


def test_registering_an_existing_day_changes_nothing(spark):
    led = ledger(spark)
    again = spark.createDataFrame([(dt.date(2021, 8, 1), 1, 2)], "batch_date date, window_start bigint, window_end bigint")
    after = LG.register(led, LG.new_entries(again))
    assert sorted(map(tuple, after.collect())) == sorted(map(tuple, led.collect()))


def test_empty_documents_give_no_rows_and_torn_ones_are_rejected(spark):
    docs = [(1, "a", "{}"), (2, "b", ""), (3, "c", "  \n "), (4, "d", LEDGER_DOC[:40]),
            (5, "e", '{"2021-01-01": [5, 1, "2021-01-01", 0, 0, 0]}'),
            # A made-up document with a key that is not a date and a text bound.
            (6, "f", '{"someday": ["x", 2, "someday", 1, 0, 0]}')]
    files = spark.createDataFrame(docs, "file_id bigint, file_name string, content string")
    rows, rejected = LG.import_documents(files)
    assert [r.file_id for r in rejected.collect()] == [4]
    got = {r.file_id: r for r in rows.collect()}
    assert sorted(got) == [5, 6]
    assert got[5].window_start == 5 and got[5].window_end == 1
    assert got[6].batch_date is None and got[6].window_start is None and got[6].fetched


def test_export_then_import_round_trips(spark):
    led = ledger(spark)
    doc = LG.export_document(led).collect()[0].document
    assert set(json.loads(doc)) == {f"2021-08-0{i}" for i in range(1, 6)}
    back = ledger(spark, doc)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, led.collect()))


def test_marks_only_set_flags_and_reject_unknown_days(spark):
    led = ledger(spark)
    marks = spark.createDataFrame([(1, dt.date(2021, 8, 4), "fetch"), (2, dt.date(2021, 8, 4), "fetch"),
                                   (3, dt.date(2021, 9, 9), "load")], "mark_id bigint, batch_date date, stage string")
    folded, rejected = LG.mark_stages(led, marks)
    assert [r.mark_id for r in rejected.collect()] == [3]
    row = folded.where(F.col("batch_date") == dt.date(2021, 8, 4)).collect()[0]
    assert (row.fetched, row.landed, row.loaded) == (True, False, False)
    kept = folded.where(F.col("batch_date") == dt.date(2021, 8, 1)).collect()[0]
    assert (kept.fetched, kept.landed, kept.loaded) == (True, True, True)


def test_ledger_log_folds_appends(spark, tmp_path):
    log = LedgerLog(spark, str(tmp_path / "ledger"))
    log.initialise(ledger(spark))
    log.mark(spark.createDataFrame([(dt.date(2021, 8, 3),)], "batch_date date"), "land")
    log.register(LG.utc_day_entries(spark.createDataFrame([(dt.date(2021, 8, 6),), (dt.date(2021, 8, 1),)],
                                                          "batch_date date")))
    rows = {r.batch_date.isoformat()[5:]: r for r in log.read().collect()}
    assert rows["08-03"].landed and rows["08-03"].fetched and not rows["08-03"].loaded
    assert rows["08-06"].window_start == 1628208000 and not rows["08-06"].fetched
    assert rows["08-01"].window_start == 1627776000 and rows["08-01"].loaded


def test_day_windows_ranges(spark):
    reqs = spark.createDataFrame(
        [(1, dt.date(2025, 3, 10), None, None, 0), (2, dt.date(2025, 3, 10), dt.date(2025, 3, 7), None, -14400),
         (3, dt.date(2025, 3, 10), dt.date(2025, 3, 9), dt.date(2025, 3, 8), 0)],
        "request_id bigint, run_date date, first_day date, last_day date, utc_offset_s int")
    got = sorted((r.request_id, r.batch_date.day, r.window_start) for r in LG.day_windows(reqs).collect())
    assert got == [(1, 9, 1741478400), (2, 7, 1741305600 + 14400), (2, 8, 1741392000 + 14400),
                   (2, 9, 1741478400 + 14400)]


def test_validation_and_gaps(spark):
    led = spark.createDataFrame(
        [(dt.date(2025, 3, 1), 1740787200, 1740873600, True, True, True),
         (dt.date(2025, 3, 4), 1741046400 - 14400, 1741132800 - 14400, False, True, False),
         (dt.date(2025, 3, 5), 9, 3, True, True, False)],
        "batch_date date, window_start bigint, window_end bigint, fetched boolean, landed boolean, loaded boolean")
    problems = sorted((r.batch_date.day, r.problem) for r in LG.validate(led).collect())
    assert problems == [(4, "flag_order"), (4, "not_day_bounds"), (5, "bad_window"), (5, "not_day_bounds")]
    assert [r.batch_date.day for r in LG.gaps(led).orderBy("batch_date").collect()] == [2, 3]


def test_runs_that_write_at_the_same_time_lose_nothing(spark, tmp_path):
    from concurrent.futures import ThreadPoolExecutor

    path, days = str(tmp_path / "ledger"), [dt.date(2025, 3, n) for n in range(1, 7)]
    LedgerLog(spark, path).initialise(spark.createDataFrame([], LEDGER_SCHEMA))

    def run(n: int) -> None:
        ledger, own = LedgerLog(spark, path), spark.createDataFrame([(days[n % 6],), (days[(n + 1) % 6],)], "batch_date date")
        ledger.register(LG.utc_day_entries(own))
        ledger.mark(own.limit(1), ("fetch", "land", "load")[n // 6])
        assert ledger.read().where("batch_date IS NULL OR window_end - window_start <> 86400").count() == 0

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(run, range(18)))
    found = LedgerLog(spark, path).read().collect()
    assert sorted(row.batch_date for row in found) == days
    assert all(row.fetched and row.landed and row.loaded for row in found)
