"""The refine job: layers, snapshots, report, latest table, ledger and recovery."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spokeline.operators.ledger import utc_day_entries
from spokeline.plans.refine import gather_days, latest_from_final, read_final_days, refine, refine_pending
from spokeline.plans.reconcile import reconcile_lake
from spokeline.plans.reload import reload_days
from spokeline.session import cut_lineage
from spokeline.sources import layers as LY
from spokeline.sources.landing import land_lines, read_landed, read_staged, stage_lines
from spokeline.sources.ledger_store import LedgerLog
from tests.fixtures import D12, D13, landed_lines

WRITES = ["raw", "initial_snapshot", "initial", "final_snapshot", "final", "report", "latest", "ledger"]


class Stop(RuntimeError):
    pass


def _setup(spark, name):
    lake = LY.fresh_lake(spark, name)
    log = LedgerLog(spark, lake.ledger_path)
    days = spark.createDataFrame([(D12,), (D13,), (dt.date(2021, 7, 14),)], "batch_date date")
    entries = utc_day_entries(days).selectExpr("batch_date", "window_start", "window_end",
                                              "true AS fetched", "true AS landed", "false AS loaded")
    log.initialise(entries)
    blank = [(D13, "x.json", 99, "   ")]
    return lake, log, landed_lines(spark, blank)


def _state(spark, lake):
    final = Counter(tuple(r) for r in spark.table(lake.table("final")).collect())
    report = Counter(tuple(r) for r in spark.table(lake.report_table).collect())
    latest = Counter(tuple(r) for r in spark.table(lake.latest_table).collect())
    return final, report, latest


def test_refine_builds_every_output_and_marks_loaded(spark):
    lake, log, lines = _setup(spark, "t_refine")
    days = refine_pending(spark, lake, log, lines)
    assert days == [D12, D13, dt.date(2021, 7, 14)]
    assert read_final_days(spark, lake, days).count() == 14
    assert all(r.ok for r in reconcile_lake(spark, lake).collect())
    assert spark.table(lake.latest_table).count() == 10
    assert LY.read_snapshot(spark, lake.snapshot_path("final")).count() == 14
    assert all(r.loaded for r in log.read().collect())
    assert refine_pending(spark, lake, log, lines) == []


@pytest.mark.parametrize("stop", WRITES)
def test_rerun_after_a_stop_equals_one_run(spark, stop):
    lake, log, lines = _setup(spark, f"t_resume_{stop}")

    def hook(name):
        if name == stop:
            raise Stop(name)

    with pytest.raises(Stop):
        refine_pending(spark, lake, log, lines, on_write=hook)
    # Days are marked loaded only by the last write.
    assert all(r.loaded for r in log.read().collect()) == (stop == "ledger")
    refine_pending(spark, lake, log, lines)
    ref_lake, ref_log, _ = _setup(spark, "t_resume_ref")
    refine_pending(spark, ref_lake, ref_log, lines)
    assert _state(spark, lake) == _state(spark, ref_lake)


def test_days_one_by_one_equal_days_together(spark):
    lake, log, lines = _setup(spark, "t_one_by_one")
    log_days = log.read()
    one = LY.fresh_lake(spark, "t_one")
    single = LedgerLog(spark, one.ledger_path)
    single.initialise(log_days.where("batch_date = DATE'2021-07-12'"))
    refine_pending(spark, one, single, lines)
    single.register(log_days.where("batch_date = DATE'2021-07-13'"))
    refine_pending(spark, one, single, lines)
    refine_pending(spark, lake, log, lines)
    assert _state(spark, one) == _state(spark, lake)


def test_a_new_session_reattaches_the_lake_and_continues(spark):
    lake, log, lines = _setup(spark, "t_attach")
    first = LedgerLog(spark, lake.ledger_path)
    refine_pending(spark, lake, first, lines)
    before = _state(spark, lake)
    for name in (lake.table("raw"), lake.table("initial"), lake.table("final"), lake.report_table,
                 lake.latest_table):
        spark.sql(f"DROP TABLE {name}")
    attached = LY.attach_tables(spark, lake)
    assert len(attached) == 5
    assert _state(spark, lake) == before
    assert spark.table(lake.table("final")).where("day = '13'").count() == 8


def test_a_large_day_is_written_by_several_tasks(spark):
    hot, cold = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    lines = spark.range(0, 40_000, 1, 8).select(
        F.when(F.col("id") % 10 == 0, F.lit(cold)).otherwise(F.lit(hot)).alias("batch_date"),
        F.sha2(F.col("id").cast("string"), 256).alias("line"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "200k")
    try:
        rows = gather_days(lines).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset(size)
    assert len(rows) == 40_000
    assert len({r.task for r in rows if r.batch_date == hot}) > len({r.task for r in rows if r.batch_date == cold}) >= 1


DAYS = [D12, D13]


def test_a_day_refined_again_without_lines_ends_empty_everywhere(spark):
    lake, log, lines = _setup(spark, "t_emptied")
    refine_pending(spark, lake, log, lines)
    assert spark.table(lake.table("final")).where("day = '12'").count() > 0
    refine(spark, lake, lines.where(F.col("batch_date") != DAYS[0]), DAYS)
    for name in (*map(lake.table, LY.LAYERS), lake.report_table):
        assert {r.day for r in spark.table(name).select("day").distinct().collect()} == {"13"}, name
    for layer in ("initial", "final"):
        days = LY.read_snapshot(spark, lake.snapshot_path(layer)).select("batch_date").distinct().collect()
        assert [r.batch_date for r in days] == [DAYS[1]]
    assert sorted(map(str, spark.table(lake.latest_table).collect())) == sorted(
        map(str, latest_from_final(spark.table(lake.table("final"))).collect()))


def test_landing_and_raw_zone_empty_named_days(spark):
    lake = LY.fresh_lake(spark, "t_zones", zones=True)
    lines = spark.createDataFrame([(d, "f", 1, "{}") for d in DAYS], "batch_date date, file_path string, line_no bigint, line string")
    land_lines(lines, lake.landing_path)
    stage_lines(lines, lake.raw_zone_path)
    later = lines.where(F.col("batch_date") == DAYS[1])
    land_lines(later, lake.landing_path, days=DAYS)
    stage_lines(later, lake.raw_zone_path, DAYS)
    assert [r.batch_date for r in read_landed(spark, lake.landing_path).collect()] == [DAYS[1]]
    assert [r.batch_date for r in read_staged(spark, lake.raw_zone_path).collect()] == [DAYS[1]]


def test_latest_follows_a_reload_and_the_next_refine(spark):
    lake, _, lines = _setup(spark, "t_reload")
    refine(spark, lake, lines, DAYS[:1])
    old = spark.table(lake.table("final"))
    changed = cut_lineage(old.withColumn("id", F.col("id") + 1_000_000))
    reload_days(spark, lake, "final", changed, DAYS[:1])
    refine(spark, lake, lines, DAYS[1:])
    latest = spark.table(lake.latest_table)
    assert latest.where("id >= 1000000").count() > 0
    assert sorted(map(str, latest.collect())) == sorted(
        map(str, latest_from_final(spark.table(lake.table("final"))).collect()))


def test_first_load_goes_on_after_a_stop_left_files(spark):
    lake, log, lines = _setup(spark, "t_leftover")
    ref_lake, ref_log, _ = _setup(spark, "t_leftover_ref")
    for layer in LY.LAYERS:
        spark.range(3).write.parquet(f"{lake.table_path(layer)}/year=2021/month=07/day=12")
    refine_pending(spark, lake, log, lines)
    refine_pending(spark, ref_lake, ref_log, lines)
    assert _state(spark, lake) == _state(spark, ref_lake)
