"""Physical-plan checks: pushdown, pruning, top-k limits, broadcasts and no Python in hot paths."""

from __future__ import annotations

from spokeline.operators import ledger as LG
from spokeline.operators import quality as QA
from spokeline.operators import versions as VS
from spokeline.operators.projections import run_occurred_between
from spokeline.session import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf01):
    plan = _plan(run_occurred_between(spark, sf01))
    assert "PushedFilters: [IsNotNull(occurred_at), GreaterThanOrEqual(occurred_at" in plan
    assert "ReadSchema: struct<batch_date:date,id:bigint,occurred_at:bigint,updated_at:bigint>" in plan


def test_top_locations_limits_before_the_shuffle(spark, sf01):
    assert "WindowGroupLimit" in _plan(QA.run_top_locations(spark, sf01))


def test_latest_has_no_python_and_joins_on_id_and_time(spark, sf01):
    plan = _plan(VS.run_latest_records(spark, sf01))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "updated_at" in plan.split("Join")[1].split("\n")[0] if "Join" in plan else False


def test_eligible_rows_broadcasts_the_ledger(spark, sf01):
    plan = _plan(LG.run_eligible_rows(spark, sf01))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_rank_windows_only_see_distinct_versions(spark, sf01):
    plan = _plan(VS.rank_versions(read_table(spark, sf01, "incident_versions")))
    window_part = plan.split("Window")[1]
    assert "HashAggregate" in window_part


def test_without_broadcast_the_hot_id_spreads_by_time(spark, sf01):
    key = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        plan = _plan(VS.latest_rows(read_table(spark, sf01, "incident_versions")))
    finally:
        spark.conf.set(key, old)
    assert "SortMergeJoin" in plan
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    big_side = [line for line in exchanges if "updated_at" in line and "coalesce(id" in line]
    assert big_side, exchanges


def test_day_filters_prune_layer_partitions_and_push_to_scans(spark, sf01, tmp_path):
    import datetime as dt

    from spokeline.plans.refine import day_filter, part_filter
    from spokeline.sources import layers as LY

    days = [dt.date(2025, 3, 2), dt.date(2025, 3, 3)]
    lines = read_table(spark, sf01, "landed_lines").where(day_filter(days))
    pushed = _plan(lines).split("PushedFilters: [")[1].split("]")[0]
    assert "In(batch_date" in pushed
    lake = LY.fresh_lake(spark, "t_prune")
    rows = spark.createDataFrame([(1, "2025", "03", "02"), (2, "2025", "03", "05")],
                                 "id bigint, year string, month string, day string")
    LY.write_layer(spark, lake, "final", rows)
    pruned = spark.table(lake.table("final")).where(part_filter(days))
    plan = _plan(pruned)
    assert "PartitionFilters: [" in plan and "concat_ws" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert [r.id for r in pruned.collect()] == [1]
