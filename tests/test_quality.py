"""Sketch-based queries stay within their error bounds against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from spokeline.operators.quality import approx_distinct_incidents, approx_lag_quantiles
from spokeline.session import read_table


def test_distinct_estimates_within_five_percent(spark, sf01):
    rows = read_table(spark, sf01, "incident_versions")
    exact = {r.batch_date: r.n for r in rows.groupBy("batch_date").agg(F.countDistinct("id").alias("n")).collect()}
    for r in approx_distinct_incidents(rows).collect():
        assert abs(r.distinct_ids - exact[r.batch_date]) <= 0.05 * exact[r.batch_date]


def test_lag_quantiles_are_lags_within_one_percent_of_rank(spark, sf01):
    rows = read_table(spark, sf01, "incident_versions")
    lags = {}
    for r in rows.where("updated_at IS NOT NULL AND occurred_at IS NOT NULL").select(
            "type", (F.col("updated_at") - F.col("occurred_at")).alias("lag")).collect():
        lags.setdefault(r.type, []).append(r.lag)
    for r in approx_lag_quantiles(rows).collect():
        values = sorted(lags[r.type])
        assert r.n == len(values) and r.p50 <= r.p90 <= r.p99
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(values))
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * len(values) + 1
