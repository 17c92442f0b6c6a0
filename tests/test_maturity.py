"""Counts by day of occurrence as they change with every load."""

from __future__ import annotations

import datetime as dt

from spokeline.operators.maturity import report_maturity

DAY_S = 86_400


def test_newer_versions_move_counts_and_late_old_ones_do_not(spark):
    first, second, fourth = (dt.date(2021, 7, d) for d in (1, 2, 4))
    rows = [(1, "Theft", 0, 10, first), (1, "Theft", 0, 10, first), (2, "Theft", 5, None, first),
            (1, "Crash", -1, 20, second), (1, "Theft", 0, 15, second), (None, "Theft", 0, 1, second),
            (2, "Theft", DAY_S, 1, fourth), (1, None, 0, 20, fourth), (3, "Theft", None, 1, fourth)]
    df = spark.createDataFrame(rows, "id long, type string, occurred_at long, updated_at long, batch_date date")
    got = {(r.loaded_through.day, (r.occurred_on - dt.date(1970, 1, 1)).days, r.type): r.incidents for r in report_maturity(df).collect()}
    assert got == {(1, 0, "Theft"): 2, (2, 0, "Theft"): 1, (2, -1, "Crash"): 1,
                   (4, -1, "Crash"): 1, (4, 0, None): 1, (4, 1, "Theft"): 1}
    assert report_maturity(df.limit(0)).count() == 0
