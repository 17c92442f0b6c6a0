"""Promote staged days into the shared raw zone.

Days that were fetched but not yet landed are copied, line for line, from
staging into the raw zone, replacing any earlier copy of the day; the
``landed`` flag is set only after that write commits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spokeline.operators.ledger import eligible_days
from spokeline.plans.refine import collect_days, day_filter
from spokeline.sources.landing import read_staged, stage_lines
from spokeline.sources.ledger_store import LedgerLog


def promote_batches(spark: SparkSession, ledger: LedgerLog, staged: DataFrame,
                    raw_zone: str) -> list[dt.date]:
    """Copy staged lines of eligible days into ``raw_zone``, then mark them landed.

    ``staged`` holds ``batch_date, file_path, line_no, line``; every line is
    copied as it is, blank and malformed ones included. A day without any
    staged line stays pending: its lines may have been lost. Returns the days
    promoted.
    """
    days = collect_days(eligible_days(ledger.read(), "land"))
    days = collect_days(staged.where(day_filter(days))) if days else days
    if not days:
        return days
    stage_lines(staged.where(day_filter(days)), raw_zone, days)
    ledger.mark(spark.createDataFrame([(d,) for d in days], "batch_date date"), "land")
    return days


def read_raw_zone(spark: SparkSession, raw_zone: str, days: list[dt.date] | None = None) -> DataFrame:
    """Lines in the raw zone, optionally only for ``days``."""
    lines = read_staged(spark, raw_zone)
    return lines if days is None else lines.where(day_filter(days))


# Reference SQL (DuckDB): staged lines of days fetched but not yet landed.
PROMOTE_BATCHES_SQL = """
SELECT batch_date, file_path, line_no, line FROM landed_lines
WHERE batch_date IN (SELECT batch_date FROM ledger_entries WHERE fetched AND NOT landed)
"""
