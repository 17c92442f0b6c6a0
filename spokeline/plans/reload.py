"""Reload named batch days into a layer table, exactly one copy per day.

Reloading replaces each named day's partition with the given rows; a named
day without rows ends empty, and days not named are left untouched. Running
it again gives the same table. What is derived from the final layer, the
report and the latest table, follows when that layer is reloaded. To reload
days through every layer from their lines, use
:func:`spokeline.plans.refine.refine`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from spokeline.plans.refine import part_filter, update_latest, write_day_reports
from spokeline.sources import layers as LY


def reload_days(spark: SparkSession, lake: LY.Lake, layer: str, rows: DataFrame,
                days: Sequence[dt.date]) -> None:
    """Replace the ``days`` partitions of ``layer`` with those days of ``rows`` (``year, month, day`` text)."""
    LY.write_layer(spark, lake, layer, rows.where(part_filter(days)), days=days)
    if layer == "final" and spark.catalog.tableExists(lake.report_table):
        write_day_reports(spark, lake, days)
    if layer == "final" and spark.catalog.tableExists(lake.latest_table):
        update_latest(spark, lake, days)


def partition_days(layer: DataFrame) -> list[dt.date]:
    """The batch days present in a layer (one per calendar day at most)."""
    keys = layer.select(F.concat_ws("-", "year", "month", "day").alias("d")).distinct().collect()
    return sorted(dt.date.fromisoformat(r["d"]) for r in keys)
