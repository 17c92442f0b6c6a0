"""Fetch past batch days again, so that later edits of their incidents replace the old copies.

A day whose feed is complete is replaced everywhere: its landed lines, its
day in the raw, initial and final layers, its snapshots and its report. The
latest table follows; an incident whose newest row is gone falls back to the
newest one that remains. A day whose feed is not complete keeps what it has.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spokeline.plans.ingest import land_complete_days
from spokeline.plans.promote import read_raw_zone
from spokeline.plans.refine import WriteHook, refine
from spokeline.schema import LANDED_LINE_SCHEMA
from spokeline.sources.landing import read_landing_files, stage_lines, stored_days
from spokeline.sources.layers import Lake


def refetch_days(spark: SparkSession, lake: Lake, responses: DataFrame, days: Sequence[dt.date],
                 repeatable: bool = False, on_write: WriteHook | None = None) -> DataFrame:
    """Replace the named days by what the feed now answers; returns the days left as they were, with a reason.

    ``responses`` are the feed's answers for these days and ``repeatable``
    says whether they can be read twice. A complete feed without records
    leaves its day empty. Every write replaces whole days, so a run stopped
    anywhere is completed by running it again.
    """
    hook = on_write or (lambda name: None)
    _, failed, landed = land_complete_days(spark, responses, lake.landing_path, days, repeatable)
    hook("landing")
    if landed:
        # Lines promoted from staging earlier would stand beside the new ones.
        promoted = stored_days(read_raw_zone(spark, lake.raw_zone_path)) & set(landed)
        if promoted:
            stage_lines(spark.createDataFrame([], LANDED_LINE_SCHEMA), lake.raw_zone_path, promoted)
        hook("raw_zone")
        refine(spark, lake, read_landing_files(spark, lake.landing_path), landed, on_write)
    return failed
