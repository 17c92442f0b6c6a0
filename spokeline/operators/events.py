"""Events reported under several incident ids: same type and place, close in time.

Reports of one type and place belong to one event while each follows the one
before within a given gap. A busy place is not ordered by one task: its times
are cut into ranges, events are numbered within each range, and a range whose
first report follows the last one of the range before closely enough carries
on its event. Only distinct times are ordered, so a range holds no more rows
than it has seconds, however many reports there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from spokeline.functions.text import normalize_type
from spokeline.operators.versions import LATEST_RECORDS_SQL, latest_records
from spokeline.session import cut_lineage, read_table

# A time range spans this many gaps.
GAPS_PER_RANGE = 16


def _follows(time: Column, before: Column, max_gap: int) -> Column:
    # Times too far apart for a bigint are no neighbours either.
    return F.coalesce(F.try_subtract(time, before) <= max_gap, F.lit(False))


def number_events(times: DataFrame, keys: list[str], max_gap: int, range_seconds: int | None = None) -> DataFrame:
    """Distinct ``keys`` and ``time`` rows with the number of their event, counted from 1 per key.

    Events of one key are more than ``max_gap`` seconds apart.
    """
    seconds = range_seconds or max(max_gap, 1) * GAPS_PER_RANGE
    in_range = Window.partitionBy(*keys, "range").orderBy("time")
    starts = (~_follows(F.col("time"), F.lag("time").over(in_range), max_gap)).cast("int")
    local = (times.withColumn("range", F.expr(f"time div {seconds}")).withColumn("starts", starts)
             .withColumn("event", F.sum("starts").over(in_range)))
    ranges = local.groupBy(*keys, "range").agg(F.min("time").alias("first"), F.max("time").alias("last"), F.max("event").alias("n"))
    in_key = Window.partitionBy(*keys).orderBy("range")
    carried = _follows(F.col("first"), F.lag("last").over(in_key), max_gap).cast("int")
    before = (ranges.withColumn("carried", carried)
              .select(*keys, "range", (F.sum(F.col("n") - F.col("carried")).over(in_key) - F.col("n")).alias("before")))
    return local.join(before, [*keys, "range"]).select(*keys, "time", (F.col("event") + F.col("before")).alias("event"))


def shared_events(latest: DataFrame, max_gap: int = 86_400, range_seconds: int | None = None) -> DataFrame:
    """One row per event with at least two incident ids: its type, place, bounds, number of ids and smallest id.

    Type and place are compared without regard to case and white space. Rows
    without id, type, place or time of occurrence are left out.
    """
    located = latest.dropna(subset=["id", "type", "location_description", "occurred_at"])
    folded = located.select(normalize_type("type").alias("type"), normalize_type("location_description").alias("place"),
                            F.col("occurred_at").alias("time"), "id").distinct()
    # The reports are read for their times and again for their ids; without a stored copy, each reading would find the latest rows anew.
    reports = cut_lineage(folded).dropna()
    keys = ["type", "place"]
    numbered = number_events(reports.select(*keys, "time").distinct(), keys, max_gap, range_seconds)
    return (reports.join(numbered, [*keys, "time"]).groupBy(*keys, "event")
            .agg(F.min("time").alias("started"), F.max("time").alias("ended"),
                 F.countDistinct("id").alias("incidents"), F.min("id").alias("first_id"))
            .where("incidents >= 2").drop("event"))


def run_shared_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events reported under several ids among the current incidents."""
    return shared_events(latest_records(read_table(spark, tables_dir, "incident_versions")))


_FOLDED_SQL = "nullif(lower(trim(regexp_replace({}, '\\s+', ' ', 'g'))), '')".format

# Reference SQL (DuckDB): events by the gap to the report before.
SHARED_EVENTS_SQL = f"""
WITH r AS (SELECT {_FOLDED_SQL('type')} AS type, {_FOLDED_SQL('location_description')} AS place, occurred_at AS t, id
           FROM ({LATEST_RECORDS_SQL})),
s AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY type, place ORDER BY t) <= 86400 THEN 0 ELSE 1 END AS starts
      FROM r WHERE type IS NOT NULL AND place IS NOT NULL AND t IS NOT NULL AND id IS NOT NULL),
e AS (SELECT *, sum(starts) OVER (PARTITION BY type, place ORDER BY t ROWS UNBOUNDED PRECEDING) AS event FROM s)
SELECT type, place, min(t) AS started, max(t) AS ended, count(DISTINCT id) AS incidents, min(id) AS first_id
FROM e GROUP BY type, place, event HAVING count(DISTINCT id) >= 2
"""
