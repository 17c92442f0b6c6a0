"""Tell a lost landing from a quiet day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from spokeline.operators.feed import LANDED_DAYS_SQL, area_completeness, response_status
from spokeline.operators.lines import is_blank
from spokeline.session import read_table


def landing_audit(ledger: DataFrame, lines: DataFrame, responses: DataFrame) -> DataFrame:
    """Per ledger day its non-blank lines, the records its feed held, and the state of its landing.

    ``filled`` has lines; ``empty`` has only blank ones, or none while the
    complete feed held no records; anything else is ``missing``, and ``lost``
    if the ledger has the day as landed or loaded. ``feed_records`` is null
    unless the day's feed is complete.
    """
    landed = lines.groupBy("batch_date").agg(F.count(F.when(~is_blank("line"), 1)).alias("lines"))
    fed = (area_completeness(response_status(responses)).groupBy("batch_date")
           .agg(F.when(F.bool_and("complete"), F.sum("records")).alias("feed_records")))
    days = ledger.join(F.broadcast(landed), "batch_date", "left").join(F.broadcast(fed), "batch_date", "left")
    landing = (F.when(F.col("lines") > 0, "filled")
               .when(F.col("lines").isNotNull() | (F.col("feed_records") == 0), "empty").otherwise("missing"))
    return days.select("batch_date", F.coalesce("lines", F.lit(0)).alias("lines"), "feed_records", landing.alias("landing"),
                       ((landing == "missing") & (F.col("landed") | F.col("loaded"))).alias("lost"))


def run_landing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing of every ledger day."""
    return landing_audit(*(read_table(spark, tables_dir, name) for name in ("ledger_entries", "landed_lines", "feed_responses")))


# Reference SQL (DuckDB): landed lines and complete feeds per ledger day.
LANDING_AUDIT_SQL = f"""
WITH l AS (SELECT batch_date, count(*) FILTER (WHERE NOT regexp_matches(line, '^\\s*$')) AS lines FROM landed_lines GROUP BY 1),
f AS ({LANDED_DAYS_SQL}),
j AS (SELECT e.*, l.lines AS n, f.feed_records,
             CASE WHEN l.lines > 0 THEN 'filled' WHEN l.lines = 0 OR f.feed_records = 0 THEN 'empty' ELSE 'missing' END AS landing
      FROM ledger_entries e LEFT JOIN l USING (batch_date) LEFT JOIN f USING (batch_date))
SELECT batch_date, coalesce(n, 0) AS lines, feed_records, landing, landing = 'missing' AND (landed OR loaded) AS lost FROM j
"""
