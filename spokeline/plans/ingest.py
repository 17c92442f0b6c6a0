"""Fetch pending days from the paged feed and land their records.

A day lands only when it has responses and every area's pages are complete;
otherwise it lands nothing, stays pending and is listed as failed with a
reason. Records outside the requested window are kept: the window was the
feed's filter, not ours.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from spokeline.operators.feed import complete_day_records, day_completeness, response_status
from spokeline.operators.ledger import eligible_days, utc_day_entries
from spokeline.plans.refine import collect_days, day_filter
from spokeline.sources.landing import land_lines
from spokeline.sources.ledger_store import LedgerLog
from spokeline.session import cut_lineage


def register_run_day(spark: SparkSession, ledger: LedgerLog, run_date: dt.date) -> None:
    """Register the day before ``run_date`` with UTC bounds if it is absent."""
    day = spark.createDataFrame([(run_date - dt.timedelta(days=1),)], "batch_date date")
    ledger.register(utc_day_entries(day))


def land_complete_days(spark: SparkSession, responses: DataFrame, landing: str, days: Sequence[dt.date],
                       repeatable: bool = False) -> tuple[DataFrame, DataFrame, list[dt.date]]:
    """Land those of ``days`` whose feed is complete, each replacing its earlier landing.

    Returns ``(records, failed, landed_days)``: the landed records
    (``batch_date, area, page, position, line``), the other days with a
    reason, and the list of days landed, days without records included.

    ``repeatable`` says that reading ``responses`` again gives the same rows
    (a stored table); otherwise (a live feed) the answers are materialised
    once in the shared checkpoint folder, so a live feed is never asked twice
    and a lost executor never re-asks it.
    """
    asked = responses.where(day_filter(days))
    if not repeatable:
        asked = cut_lineage(asked)
    status_rows = response_status(asked)
    status = day_completeness(status_rows)
    named = spark.createDataFrame([(d,) for d in days], "batch_date date")
    judged = named.join(F.broadcast(status), "batch_date", "left")
    failed = judged.where(~F.coalesce(F.col("complete"), F.lit(False))).select(
        "batch_date",
        F.when(F.col("complete").isNull(), F.lit("no_responses"))
         .otherwise(F.format_string("incomplete_feed: %d area(s)", F.col("incomplete_areas")))
         .alias("reason"))
    landed_days = collect_days(judged.where(F.col("complete")))
    days_df = spark.createDataFrame([(d,) for d in landed_days], "batch_date date")
    records = complete_day_records(asked, status_rows, days_df)
    if landed_days:
        land_lines(records, landing, days=landed_days)
    return records, failed, landed_days


def ingest_pending(spark: SparkSession, ledger: LedgerLog, responses: DataFrame, landing: str,
                   run_date: dt.date | None = None,
                   repeatable: bool = False) -> tuple[DataFrame, DataFrame, list[dt.date]]:
    """Register the run day, then land every unfetched day whose feed is complete.

    ``responses`` are the feed's answers (live or replayed). Returns what
    :func:`land_complete_days` does; the landed days are marked fetched and landed.
    """
    if run_date is not None:
        register_run_day(spark, ledger, run_date)
    todo = collect_days(eligible_days(ledger.read(), "fetch"))
    records, failed, landed_days = land_complete_days(spark, responses, landing, todo, repeatable)
    if landed_days:
        ledger.mark(spark.createDataFrame([(d,) for d in landed_days], "batch_date date"), "fetch", "land")
    return records, failed, landed_days


# Reference SQL (DuckDB): common tables from the days in ``todo`` to the responses ``keep`` whose records land,
# and those records. A day lands when all its areas completed, each page through its earliest good response.
LANDING_CTES_SQL = """
r AS (SELECT * FROM feed_responses WHERE batch_date IN (SELECT batch_date FROM todo)),
g AS (SELECT *, json_array_length(body, '$.incidents') AS n FROM r
      WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                                  AND json_type(body, '$.incidents') = 'ARRAY' ELSE false END),
p AS (SELECT area, batch_date, page, arg_min(response_id, (received_at, response_id)) AS rid,
             arg_min(n, (received_at, response_id)) AS n FROM g GROUP BY ALL),
k AS (SELECT area, batch_date, min(page) FILTER (WHERE n = 0) AS k FROM p GROUP BY ALL),
u AS (SELECT p.area, p.batch_date, count(*) AS pages FROM p JOIN k USING (area, batch_date)
      WHERE p.page BETWEEN 1 AND k.k GROUP BY ALL),
areas AS (SELECT DISTINCT area, batch_date FROM r),
ac AS (SELECT a.area, a.batch_date, coalesce(k.k IS NOT NULL AND u.pages = k.k, false) AS complete, k.k
       FROM areas a LEFT JOIN k USING (area, batch_date) LEFT JOIN u USING (area, batch_date)),
days AS (SELECT batch_date FROM ac GROUP BY batch_date HAVING bool_and(complete)),
keep AS (SELECT p.rid FROM p JOIN ac USING (area, batch_date)
         WHERE p.batch_date IN (SELECT batch_date FROM days) AND p.page <= ac.k)
"""
LANDED_RECORDS_SQL = """
SELECT r.batch_date, r.area, r.page, CAST(i AS INTEGER) AS position,
       CAST(json_extract(r.body, '$.incidents[' || i || ']') AS VARCHAR) AS line
FROM r JOIN keep ON r.response_id = keep.rid,
     range(CAST(json_array_length(r.body, '$.incidents') AS BIGINT)) AS t(i)
"""

# Records of every unfetched day, the run day 2025-03-30 included when absent.
INGEST_PENDING_SQL = f"""
WITH todo AS (SELECT batch_date FROM ledger_entries WHERE NOT fetched
              UNION SELECT DATE '2025-03-30' WHERE DATE '2025-03-30' NOT IN (SELECT batch_date FROM ledger_entries)),
{LANDING_CTES_SQL} {LANDED_RECORDS_SQL}
"""
