"""The scheduled chain and backlog draining, all driven by the ledger.

``nightly_run`` is what a scheduler calls once a day: ingest pending days
from the feed, promote staged days into the raw zone, then refine and report
every landed day. ``drain_backlog`` repeats the same passes until one
changes nothing, so any backlog of days clears in one call.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spokeline.operators.ledger import eligible_days
from spokeline.plans.ingest import ingest_pending, land_complete_days
from spokeline.plans.promote import promote_batches, read_raw_zone
from spokeline.plans.refine import collect_days, refine_pending
from spokeline.schema import LEDGER_COLUMNS
from spokeline.sources.landing import read_landing_files, stored_days
from spokeline.sources.layers import Lake
from spokeline.sources.ledger_store import LedgerLog


def run_once(spark: SparkSession, lake: Lake, ledger: LedgerLog, responses: DataFrame,
             staged: DataFrame, run_date: dt.date | None = None,
             repeatable: bool = False) -> dict[str, list[dt.date]]:
    """One pass of fetch, promotion and refine; returns the days each stage processed.

    A day fetched earlier whose staged lines are missing is landed from its
    feed if that is complete. A day that has no landing at all is never
    loaded: it stays pending.
    """
    _, _, fetched = ingest_pending(spark, ledger, responses, lake.landing_path, run_date, repeatable)
    promoted = promote_batches(spark, ledger, staged, lake.raw_zone_path)
    missing = collect_days(eligible_days(ledger.read(), "land"))
    if missing:
        _, _, again = land_complete_days(spark, responses, lake.landing_path, missing, repeatable)
        ledger.mark(spark.createDataFrame([(day,) for day in again], "batch_date date"), "land")
        promoted = sorted(promoted + again)
    # Lines to refine: the raw zone plus days landed straight from the feed.
    zones = read_raw_zone(spark, lake.raw_zone_path), read_landing_files(spark, lake.landing_path)
    loaded = refine_pending(spark, lake, ledger, zones[0].unionByName(zones[1]), available=stored_days(*zones))
    return {"fetch": fetched, "land": promoted, "load": loaded}


def ledger_state(ledger: LedgerLog) -> list[tuple]:
    """The folded ledger as sorted tuples (one per calendar day, small)."""
    return sorted(tuple(r) for r in ledger.read().select(*LEDGER_COLUMNS).collect())


def nightly_run(spark: SparkSession, lake: Lake, ledger: LedgerLog, responses: DataFrame,
                staged: DataFrame, run_date: dt.date) -> DataFrame:
    """The daily chain for ``run_date``; returns the ledger after the run."""
    run_once(spark, lake, ledger, responses, staged, run_date)
    return ledger.read()


def drain_backlog(spark: SparkSession, lake: Lake, ledger: LedgerLog, responses: DataFrame,
                  staged: DataFrame) -> DataFrame:
    """Repeat passes until a pass changes nothing; returns the final ledger.

    Each pass can only set flags, and there are three per day, so the loop
    ends.
    ``responses`` is read on every pass, so it must be repeatable (recorded
    answers, e.g. the materialised output of a feed scan).
    """
    state = ledger_state(ledger)
    while True:
        run_once(spark, lake, ledger, responses, staged, repeatable=True)
        new_state = ledger_state(ledger)
        if new_state == state:
            return ledger.read()
        state = new_state


# Reference SQL (DuckDB): the ledger after draining, from feed completeness and landed lines per day.
DRAIN_BACKLOG_SQL = """
WITH g AS (SELECT *, json_array_length(body, '$.incidents') AS n FROM feed_responses
           WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                                       AND json_type(body, '$.incidents') = 'ARRAY' ELSE false END),
p AS (SELECT area, batch_date, page, arg_min(n, (received_at, response_id)) AS n FROM g GROUP BY ALL),
k AS (SELECT area, batch_date, min(page) FILTER (WHERE n = 0) AS k FROM p GROUP BY ALL),
u AS (SELECT p.area, p.batch_date, count(*) AS pages FROM p JOIN k USING (area, batch_date)
      WHERE p.page BETWEEN 1 AND k.k GROUP BY ALL),
a AS (SELECT DISTINCT area, batch_date FROM feed_responses),
ac AS (SELECT a.batch_date, coalesce(k.k IS NOT NULL AND u.pages = k.k, false) AS complete
       FROM a LEFT JOIN k USING (area, batch_date) LEFT JOIN u USING (area, batch_date)),
days AS (SELECT batch_date FROM ac GROUP BY batch_date HAVING bool_and(complete)),
f AS (SELECT l.*, l.fetched OR l.batch_date IN (SELECT batch_date FROM days) AS f2,
             l.batch_date IN (SELECT batch_date FROM days UNION ALL SELECT batch_date FROM landed_lines) AS available
      FROM ledger_entries l)
SELECT batch_date, window_start, window_end, f2 AS fetched, landed OR (f2 AND available) AS landed,
       loaded OR (f2 AND available) AS loaded
FROM f
"""
