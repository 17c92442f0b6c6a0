"""Move an existing installation over: its ledger documents and landed lines into new layers and a new ledger.

A day is carried over when a document has it as fetched and its lines are
there. All other days that the documents name enter the ledger with no stage
done, so that later runs fetch them. The ledger is written last: a stopped
move leaves an empty one and is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from spokeline.functions.timefmt import date_from_parts
from spokeline.operators.ledger import LEDGER_IMPORT_SQL, merge_documents
from spokeline.plans.refine import WriteHook, collect_days, refine
from spokeline.schema import LEDGER_COLUMNS, STAGES
from spokeline.sources.layers import Lake
from spokeline.sources.ledger_store import LedgerLog


def migrate_history(spark: SparkSession, lake: Lake, ledger: LedgerLog, files: DataFrame, lines: DataFrame,
                    on_write: WriteHook | None = None) -> tuple[DataFrame, DataFrame]:
    """Load the days that ``files`` and ``lines`` agree on, then start ``ledger`` with every named day.

    Returns ``(rejected, unnamed)``: documents that are not JSON, and landed
    days that no document names; those are not loaded.
    """
    named, rejected = merge_documents(files)
    landed = lines.select("batch_date").distinct()
    carried = collect_days(named.where("fetched").join(landed, "batch_date", "left_semi"))
    refine(spark, lake, lines, carried, on_write)
    done = F.col("batch_date").isin(carried)
    ledger.initialise(named.select("batch_date", "window_start", "window_end", *[done.alias(flag) for _, flag in STAGES]))
    if on_write:
        on_write("ledger")
    return rejected, landed.join(named, "batch_date", "left_anti")


def loaded_rows(spark: SparkSession, lake: Lake, ledger: LedgerLog) -> DataFrame:
    """The ledger with the number of ``rows`` that each day has in the final layer."""
    rows = spark.table(lake.table("final")).groupBy(date_from_parts().alias("batch_date")).agg(F.count(F.lit(1)).alias("rows"))
    return (ledger.read().join(F.broadcast(rows), "batch_date", "left")
            .select(*LEDGER_COLUMNS, F.coalesce("rows", F.lit(0)).alias("rows")))


# Reference SQL (DuckDB): days of all documents, carried over where some document has them fetched and lines exist.
MIGRATE_HISTORY_SQL = f"""
WITH d AS (SELECT batch_date, arg_max(window_start, file_id) AS window_start, arg_max(window_end, file_id) AS window_end,
                  bool_or(fetched) AS fetched FROM ({LEDGER_IMPORT_SQL}) GROUP BY batch_date),
l AS (SELECT batch_date, count(*) FILTER (WHERE NOT regexp_matches(line, '^\\s*$')) AS rows FROM landed_lines GROUP BY batch_date),
c AS (SELECT d.*, d.fetched AND l.batch_date IS NOT NULL AS carried, l.rows FROM d LEFT JOIN l USING (batch_date))
SELECT batch_date, window_start, window_end, carried AS fetched, carried AS landed, carried AS loaded,
       CASE WHEN carried THEN rows ELSE 0 END AS rows
FROM c
"""
