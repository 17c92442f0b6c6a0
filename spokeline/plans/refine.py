"""Refine landed lines into the layer tables, the report and the latest table.

One plan handles any backlog: the batch day is a column, not a loop
variable. Lines are parsed once into the raw layer; the initial and final
layers are derived from the raw layer's Parquet, not from the JSON again.
Every write replaces whole day partitions and the ledger's ``loaded`` flag
is set last, after the report and the latest table exist, so a job stopped
after any write can simply be run again.

The latest table is maintained incrementally. When a run only adds days,
latest(history + new) == latest(latest(history) + new), so the run reads the
current latest table and the new days, not all history. When a refined day
already had a partition (a reload, or a rerun after a stop), the ids whose
newest rows came from it are looked up in history too.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from spokeline.functions.timefmt import date_from_parts, parse_epoch
from spokeline.operators.ledger import eligible_days
from spokeline.operators.lines import JSON_SCAN_SQL, read_records
from spokeline.operators.projections import final_projection, initial_projection, stamp_partitions
from spokeline.operators.reports import layer_report
from spokeline.operators.versions import latest_records, merge_latest, renew_latest
from spokeline.schema import FINAL_COLUMNS, INITIAL_COLUMNS, RAW_COLUMNS
from spokeline.session import use_utc
from spokeline.sources import layers as LY
from spokeline.sources.ledger_store import LedgerLog

# Called after each committed write with the write's name; used for tracing.
WriteHook = Callable[[str], None]


def collect_days(days: DataFrame) -> list[dt.date]:
    """The batch days of a ledger selection as a sorted list (one per calendar day at most)."""
    return sorted(r["batch_date"] for r in days.select("batch_date").distinct().collect())


def day_filter(days: Sequence[dt.date], col: str = "batch_date"):
    """A filter on the batch day that Spark pushes down to partitioned storage."""
    return F.col(col).isin([F.lit(d) for d in days]) if days else F.lit(False)


def part_filter(days: Sequence[dt.date]):
    """The same filter expressed on ``year, month, day`` partition text."""
    keys = [F.lit(d.strftime("%Y-%m-%d")) for d in days]
    return F.concat_ws("-", "year", "month", "day").isin(keys) if days else F.lit(False)


def gather_days(lines: DataFrame) -> DataFrame:
    """Bring lines of one day together, so that a task writes into few days; adaptive execution splits large days."""
    return lines.hint("rebalance", "batch_date")


def raw_layer(lines: DataFrame) -> DataFrame:
    """Raw-layer rows: the line kept as ``payload`` with declared-schema fields and partitions."""
    rows = read_records(lines.withColumnRenamed("line", "payload"), line_col="payload",
                        keep=["file_path", "line_no", "payload", "batch_date"])
    return stamp_partitions(rows).select(*RAW_COLUMNS)


def final_as_versions(final: DataFrame) -> DataFrame:
    """Final-layer rows in latest-table columns (text times parsed back to epoch seconds)."""
    return final.select(
        "id", "type", "title", "description", "location_description", "image_url",
        parse_epoch("occurred_at").alias("occurred_at"), parse_epoch("updated_at").alias("updated_at"),
        date_from_parts().alias("batch_date"))


def latest_from_final(final: DataFrame) -> DataFrame:
    """The latest table over final-layer history."""
    return latest_records(final_as_versions(final))


def write_latest(spark: SparkSession, lake: LY.Lake) -> None:
    """Build the latest table from the whole final layer."""
    LY.replace_table(spark, lake.latest_table, lake.latest_path, latest_from_final(spark.table(lake.table("final"))))


def update_latest(spark: SparkSession, lake: LY.Lake, days: Sequence[dt.date], added: bool = False) -> None:
    """Bring the latest table up to date after ``days`` of the final layer were replaced, or only ``added``."""
    if not spark.catalog.tableExists(lake.latest_table):
        write_latest(spark, lake)
        return
    latest = spark.table(lake.latest_table)
    if added:
        latest = merge_latest(latest, final_as_versions(read_final_days(spark, lake, days)))
    else:
        latest = renew_latest(latest, final_as_versions(spark.table(lake.table("final"))), day_filter(days))
    LY.replace_table(spark, lake.latest_table, lake.latest_path, latest)


def write_day_reports(spark: SparkSession, lake: LY.Lake, days: Sequence[dt.date]) -> None:
    """Report the given days from the final layer."""
    LY.write_report(spark, lake, layer_report(read_final_days(spark, lake, days)), days)


def read_final_days(spark: SparkSession, lake: LY.Lake, days: Sequence[dt.date]) -> DataFrame:
    """The final layer of the given days, read through its table."""
    return spark.table(lake.table("final")).where(part_filter(days)).select(*FINAL_COLUMNS)


def refine(spark: SparkSession, lake: LY.Lake, lines: DataFrame, days: Sequence[dt.date],
           on_write: WriteHook | None = None) -> None:
    """Build every layer, snapshot, report and the latest table for ``days`` of ``lines``.

    ``lines`` holds ``batch_date, file_path, line_no, line``; blank lines are
    dropped, every other line becomes one row in each layer. A named day
    without lines ends empty everywhere, whatever an earlier run wrote, so
    this also reloads days through the whole chain.
    """
    hook = on_write or (lambda name: None)
    use_utc(spark)
    LY.create_namespaces(spark, lake)
    added = not set(days) & LY.table_days(spark, lake.table("final"))
    todo = lines.where(day_filter(days))

    LY.write_layer(spark, lake, "raw", raw_layer(gather_days(todo)), days=days)
    hook("raw")
    raw = spark.table(lake.table("raw")).where(part_filter(days))

    initial = initial_projection(raw.select(
        *[c for c in RAW_COLUMNS if c not in ("file_path", "line_no", "payload", "corrupt")])
    ).select(*INITIAL_COLUMNS)
    LY.write_layer(spark, lake, "initial", initial, days=days)
    hook("initial")
    initial = spark.table(lake.table("initial")).where(part_filter(days))
    LY.write_snapshot(initial.select(*INITIAL_COLUMNS), lake.snapshot_path("initial"), days)
    hook("initial_snapshot")

    LY.write_layer(spark, lake, "final", final_projection(initial).select(*FINAL_COLUMNS), days=days)
    hook("final")
    LY.write_snapshot(read_final_days(spark, lake, days), lake.snapshot_path("final"), days)
    hook("final_snapshot")

    write_day_reports(spark, lake, days)
    hook("report")

    update_latest(spark, lake, days, added)
    hook("latest")


def refine_pending(spark: SparkSession, lake: LY.Lake, ledger: LedgerLog, lines: DataFrame,
                   on_write: WriteHook | None = None, available: Collection[dt.date] | None = None) -> list[dt.date]:
    """Refine every landed but unloaded day, then mark those days loaded.

    Returns the days refined. A day with no lines completes with zero rows.
    ``available`` lists the days whose landing is known to exist; others stay
    pending, so that a lost landing is not taken for an empty day.
    """
    days = collect_days(eligible_days(ledger.read(), "load"))
    days = [day for day in days if available is None or day in available]
    if not days:
        return days
    refine(spark, lake, lines, days, on_write)
    ledger.mark(spark.createDataFrame([(d,) for d in days], "batch_date date"), "load")
    if on_write:
        on_write("ledger")
    return days


# Reference SQL (DuckDB): the final layer of every landed but unloaded day's non-blank lines.
REFINE_PENDING_SQL = f"""
WITH scan AS ({JSON_SCAN_SQL})
SELECT id, type, title, description, location_description, image_url,
       strftime(make_timestamp(occurred_at * 1000000), '%Y-%m-%d %H:%M:%S') AS occurred_at,
       strftime(make_timestamp(updated_at * 1000000), '%Y-%m-%d %H:%M:%S') AS updated_at,
       strftime(batch_date, '%Y') AS year, strftime(batch_date, '%m') AS month,
       strftime(batch_date, '%d') AS day
FROM scan
WHERE batch_date IN (SELECT batch_date FROM ledger_entries WHERE fetched AND landed AND NOT loaded)
"""
