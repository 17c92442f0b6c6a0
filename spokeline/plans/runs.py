"""Jobs over a folder of input tables, each writing to a fresh lake on shared storage.

Each function takes ``(spark, tables_dir)``: it reads the named Parquet
tables from ``tables_dir``, runs one job end to end in a new lake under the
session's shared folder, and returns what the job wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from spokeline.operators.feed import feed_windows
from spokeline.operators.ledger import import_documents, mark_stages
from spokeline.operators.lines import bad_lines, quarantine_counts
from spokeline.operators.reports import daily_report
from spokeline.operators.versions import latest_records
from spokeline.plans.ingest import ingest_pending, register_run_day
from spokeline.plans.migrate import loaded_rows, migrate_history
from spokeline.plans.nightly import drain_backlog, nightly_run
from spokeline.plans.promote import promote_batches, read_raw_zone
from spokeline.plans.refine import raw_layer, read_final_days, refine_pending
from spokeline.schema import LATEST_COLUMNS, LEDGER_COLUMNS, RECORD_FIELDS, REPORT_COLUMNS
from spokeline.session import read_table
from spokeline.sources import layers as LY
from spokeline.sources.feed_source import scan_feed
from spokeline.sources.landing import encode_record, land_lines, read_landed, stage_lines
from spokeline.sources.ledger_store import LedgerLog


def open_ledger(spark: SparkSession, lake: LY.Lake, tables_dir: str) -> LedgerLog:
    """A ledger log in ``lake`` started from the ``ledger_entries`` table."""
    log = LedgerLog(spark, lake.ledger_path)
    log.initialise(read_table(spark, tables_dir, "ledger_entries").select(*LEDGER_COLUMNS))
    return log


def run_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the daily report of every delivered row, partitioned by day; read it back."""
    lake = LY.fresh_lake(spark, "daily_report")
    LY.write_report(spark, lake, daily_report(read_table(spark, tables_dir, "incident_versions")))
    return spark.table(lake.report_table).select(*REPORT_COLUMNS)


def run_latest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the latest table with the newest rows of all history; read it back."""
    lake = LY.fresh_lake(spark, "latest_records")
    LY.replace_table(spark, lake.latest_table, lake.latest_path,
                     latest_records(read_table(spark, tables_dir, "incident_versions")))
    return spark.table(lake.latest_table).select(*LATEST_COLUMNS)


def run_encode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every incident row as one JSON line that keeps null fields."""
    rows = read_table(spark, tables_dir, "incident_versions")
    return encode_record(rows, RECORD_FIELDS).select("batch_date", "json")


def run_land_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every incident row as a JSON line in its day's folder; read the landing back."""
    lake = LY.fresh_lake(spark, "land_json_lines")
    rows = read_table(spark, tables_dir, "incident_versions")
    land_lines(encode_record(rows, RECORD_FIELDS).select("batch_date", F.col("json").alias("line")),
               lake.landing_path)
    return read_landed(spark, lake.landing_path)


def run_quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write bad landed lines to the quarantine table, good lines to the raw layer; return the bad ones."""
    lake = LY.fresh_lake(spark, "quarantine")
    lines = read_table(spark, tables_dir, "landed_lines")
    bad = bad_lines(lines)
    bad.write.mode("overwrite").partitionBy("batch_date").parquet(lake.quarantine_path)
    quarantined = spark.read.parquet(lake.quarantine_path)
    good = lines.join(quarantined.select("file_path", "line_no"), ["file_path", "line_no"], "left_anti")
    LY.write_layer(spark, lake, "raw", raw_layer(good))
    quarantine_counts(quarantined).write.mode("overwrite").parquet(f"{lake.quarantine_path}_counts")
    return quarantined.select("file_path", "line_no", "batch_date", "reason", "line")


def run_ledger_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import legacy ledger documents; rejected documents are listed beside the rows."""
    lake = LY.fresh_lake(spark, "ledger_import")
    rows, rejected = import_documents(read_table(spark, tables_dir, "ledger_files"))
    rejected.write.parquet(f"{lake.root}/rejected_documents")
    return rows


def run_mark_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold logged stage marks into the ledger log; unknown days are listed as rejected."""
    lake = LY.fresh_lake(spark, "mark_stage")
    log = open_ledger(spark, lake, tables_dir)
    marks = read_table(spark, tables_dir, "stage_marks")
    _, rejected = mark_stages(log.read(), marks)
    rejected.select("mark_id", "batch_date", "stage").write.parquet(f"{lake.root}/rejected_marks")
    log.append_marks(marks)
    return log.read().select(*LEDGER_COLUMNS)


def run_refine_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refine every landed but unloaded day of the landed lines; return their final layer."""
    lake = LY.fresh_lake(spark, "refine")
    log = open_ledger(spark, lake, tables_dir)
    days = refine_pending(spark, lake, log, read_table(spark, tables_dir, "landed_lines"))
    return read_final_days(spark, lake, days)


def run_promote_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promote fetched but unlanded days of the staged lines into the raw zone; read them back."""
    lake = LY.fresh_lake(spark, "promote")
    log = open_ledger(spark, lake, tables_dir)
    days = promote_batches(spark, log, read_table(spark, tables_dir, "landed_lines"), lake.raw_zone_path)
    return read_raw_zone(spark, lake.raw_zone_path, days)


RUN_DATE = dt.date(2025, 3, 31)


def run_ingest_pending(spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Ingest every unfetched day from the replayed feed; return the landed records."""
    lake = LY.fresh_lake(spark, "ingest")
    log = open_ledger(spark, lake, tables_dir)
    records, failed, _ = ingest_pending(spark, log, read_table(spark, tables_dir, "feed_responses"),
                                        lake.landing_path, run_date, repeatable=True)
    failed.write.parquet(f"{lake.root}/failed_days")
    return records


def restore_raw_zone(lake: LY.Lake, log: LedgerLog, lines: DataFrame) -> None:
    """Put the lines of days that the ledger knows as landed into the raw zone, where earlier runs would have left them."""
    landed = F.broadcast(log.read().where("landed").select("batch_date"))
    stage_lines(lines.join(landed, "batch_date", "left_semi"), lake.raw_zone_path)


def run_nightly_run(spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """The daily chain: page the feed (answered from the recorded responses), promote staged lines,
    refine and report; returns the ledger after it."""
    lake = LY.fresh_lake(spark, "nightly", zones=True)
    log = open_ledger(spark, lake, tables_dir)
    register_run_day(spark, log, run_date)
    lines = read_table(spark, tables_dir, "landed_lines")
    restore_raw_zone(lake, log, lines)
    recorded = f"{tables_dir.rstrip('/')}/feed_responses.parquet"
    areas = sorted(r["area"] for r in spark.read.parquet(recorded).select("area").distinct().collect())
    answers = scan_feed(spark, feed_windows(log.read(), areas), replay=recorded)
    return nightly_run(spark, lake, log, answers, lines, run_date).select(*LEDGER_COLUMNS)


def run_drain_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain every pending day from the replayed feed and the staged lines; returns the final ledger."""
    lake = LY.fresh_lake(spark, "drain", zones=True)
    log = open_ledger(spark, lake, tables_dir)
    lines = read_table(spark, tables_dir, "landed_lines")
    restore_raw_zone(lake, log, lines)
    return drain_backlog(spark, lake, log, read_table(spark, tables_dir, "feed_responses"), lines).select(*LEDGER_COLUMNS)


def run_migrate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move the legacy ledger documents and the landed lines into a new lake; its ledger with the rows loaded per day."""
    lake = LY.fresh_lake(spark, "migrate_history")
    log = LedgerLog(spark, lake.ledger_path)
    rejected, unnamed = migrate_history(spark, lake, log, *(read_table(spark, tables_dir, name) for name in ("ledger_files", "landed_lines")))
    rejected.write.parquet(f"{lake.root}/rejected_documents")
    unnamed.write.parquet(f"{lake.root}/unnamed_days")
    return loaded_rows(spark, lake, log)


def run_feed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page through the feed for every pending day and area, answered from the recorded responses."""
    ledger = read_table(spark, tables_dir, "ledger_entries")
    recorded = f"{tables_dir.rstrip('/')}/feed_responses.parquet"
    areas = sorted(r["area"] for r in spark.read.parquet(recorded).select("area").distinct().collect())
    return scan_feed(spark, feed_windows(ledger, areas), replay=recorded)


# Reference SQL (DuckDB): each incident row as a JSON object keeping null fields.
ENCODE_JSON_SQL = """
SELECT batch_date,
       CAST(to_json({'id': id, 'type': type, 'title': title, 'description': description,
                     'location_type': location_type, 'location_description': location_description,
                     'media': media, 'occurred_at': occurred_at, 'updated_at': updated_at,
                     'type_properties': type_properties}) AS VARCHAR) AS json
FROM incident_versions
"""

LAND_JSON_LINES_SQL = ENCODE_JSON_SQL.replace("AS json", "AS line")
