"""The progress ledger: one entry per batch day with its window and stage flags.

A batch day moves through three stages, fetch -> land -> load, and each
stage sets one flag (``fetched``, ``landed``, ``loaded``). Flags only go
from unset to set. The ledger has one row per calendar day, so it is small
by construction and is broadcast wherever it filters incident data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from spokeline.functions import jsonkinds as J
from spokeline.functions.timefmt import day_start
from spokeline.schema import LEDGER_COLUMNS, SECONDS_PER_DAY, STAGES
from spokeline.session import read_table

_FLAGS = [flag for _, flag in STAGES]


def stage_ready(stage: str) -> Column:
    """Ledger condition for days a stage may process: earlier stages done, this one not."""
    if stage == "fetch":
        return ~F.col("fetched")
    if stage == "land":
        return F.col("fetched") & ~F.col("landed")
    if stage == "load":
        return F.col("fetched") & F.col("landed") & ~F.col("loaded")
    raise ValueError(f"unknown stage {stage!r}")


def eligible_days(ledger: DataFrame, stage: str) -> DataFrame:
    """Batch days ready for ``stage``, one row each."""
    return ledger.where(stage_ready(stage)).select("batch_date")


def eligible_rows(data: DataFrame, ledger: DataFrame, stage: str = "load") -> DataFrame:
    """Rows of ``data`` whose batch day is ready for ``stage``; days absent from the ledger are not.

    The day list is broadcast: it has at most one row per calendar day.
    """
    return data.join(F.broadcast(eligible_days(ledger, stage)), "batch_date", "left_semi")


def pending_batches(ledger: DataFrame) -> DataFrame:
    """Per stage, the days whose own flag is unset, numbered from the newest day."""
    stage_rows = F.explode(F.array(*[
        F.struct(F.lit(stage).alias("stage"), F.col(flag).alias("done")) for stage, flag in STAGES
    ])).alias("s")
    pending = (ledger.select("batch_date", "window_start", "window_end", stage_rows)
               .where(~F.col("s.done"))
               .select(F.col("s.stage").alias("stage"), "batch_date", "window_start", "window_end"))
    newest_first = Window.partitionBy("stage").orderBy(F.col("batch_date").desc())
    return pending.withColumn("position", F.row_number().over(newest_first))


def new_entries(days: DataFrame) -> DataFrame:
    """Ledger rows for days with given windows (``batch_date, window_start, window_end``), flags unset."""
    return days.select("batch_date", F.col("window_start").cast("bigint"),
                       F.col("window_end").cast("bigint"),
                       *[F.lit(False).alias(f) for f in _FLAGS])


def utc_day_entries(days: DataFrame, offset_s: Column | int = 0) -> DataFrame:
    """Ledger rows for bare days: the UTC day window shifted by ``offset_s``, flags unset."""
    off = offset_s if isinstance(offset_s, Column) else F.lit(offset_s)
    start = day_start("batch_date") - off.cast("bigint")
    return new_entries(days.select("batch_date", start.alias("window_start"),
                                   (start + F.lit(SECONDS_PER_DAY)).alias("window_end")))


def register(ledger: DataFrame, entries: DataFrame) -> DataFrame:
    """Add entries for days absent from the ledger; existing entries stay exactly as they are."""
    fresh = entries.select(*LEDGER_COLUMNS).join(
        F.broadcast(ledger.select("batch_date")), "batch_date", "left_anti")
    return ledger.select(*LEDGER_COLUMNS).unionByName(fresh)


def register_batches(ledger: DataFrame, responses: DataFrame) -> DataFrame:
    """Register every day the feed was asked about, with the widest requested window."""
    asked = responses.groupBy("batch_date").agg(
        F.min("occurred_after").alias("window_start"), F.max("occurred_before").alias("window_end"))
    return register(ledger, new_entries(asked))


def mark_stages(ledger: DataFrame, marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fold stage marks (``batch_date, stage``) into the ledger.

    Returns ``(ledger, rejected)``: flags set by any mark (repeats count once,
    none reset) and the marks for days the ledger does not know.
    """
    days = F.broadcast(ledger.select("batch_date"))
    rejected = marks.join(days, "batch_date", "left_anti")
    done = (marks.join(days, "batch_date", "left_semi").groupBy("batch_date")
            .agg(*[F.bool_or(F.col("stage") == stage).alias(f"_{flag}") for stage, flag in STAGES]))
    folded = ledger.join(done, "batch_date", "left").select(
        "batch_date", "window_start", "window_end",
        *[(F.col(flag) | F.coalesce(F.col(f"_{flag}"), F.lit(False))).alias(flag) for flag in _FLAGS])
    return folded, rejected


def document_entries(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Entries of legacy ledger documents with their ``position`` in the document, and the rejected documents."""
    blank = F.col("content").isNull() | F.col("content").rlike(r"^\s*$")
    parsed = files.select("file_id", "file_name", blank.alias("blank"),
                          J.read_complete("content", "map<string,array<string>>").alias("doc"))
    rejected = parsed.where(~F.col("blank") & F.col("doc").isNull()).select("file_id", "file_name")
    entries = parsed.select("file_id", F.posexplode("doc").alias("position", "label", "e"))
    def flag(i: int) -> Column:
        return F.col("e")[i].try_cast("int") == 1

    # Malformed values give nulls instead of failing the whole import.
    rows = entries.select(
        "file_id", "position", F.col("label").try_cast("date").alias("batch_date"),
        F.col("e")[0].try_cast("bigint").alias("window_start"),
        F.col("e")[1].try_cast("bigint").alias("window_end"),
        flag(3).alias("fetched"), flag(4).alias("landed"), flag(5).alias("loaded"))
    return rows, rejected


def import_documents(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Legacy ledger documents (date -> [start, end, label, fetched, landed, loaded]) as rows.

    Returns ``(rows, rejected)``. An empty or white-space document, or ``{}``,
    gives no rows; a document that is not a JSON object is rejected.
    """
    rows, rejected = document_entries(files)
    return rows.drop("position"), rejected


def merge_documents(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per day that any legacy document names, and the rejected documents.

    Of a day's entries in one document the last counts. The window comes from
    the document with the highest id; ``fetched`` is true if any document says so.
    """
    rows, rejected = document_entries(files)
    last = (rows.where(F.col("batch_date").isNotNull()).groupBy("file_id", "batch_date")
            .agg(F.max_by(F.struct("window_start", "window_end", "fetched"), "position").alias("e")))
    merged = last.groupBy("batch_date").agg(F.max_by("e", "file_id").alias("w"),
                                            F.coalesce(F.bool_or("e.fetched"), F.lit(False)).alias("fetched"))
    return merged.select("batch_date", "w.window_start", "w.window_end", "fetched"), rejected


def export_entries(ledger: DataFrame) -> DataFrame:
    """The ledger in legacy form: ``label`` and the six-item JSON array ``entry``."""
    label = F.date_format("batch_date", "yyyy-MM-dd")
    flags = [F.col(f).cast("int") for f in _FLAGS]
    entry = F.format_string('[%d, %d, "%s", %d, %d, %d]', F.col("window_start"), F.col("window_end"),
                            label, *flags)
    return ledger.select(label.alias("label"), entry.alias("entry"))


def export_document(ledger: DataFrame) -> DataFrame:
    """The whole legacy document as one JSON object text (the ledger is one row per day)."""
    pairs = export_entries(ledger).select(
        F.struct("label", F.concat(F.lit('"'), "label", F.lit('": '), "entry").alias("kv")).alias("p"))
    return pairs.agg(F.concat(F.lit("{"), F.concat_ws(", ", F.transform(
        F.array_sort(F.collect_list("p")), lambda p: p["kv"])), F.lit("}")).alias("document"))


def validate(ledger: DataFrame) -> DataFrame:
    """Entries whose window is not one UTC day, or whose flags are out of stage order."""
    problems = F.array(
        F.when(F.col("window_end") - F.col("window_start") != SECONDS_PER_DAY, F.lit("bad_window")),
        F.when(F.col("window_start") != day_start("batch_date"), F.lit("not_day_bounds")),
        F.when((F.col("landed") & ~F.col("fetched")) | (F.col("loaded") & ~F.col("landed")),
               F.lit("flag_order")))
    return (ledger.select("batch_date", F.explode(problems).alias("problem"))
            .where(F.col("problem").isNotNull()))


def gaps(ledger: DataFrame) -> DataFrame:
    """Days strictly between the first and last ledger day that have no entry."""
    bounds = ledger.agg(F.min("batch_date").alias("lo"), F.max("batch_date").alias("hi"))
    inner = F.when(F.datediff("hi", "lo") > 1,
                   F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1), F.expr("INTERVAL 1 DAY")))
    days = bounds.select(F.explode(inner).alias("batch_date"))
    return days.join(F.broadcast(ledger.select("batch_date")), "batch_date", "left_anti")


def day_windows(requests: DataFrame) -> DataFrame:
    """Expand run requests into batch days with their windows, flags unset.

    A request names ``first_day..last_day``; both null means the day before
    ``run_date``, a null ``last_day`` alone means up to the day before
    ``run_date``; a reversed range names no day.
    """
    yesterday = F.date_sub("run_date", 1)
    first = F.coalesce(F.col("first_day"), yesterday)
    last = F.coalesce(F.col("last_day"), yesterday)
    named = (requests.select("request_id", "utc_offset_s", first.alias("f"), last.alias("l"))
             .where(F.col("f") <= F.col("l"))
             .select("request_id", "utc_offset_s",
                     F.explode(F.sequence("f", "l", F.expr("INTERVAL 1 DAY"))).alias("batch_date")))
    start = day_start("batch_date") - F.col("utc_offset_s").cast("bigint")
    return named.select("request_id", "batch_date", start.alias("window_start"),
                        (start + F.lit(SECONDS_PER_DAY)).alias("window_end"),
                        *[F.lit(False).alias(f) for f in _FLAGS])


def backfill(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Register every requested day; a new day takes the window of its lowest request id."""
    named = day_windows(requests)
    first = (named.groupBy("batch_date")
             .agg(F.min_by(F.struct("window_start", "window_end"), "request_id").alias("w"))
             .select("batch_date", "w.window_start", "w.window_end"))
    return register(ledger, new_entries(first))


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger_entries").select(*LEDGER_COLUMNS)


def run_pending_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending days of every stage, newest first."""
    return pending_batches(_ledger(spark, tables_dir))


def run_eligible_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident rows of days ready to load."""
    rows = read_table(spark, tables_dir, "incident_versions")
    return eligible_rows(rows, _ledger(spark, tables_dir)).select("id", "type", "updated_at", "batch_date")


def run_register_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after registering every day the feed was asked about."""
    return register_batches(_ledger(spark, tables_dir), read_table(spark, tables_dir, "feed_responses"))


def run_ledger_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the legacy ledger documents."""
    rows, _ = import_documents(read_table(spark, tables_dir, "ledger_files"))
    return rows


def run_ledger_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger in legacy form."""
    return export_entries(_ledger(spark, tables_dir))


def run_ledger_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems found in ledger entries."""
    return validate(_ledger(spark, tables_dir))


def run_ledger_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days never registered inside the ledger's range."""
    return gaps(_ledger(spark, tables_dir))


def run_day_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch days named by every run request."""
    return day_windows(read_table(spark, tables_dir, "run_requests"))


def run_backfill_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after registering every requested day."""
    return backfill(_ledger(spark, tables_dir), read_table(spark, tables_dir, "run_requests"))


# Reference SQL (DuckDB) for the ledger operators above.
PENDING_BATCHES_SQL = """
SELECT stage, batch_date, window_start, window_end,
       CAST(row_number() OVER (PARTITION BY stage ORDER BY batch_date DESC) AS INTEGER) AS position
FROM (SELECT 'fetch' AS stage, * FROM ledger_entries WHERE NOT fetched
      UNION ALL SELECT 'land', * FROM ledger_entries WHERE NOT landed
      UNION ALL SELECT 'load', * FROM ledger_entries WHERE NOT loaded)
"""

ELIGIBLE_ROWS_SQL = """
SELECT id, type, updated_at, batch_date FROM incident_versions
WHERE batch_date IN (SELECT batch_date FROM ledger_entries WHERE fetched AND landed AND NOT loaded)
"""

REGISTER_BATCHES_SQL = """
SELECT batch_date, window_start, window_end, fetched, landed, loaded FROM ledger_entries
UNION ALL
SELECT batch_date, min(occurred_after), max(occurred_before), false, false, false
FROM feed_responses WHERE batch_date NOT IN (SELECT batch_date FROM ledger_entries)
GROUP BY batch_date
"""

LEDGER_EXPORT_SQL = """
SELECT strftime(batch_date, '%Y-%m-%d') AS label,
       '[' || window_start || ', ' || window_end || ', "' || strftime(batch_date, '%Y-%m-%d') || '", '
       || CAST(fetched AS INTEGER) || ', ' || CAST(landed AS INTEGER) || ', ' || CAST(loaded AS INTEGER) || ']' AS entry
FROM ledger_entries
"""

LEDGER_VALIDATION_SQL = """
SELECT batch_date, 'bad_window' AS problem FROM ledger_entries WHERE window_end - window_start <> 86400
UNION ALL SELECT batch_date, 'not_day_bounds' FROM ledger_entries WHERE window_start <> epoch(batch_date)
UNION ALL SELECT batch_date, 'flag_order' FROM ledger_entries
  WHERE (landed AND NOT fetched) OR (loaded AND NOT landed)
"""

LEDGER_GAPS_SQL = """
SELECT CAST(d AS DATE) AS batch_date
FROM (SELECT min(batch_date) AS lo, max(batch_date) AS hi FROM ledger_entries),
     generate_series(lo + 1, hi - 1, INTERVAL 1 DAY) AS s(d)
WHERE CAST(d AS DATE) NOT IN (SELECT batch_date FROM ledger_entries)
"""

DAY_WINDOWS_SQL = """
SELECT request_id, CAST(d AS DATE) AS batch_date,
       CAST(epoch(CAST(d AS DATE)) AS BIGINT) - utc_offset_s AS window_start,
       CAST(epoch(CAST(d AS DATE)) AS BIGINT) - utc_offset_s + 86400 AS window_end,
       false AS fetched, false AS landed, false AS loaded
FROM (SELECT request_id, utc_offset_s,
             coalesce(first_day, CAST(run_date - 1 AS DATE)) AS f,
             coalesce(last_day, CAST(run_date - 1 AS DATE)) AS l FROM run_requests) r,
     generate_series(CAST(f AS TIMESTAMP), CAST(l AS TIMESTAMP), INTERVAL 1 DAY) AS s(d)
WHERE f <= l
"""

BACKFILL_RANGE_SQL = f"""
WITH w AS ({DAY_WINDOWS_SQL}),
first AS (SELECT batch_date, arg_min(window_start, request_id) AS window_start,
                 arg_min(window_end, request_id) AS window_end FROM w GROUP BY batch_date)
SELECT batch_date, window_start, window_end, fetched, landed, loaded FROM ledger_entries
UNION ALL
SELECT batch_date, window_start, window_end, false, false, false FROM first
WHERE batch_date NOT IN (SELECT batch_date FROM ledger_entries)
"""

LEDGER_IMPORT_SQL = """
SELECT file_id, CAST(k AS DATE) AS batch_date,
       CAST(json_extract(content, '$."' || k || '"[0]') AS BIGINT) AS window_start,
       CAST(json_extract(content, '$."' || k || '"[1]') AS BIGINT) AS window_end,
       CAST(json_extract(content, '$."' || k || '"[3]') AS INTEGER) = 1 AS fetched,
       CAST(json_extract(content, '$."' || k || '"[4]') AS INTEGER) = 1 AS landed,
       CAST(json_extract(content, '$."' || k || '"[5]') AS INTEGER) = 1 AS loaded
FROM (SELECT file_id, content, unnest(json_keys(content)) AS k FROM ledger_files
      WHERE json_valid(content) AND json_type(content) = 'OBJECT')
"""

MARK_STAGE_SQL = """
SELECT l.batch_date, l.window_start, l.window_end,
       l.fetched OR coalesce(bool_or(m.stage = 'fetch'), false) AS fetched,
       l.landed OR coalesce(bool_or(m.stage = 'land'), false) AS landed,
       l.loaded OR coalesce(bool_or(m.stage = 'load'), false) AS loaded
FROM ledger_entries l LEFT JOIN stage_marks m USING (batch_date)
GROUP BY l.batch_date, l.window_start, l.window_end, l.fetched, l.landed, l.loaded
"""
