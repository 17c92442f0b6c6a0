"""Streaming jobs over landed lines, incident rows and feed responses.

Sources are file streams (Parquet or JSON-lines text) read with a declared
schema; ``max_files`` bounds each micro-batch. Calling a job with
``available_now=True`` processes everything present and stops, which is
how a scheduler runs a stream as a resumable batch job.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from spokeline.functions import jsonkinds as J
from spokeline.operators.feed import area_completeness, classify_responses, counted_pages, envelope_records
from spokeline.operators.lines import is_blank, judge_lines, read_records
from spokeline.operators.projections import final_projection, initial_projection, stamp_partitions
from spokeline.operators.versions import latest_rows, with_image_url
from spokeline.plans.refine import collect_days, day_filter
from spokeline.schema import (FEED_RESPONSE_SCHEMA, FINAL_COLUMNS, LANDED_LINE_SCHEMA, LATEST_COLUMNS,
                              RECORD_SCHEMA)
from spokeline.session import use_utc
from spokeline.sources.layers import read_partitioned
from spokeline.streaming import changelog as CL

VERSION_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField("batch_date", T.DateType())])


def _read(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _start(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def final_layer_of_lines(lines: DataFrame) -> DataFrame:
    """The final layer of landed lines (blank lines dropped), as in the batch refine."""
    rows = read_records(lines, keep=["batch_date"])
    return final_projection(initial_projection(stamp_partitions(rows))).select(*FINAL_COLUMNS)


def refine_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                  max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Refine landed-line files into the final layer, partitioned by day, exactly once.

    The file sink's commit log and the checkpoint make every line enter the
    output once, also across restarts.
    """
    final = final_layer_of_lines(_read(spark, source, LANDED_LINE_SCHEMA, max_files))
    writer = final.writeStream.format("parquet").partitionBy("year", "month", "day").outputMode("append")
    return _start(writer, checkpoint, available_now).start(out)


def read_refined(spark: SparkSession, out: str) -> DataFrame:
    """The streamed final layer read back (committed files only), partition values as text."""
    schema = T.StructType([T.StructField(c, T.LongType() if c == "id" else T.StringType())
                           for c in FINAL_COLUMNS])
    return read_partitioned(spark, out, schema).select(*FINAL_COLUMNS)


REPORT_LOG_SCHEMA = "batch_date date, type string, count bigint"


def stream_report(spark: SparkSession, source: str, log: str, checkpoint: str,
                  max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep daily counts by type of landed lines; type is the line's ``type`` when it is a JSON string."""
    lines = _read(spark, source, LANDED_LINE_SCHEMA, max_files).where(~is_blank("line"))
    typed = lines.select("batch_date", J.string_field(J.parse("line"), "type").alias("type"))
    counts = typed.groupBy("batch_date", "type").agg(F.count(F.lit(1)).alias("count"))
    CL.start_empty(spark, log, REPORT_LOG_SCHEMA)
    writer = counts.writeStream.outputMode("update").foreachBatch(CL.batch_writer(log))
    return _start(writer, checkpoint, available_now).start()


def read_report(spark: SparkSession, log: str) -> DataFrame:
    """The current daily counts folded from the report changelog."""
    return CL.latest_per_key(CL.read_log(spark, log, REPORT_LOG_SCHEMA), ["batch_date", "type"])


QUARANTINE_LOG_SCHEMA = "file_path string, line_no bigint, batch_date date, reason string, line string, good boolean"


def stream_quarantine(spark: SparkSession, source: str, log: str, checkpoint: str,
                      max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Set lines aside that cannot be read as incident records, and pass the good ones on.

    Each micro-batch parses its lines once and writes them to its own folder
    of the log, good and bad ones apart; a replay after a restart replaces
    that folder.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (judge_lines(batch).withColumn("good", F.col("reason").isNull())
         .write.mode("overwrite").partitionBy("good").parquet(f"{log}/batch_id={batch_id}"))

    CL.start_empty(spark, log, QUARANTINE_LOG_SCHEMA)
    writer = _read(spark, source, LANDED_LINE_SCHEMA, max_files).writeStream.foreachBatch(write)
    return _start(writer, checkpoint, available_now).start()


def read_quarantine(spark: SparkSession, log: str, good: bool = False) -> DataFrame:
    """Lines set aside by :func:`stream_quarantine`, or the ``good`` ones; ``quarantine_counts`` counts them per day."""
    rows = CL.read_log(spark, log, QUARANTINE_LOG_SCHEMA).where(F.col("good") == good)
    return rows.select("file_path", "line_no", "batch_date", *([] if good else ["reason"]), "line")


DEDUPE_LOG_SCHEMA = "batch_date date, line string, first_line_no bigint, copies bigint"


def stream_dedupe(spark: SparkSession, source: str, log: str, checkpoint: str,
                  max_files: int | None = None, available_now: bool = True,
                  day_lateness: str | None = None) -> StreamingQuery:
    """Collapse repeated lines within a batch day: first line number and copy count per text.

    The streaming aggregate keeps one state entry per distinct day and line.
    With ``day_lateness`` (e.g. ``"7 days"``) a watermark on the batch day lets
    Spark drop the state of days older than the allowance, which bounds state
    when landed days are immutable; lines of such days arriving later are
    then ignored. Without it the result covers the whole stream.
    """
    lines = _read(spark, source, LANDED_LINE_SCHEMA, max_files).where(~is_blank("line"))
    keys = ["batch_date", "line"]
    if day_lateness:
        lines = lines.withColumn("_day", F.to_timestamp("batch_date")).withWatermark("_day", day_lateness)
        keys = ["_day", *keys]
    agg = lines.groupBy(*keys).agg(F.min("line_no").alias("first_line_no"),
                                   F.count(F.lit(1)).alias("copies"))
    CL.start_empty(spark, log, DEDUPE_LOG_SCHEMA)
    writer = agg.writeStream.outputMode("update").foreachBatch(
        CL.batch_writer(log, lambda batch: batch.drop("_day")))
    return _start(writer, checkpoint, available_now).start()


def read_dedupe(spark: SparkSession, log: str) -> DataFrame:
    """One row per distinct day and line, folded from the dedupe changelog."""
    return CL.latest_per_key(CL.read_log(spark, log, DEDUPE_LOG_SCHEMA), ["batch_date", "line"])


LATEST_LOG_SCHEMA = ("id bigint, type string, title string, description string, "
                     "location_description string, image_url string, occurred_at bigint, "
                     "updated_at bigint, batch_date date")


def _batch_latest(batch: DataFrame) -> DataFrame:
    return latest_rows(with_image_url(batch).select(*LATEST_COLUMNS))


def stream_latest(spark: SparkSession, source: str, log: str, checkpoint: str,
                  max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the latest-version table current as incident rows stream in.

    Each micro-batch contributes its own latest rows; since
    latest(A + B) == latest(latest(A) + B), folding the log gives the latest
    rows of the whole stream, and a row older than a version seen earlier
    never survives.
    """
    rows = _read(spark, source, VERSION_SCHEMA, max_files)
    CL.start_empty(spark, log, LATEST_LOG_SCHEMA)
    writer = rows.writeStream.foreachBatch(CL.batch_writer(log, _batch_latest))
    return _start(writer, checkpoint, available_now).start()


def _latest_snapshot(spark: SparkSession, log: str, upto: int | None) -> tuple[int, str | None]:
    """The newest committed compaction of a latest changelog (at most ``upto``): (batch id, folder)."""
    try:
        commits = spark.read.schema("upto bigint, folder string").parquet(f"{log}{COMPACTED}/_committed")
    except AnalysisException:
        return -1, None
    if upto is not None:
        commits = commits.where(F.col("upto") <= upto)
    row = commits.agg(F.max_by(F.struct("upto", "folder"), "upto").alias("c")).collect()[0]["c"]
    return (row["upto"], row["folder"]) if row else (-1, None)


def read_latest(spark: SparkSession, log: str, upto: int | None = None) -> DataFrame:
    """The latest table folded from the latest changelog (micro-batches up to ``upto``).

    Starts from the newest compaction, if any, and folds only later micro-batches.
    """
    done, folder = _latest_snapshot(spark, log, upto)
    rows = CL.read_log(spark, log, LATEST_LOG_SCHEMA).where(F.col("batch_id") > done)
    if upto is not None:
        rows = rows.where(F.col("batch_id") <= upto)
    rows = rows.drop("batch_id")
    if folder is not None:
        rows = rows.unionByName(spark.read.schema(LATEST_LOG_SCHEMA).parquet(folder))
    return latest_rows(rows).select(*LATEST_COLUMNS)


# Suffix of the folder holding compacted snapshots of a latest changelog.
COMPACTED = "_compacted"


def compact_latest(spark: SparkSession, log: str) -> int | None:
    """Fold a latest changelog into a snapshot so later reads skip the folded micro-batches.

    The snapshot is written to a fresh folder and committed by appending one
    row to a commit log only after the write succeeds; readers use the newest
    committed snapshot, so a failed compaction changes nothing. Nothing is
    deleted. Returns the last micro-batch folded, or None for an empty log.
    """
    top = CL.read_log(spark, log, LATEST_LOG_SCHEMA).agg(F.max("batch_id")).collect()[0][0]
    if top is None:
        return None
    folder = f"{log}{COMPACTED}/upto={top}-{uuid.uuid4().hex[:8]}"
    read_latest(spark, log, upto=top).write.parquet(folder)
    (spark.createDataFrame([(top, folder)], "upto bigint, folder string")
     .write.mode("append").parquet(f"{log}{COMPACTED}/_committed"))
    return top


# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC.
FIRST_INSTANT, LAST_INSTANT = -62135596800, 253402300799


def stream_event_time_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                             lateness: str = "6 hours", max_files: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Hourly counts by occurrence time; a window closes once the watermark passes it.

    Rows later than ``lateness`` behind the newest occurrence time seen are
    dropped, as are rows whose time is null or not an instant of years 1 to 9999.
    So are rows dated after the end of the batch day (UTC) that delivered
    them: one such date would close the windows of all days up to it.
    """
    occ = F.col("occurred_at")
    delivered_by = F.unix_timestamp(F.date_add("batch_date", 1).cast("timestamp"))
    rows = _read(spark, source, VERSION_SCHEMA, max_files).where(
        occ.between(F.lit(FIRST_INSTANT), F.lit(LAST_INSTANT)) & (occ < delivered_by))
    timed = rows.select(F.timestamp_seconds("occurred_at").alias("occurred"))
    counts = (timed.withWatermark("occurred", lateness)
              .groupBy(F.window("occurred", "1 hour")).agg(F.count(F.lit(1)).alias("count"))
              .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "count"))
    writer = counts.writeStream.format("parquet").outputMode("append")
    return _start(writer, checkpoint, available_now).start(out)


FEED_STAGING_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FEED_RESPONSE_SCHEMA.fields)
FEED_PAGE_SCHEMA = ("response_id bigint, area string, batch_date date, page int, "
                    "received_at timestamp, status int, outcome string, n_records int")
FEED_LANDED_SCHEMA = "area string, batch_date date, k int"
FEED_RECORD_SCHEMA = "area string, batch_date date, page int, position int, record string"


def _earlier(spark: SparkSession, path: str, schema: str, batch_id: int, days: list) -> DataFrame:
    # Rows of earlier micro-batches for the given days only: a replayed batch never
    # sees its own first attempt, and day partitions prune the scan.
    log = CL.read_log(spark, path, schema)
    return log.where((F.col("batch_id") < batch_id) & day_filter(days)).drop("batch_id")


def _land_complete_area_days(root: str):
    """``foreachBatch`` body of the feed landing: stage, judge touched area-days, land the complete ones."""
    staging, pages_log, landed_log, out = (f"{root}/{n}" for n in ("staging", "pages", "landed", "records"))

    def write(df: DataFrame, path: str, batch_id: int) -> None:
        df.write.mode("overwrite").partitionBy("batch_date").parquet(f"{path}/batch_id={batch_id}")

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        classified = classify_responses(batch).persist()
        try:
            _land_batch(spark, classified, batch_id)
        finally:
            classified.unpersist()

    def _land_batch(spark: SparkSession, classified: DataFrame, batch_id: int) -> None:
        write(classified.where(F.col("outcome") == "ok")
              .select(*[f.name for f in FEED_RESPONSE_SCHEMA.fields]), staging, batch_id)
        write(classified.select(*[c.split()[0] for c in FEED_PAGE_SCHEMA.split(", ")]), pages_log, batch_id)
        current = CL.read_log(spark, pages_log, FEED_PAGE_SCHEMA).where(F.col("batch_id") == batch_id).drop("batch_id")
        days = collect_days(current)
        touched = current.select("area", "batch_date").distinct()
        todo = touched.join(_earlier(spark, landed_log, FEED_LANDED_SCHEMA, batch_id, days).drop("k"),
                            ["area", "batch_date"], "left_anti")
        status = (_earlier(spark, pages_log, FEED_PAGE_SCHEMA, batch_id, days).unionByName(current)
                  .join(todo, ["area", "batch_date"], "left_semi"))
        write(area_completeness(status).where("complete").select("area", "batch_date", "k"), landed_log, batch_id)
        landed = CL.read_log(spark, landed_log, FEED_LANDED_SCHEMA).where(F.col("batch_id") == batch_id)
        keep = (counted_pages(status).join(landed.drop("batch_id"), ["area", "batch_date"])
                .where(F.col("page") <= F.col("k")).select("response_id"))
        bodies = CL.read_log(spark, staging, FEED_STAGING_SCHEMA).where(
            (F.col("batch_id") <= batch_id) & day_filter(days))
        records = (bodies.join(keep, "response_id", "left_semi")
                   .select("area", "batch_date", "page",
                           F.posexplode(envelope_records("body")).alias("position", "record")))
        write(records, out, batch_id)

    return run


def stream_feed_landing(spark: SparkSession, source: str, out: str, checkpoint: str,
                        max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Land each area-day's records once all of its pages have arrived.

    Every micro-batch stages its good responses (bodies) and one narrow row
    per response, then judges completeness of the area-days it touched from
    their narrow rows so far, with the batch operators: pages ``1..k`` all
    good (earliest good response per page) and page ``k`` empty. Newly
    complete area-days are recorded as landed and their counted pages'
    records written; later responses for a landed area-day change nothing.
    No per-group state is held in memory, so one very large area-day is
    still aggregated in parallel. Each micro-batch writes only its own
    ``batch_id`` folders and reads only earlier ones, so a replay after a
    restart rewrites the same output.
    """
    responses = _read(spark, source, FEED_RESPONSE_SCHEMA, max_files)
    for name, schema in (("staging", FEED_STAGING_SCHEMA), ("pages", FEED_PAGE_SCHEMA),
                         ("landed", FEED_LANDED_SCHEMA), ("records", FEED_RECORD_SCHEMA)):
        CL.start_empty(spark, f"{out}/{name}", schema)
    writer = responses.writeStream.foreachBatch(_land_complete_area_days(out))
    return _start(writer, checkpoint, available_now).start()


def read_feed_landing(spark: SparkSession, out: str) -> DataFrame:
    """Records landed by :func:`stream_feed_landing`."""
    return CL.read_log(spark, f"{out}/records", FEED_RECORD_SCHEMA).drop("batch_id")


def read_parquet_sink(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """Committed rows of a Parquet file sink."""
    return spark.read.schema(schema).parquet(out)
