"""The incident feed as a stream: follow its pages, and notice areas whose pages stop arriving."""

from __future__ import annotations

import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from spokeline.operators.feed import classify_responses
from spokeline.schema import FEED_RESPONSE_SCHEMA
from spokeline.session import fresh_dir, read_table, ship_package, use_utc
from spokeline.sources.feed_source import IncidentFeedSource, record_by_window
from spokeline.streaming.jobs import _read, _start

ANSWER_SCHEMA = ("area string, batch_date date, page int, attempt int, response_id bigint, "
                 "outcome string, n_records int, body string")


def follow_feed(spark: SparkSession, out: str, checkpoint: str, areas: list[str], first_day: str,
                available_now: bool = True, **options) -> StreamingQuery:
    """Pass on every answer of the feed once, day after day, from ``first_day`` (ISO date) on.

    A day is asked for once it has ended in UTC (or up to the option
    ``last_day``), one task per area and day. The checkpoint keeps the last
    day read, so a restart goes on with the next one; a batch that was
    stopped midway is read again in full and the file sink shows it once.
    ``options`` are those of the ``incident_feed`` source.
    """
    use_utc(spark)
    ship_package(spark)
    spark.dataSource.register(IncidentFeedSource)
    reader = spark.readStream.format("incident_feed").option("areas", json.dumps(areas)).option("first_day", first_day)
    for key, value in options.items():
        reader = reader.option(key, str(value))
    answers = classify_responses(reader.load()).select(
        "area", "batch_date", "page", "attempt", "response_id", "outcome", F.col("n_records").cast("int"), "body")
    return _start(answers.writeStream.format("parquet").outputMode("append"), checkpoint, available_now).start(out)


def followed_pages(spark: SparkSession, out: str) -> DataFrame:
    """The pages read successfully, each with its first good answer."""
    return (spark.read.schema(ANSWER_SCHEMA).parquet(out).where("outcome = 'ok'")
            .select("area", "batch_date", "page", "response_id", "n_records", "body"))


def unanswered_pages(spark: SparkSession, out: str) -> DataFrame:
    """The page at which reading an area's day ended for want of a good answer, and how often it was asked for.

    An area's day without any answer at all isn't listed.
    """
    pages = (spark.read.schema(ANSWER_SCHEMA).parquet(out).groupBy("area", "batch_date", "page")
             .agg(F.count(F.lit(1)).alias("attempts"), F.max(F.when(F.col("outcome") == "ok", F.col("n_records"))).alias("n")))
    good = F.col("n").isNotNull()
    return (pages.groupBy("area", "batch_date")
            .agg((F.coalesce(F.max(F.when(good, F.col("page"))), F.lit(0)) + 1).alias("page"),
                 F.coalesce(F.sum(F.when(~good, F.col("attempts"))), F.lit(0)).alias("attempts"),
                 F.coalesce(F.min("n") == 0, F.lit(False)).alias("ended"))
            .where("NOT ended").drop("ended"))


def run_follow_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page of the recorded feed, followed as a stream from the first recorded day to the last."""
    responses = read_table(spark, tables_dir, "feed_responses")
    windows = responses.select("area", "batch_date").distinct()
    run = fresh_dir(spark, "follow-feed")
    record_by_window(responses, windows, f"{run}/recording")
    days = windows.agg(F.min("batch_date").alias("first"), F.max("batch_date").alias("last")).first()
    if days["first"] is None:
        return spark.createDataFrame([], ANSWER_SCHEMA).select("area", "batch_date", "page", "response_id", "n_records", "body")
    areas = sorted(r["area"] for r in windows.select("area").distinct().collect())  # as many as the feed is asked for
    follow_feed(spark, f"{run}/answers", f"{run}/checkpoint", areas, days["first"].isoformat(),
                last_day=days["last"].isoformat(), replay=f"{run}/recording").awaitTermination()
    return followed_pages(spark, f"{run}/answers")


# Reference SQL (DuckDB) for run_follow_feed.
FOLLOW_FEED_SQL = """
WITH good AS (
  SELECT *, json_array_length(body, '$.incidents') AS n FROM feed_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.incidents') = 'ARRAY' AND page >= 1
  QUALIFY row_number() OVER (PARTITION BY area, batch_date, page ORDER BY received_at, response_id) = 1),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY area, batch_date ORDER BY page) AS place,
         count(CASE WHEN n = 0 THEN 1 END) OVER (PARTITION BY area, batch_date ORDER BY page
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ended
  FROM good)
SELECT area, batch_date, page, response_id, CAST(n AS INTEGER) AS n_records, body
FROM placed WHERE place = page AND ended = 0
"""

PATIENCE_S = 7200
#: Responses may arrive out of order by less than this.
DISORDER_MS = 1000
WATCH_STATE = "settled boolean, last long, attempts long, missing int, empty_page int, ahead array<int>"
STUCK_SCHEMA = "area string, batch_date date, silent_since timestamp, attempts bigint, missing_page int"


def _watcher(patience: int) -> Callable:
    """Follow one area's day through its responses; ``patience`` in microseconds."""
    def watch(key, frames, state):
        settled, last, attempts, missing, empty_page, ahead = state.get if state.exists else (False, 0, 0, 1, None, [])
        silent = state.hasTimedOut
        if not silent and not settled:
            ahead = set(ahead)  # pages that succeeded beyond the first missing one
            rows = pd.concat(list(frames)).sort_values(["received", "response_id"])
            for received, page, n in zip(rows["received"].tolist(), rows["page"].tolist(), rows["n"].tolist()):
                silent = attempts > 0 and received - last > patience
                if silent:
                    break
                last, attempts = received, attempts + 1
                if n >= 0 and page >= missing and page not in ahead:
                    ahead.add(page)
                    if n == 0:
                        empty_page = page if empty_page is None else min(page, empty_page)
                    while missing in ahead:
                        ahead.remove(missing)
                        missing += 1
                settled = empty_page is not None and missing > empty_page
                if settled:
                    break
        if silent:
            yield pd.DataFrame({"area": [key[0]], "batch_date": [key[1]], "since": [last], "attempts": [attempts], "missing_page": [missing]})
        if silent or settled:
            state.update((True, 0, 0, 0, None, []))
        else:
            state.update((False, last, attempts, missing, empty_page, sorted(ahead)))
            state.setTimeoutTimestamp((last + patience) // 1000 - DISORDER_MS)

    return watch


def stream_stuck_area_days(spark: SparkSession, source: str, out: str, checkpoint: str, patience_s: int = PATIENCE_S,
                           max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Report each area's day once if its responses pause for over ``patience_s`` seconds before it is complete.

    ``source`` holds feed responses in files that arrive in order of
    ``received_at``. A small state per area and day keeps which pages
    succeeded; its timer runs on the feed's own clock, the newest response of
    any area, to the millisecond. A day that is completed later stays
    reported. Responses without a time are left out.
    """
    if patience_s * 1000 <= DISORDER_MS:
        raise ValueError("patience must exceed a second")
    ship_package(spark)
    responses = _read(spark, source, FEED_RESPONSE_SCHEMA, max_files).where("received_at IS NOT NULL")
    narrow = classify_responses(responses).select(
        "area", "batch_date", "page", "response_id", "received_at", F.unix_micros("received_at").alias("received"),
        F.when(F.col("outcome") == "ok", F.col("n_records")).otherwise(-1).cast("int").alias("n"))
    stuck = (narrow.withWatermark("received_at", f"{DISORDER_MS} milliseconds").groupBy("area", "batch_date")
             .applyInPandasWithState(_watcher(patience_s * 1_000_000), "area string, batch_date date, since long, attempts long, missing_page int",
                                     WATCH_STATE, "append", GroupStateTimeout.EventTimeTimeout)
             .select("area", "batch_date", F.timestamp_micros("since").alias("silent_since"), "attempts", "missing_page"))
    return _start(stuck.writeStream.format("parquet").outputMode("append"), checkpoint, available_now).start(out)


def stuck_area_days(spark: SparkSession, out: str) -> DataFrame:
    """The area-days reported so far."""
    return spark.read.schema(STUCK_SCHEMA).parquet(out)
