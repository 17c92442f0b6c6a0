"""Paged feed responses: classify them, unnest records and judge completeness.

A response body is good when the status is 200 and the body is a JSON object
with an array field ``incidents``. A page counts its earliest good response
(by ``received_at``, then ``response_id``). An area-day is complete when
pages ``1..k`` all succeeded and page ``k`` is the first good page with an
empty array; a batch day is complete when it has responses and every area
with responses for it is complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from spokeline.functions import jsonkinds as J
from spokeline.session import read_table, spread

ENVELOPE_SCHEMA = "struct<incidents: array<string>>"


def envelope_records(body: Column | str) -> Column:
    """The ``incidents`` array of a body as JSON texts; null for a bad or missing array."""
    body = F.col(body) if isinstance(body, str) else body
    return J.read_complete(body, ENVELOPE_SCHEMA)["incidents"]


def classify_responses(responses: DataFrame) -> DataFrame:
    """Every response with ``outcome`` (ok, http_error, transport_error, bad_body) and ``n_records``."""
    status, n = F.col("status"), F.col("n_records")
    outcome = (F.when(status.isNull(), "transport_error")
               .when(status != 200, "http_error")
               .when(n.isNull(), "bad_body")
               .otherwise("ok"))
    counted = spread(responses).select("*", F.when(status == 200, J.array_size(J.parse("body"), "incidents")).alias("n_records"))
    return counted.select(*responses.columns, outcome.alias("outcome"), "n_records")


def split_responses(responses: DataFrame) -> DataFrame:
    """The response classification in report columns."""
    return classify_responses(responses).select(
        "response_id", "batch_date", "area", "page", "status", "outcome",
        F.when(F.col("outcome") == "ok", F.col("n_records")).cast("int").alias("n_records"))


def unnest_envelope(responses: DataFrame) -> DataFrame:
    """One row per record of every good response: its 0-based position and JSON text."""
    good = classify_responses(responses).where(F.col("outcome") == "ok")
    return good.select("response_id", "batch_date", "area", "page",
                       F.posexplode(envelope_records("body")).alias("position", "record"))


def response_status(responses: DataFrame) -> DataFrame:
    """One narrow row per response (no body): ids, page, arrival, status, outcome and record count.

    Bodies are parsed once here; completeness is judged on this table alone.
    """
    return classify_responses(responses).select(
        "response_id", "area", "batch_date", "page", "received_at", "status", "outcome", "n_records")


def judged_pages(status: DataFrame) -> DataFrame:
    """One row per requested page, with the earliest good response and the state of its area-day.

    ``response_id`` and ``n_records`` are null for a page without a good
    response; ``k`` is the area-day's first empty page and ``complete`` says
    whether all pages up to it succeeded.
    """
    good = F.col("outcome") == "ok"
    first = F.min_by(F.when(good, F.struct("response_id", "n_records")), F.when(good, F.struct("received_at", "response_id")))
    area_day = Window.partitionBy("area", "batch_date")
    return (status.groupBy("area", "batch_date", "page").agg(F.count(F.lit(1)).alias("attempts"), first.alias("c"))
            .select("area", "batch_date", "page", "attempts", "c.response_id", "c.n_records")
            .withColumn("k", F.min(F.when(F.col("n_records") == 0, F.col("page"))).over(area_day))
            .withColumn("counted", F.col("response_id").isNotNull() & F.col("page").between(F.lit(1), F.col("k")))
            .withColumn("complete", F.coalesce(F.count(F.when(F.col("counted"), 1)).over(area_day) == F.col("k"), F.lit(False))))


def counted_pages(status: DataFrame) -> DataFrame:
    """Per area, day and page that succeeded, its earliest good response: id and record count."""
    return (judged_pages(status).where(F.col("response_id").isNotNull())
            .select("area", "batch_date", "page", "response_id", "n_records"))


def area_completeness(status: DataFrame) -> DataFrame:
    """Per area and day: attempts, good pages, completeness, last page ``k`` and record total."""
    return judged_pages(status).groupBy("area", "batch_date").agg(
        F.sum("attempts").alias("attempts"), F.count("response_id").alias("pages_ok"), F.first("complete").alias("complete"),
        F.first("k").alias("k"), F.sum(F.when(F.col("complete") & F.col("counted"), F.col("n_records"))).alias("records"))


def fetch_completeness(responses: DataFrame) -> DataFrame:
    """Per area and batch day: were all pages fetched, and how many records they held."""
    return area_completeness(response_status(responses)).drop("k")


def day_completeness(status: DataFrame) -> DataFrame:
    """Per batch day with responses: complete when every area of that day is complete."""
    return (area_completeness(status).groupBy("batch_date")
            .agg(F.bool_and("complete").alias("complete"),
                 F.count(F.when(~F.col("complete"), True)).alias("incomplete_areas")))


def page_records(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Records of the named responses (``response_id`` rows): ``batch_date, area, page, position, line``."""
    return responses.join(pages.select("response_id"), "response_id", "left_semi").select(
        "batch_date", "area", "page", F.posexplode(envelope_records("body")).alias("position", "line"))


def complete_day_records(responses: DataFrame, status: DataFrame | None = None,
                         days: DataFrame | None = None) -> DataFrame:
    """Records of all pages up to the first empty one, of complete batch days.

    ``status`` is :func:`response_status` of ``responses`` when already
    computed; ``days`` names the days when they are known to be complete.
    Returns one row per record.
    """
    status = status if status is not None else response_status(responses)
    days = days if days is not None else day_completeness(status).where("complete")
    only = F.broadcast(days.select("batch_date"))
    pages = judged_pages(status.join(only, "batch_date", "left_semi")).where("complete and counted")
    return page_records(responses.join(only, "batch_date", "left_semi"), pages)


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_responses")


def run_split_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed response classified."""
    return split_responses(_responses(spark, tables_dir))


def run_unnest_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every good feed response."""
    return unnest_envelope(_responses(spark, tables_dir))


def run_fetch_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness of every area-day of the feed."""
    return fetch_completeness(_responses(spark, tables_dir))


_GOOD_SQL = """
SELECT *, json_array_length(body, '$.incidents') AS n_records FROM feed_responses
WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
  AND json_type(body, '$.incidents') = 'ARRAY'
"""

# Reference SQL (DuckDB) for the feed operators above.
SPLIT_RESPONSES_SQL = """
SELECT response_id, batch_date, area, page, status,
       CASE WHEN status IS NULL THEN 'transport_error' WHEN status <> 200 THEN 'http_error'
            WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT'
                 OR coalesce(json_type(body, '$.incidents'), '') <> 'ARRAY' THEN 'bad_body'
            ELSE 'ok' END AS outcome,
       CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
                 AND json_type(body, '$.incidents') = 'ARRAY'
            THEN CAST(json_array_length(body, '$.incidents') AS INTEGER) END AS n_records
FROM feed_responses
"""

UNNEST_ENVELOPE_SQL = f"""
SELECT response_id, batch_date, area, page, CAST(i AS INTEGER) AS position,
       CAST(json_extract(body, '$.incidents[' || i || ']') AS VARCHAR) AS record
FROM ({_GOOD_SQL}) g, range(CAST(n_records AS BIGINT)) AS r(i)
"""

FETCH_COMPLETENESS_SQL = f"""
WITH g AS ({_GOOD_SQL}),
p AS (SELECT area, batch_date, page, arg_min(n_records, (received_at, response_id)) AS n
      FROM g GROUP BY ALL),
k AS (SELECT area, batch_date, count(*) AS pages_ok, min(page) FILTER (WHERE n = 0) AS k
      FROM p GROUP BY ALL),
u AS (SELECT p.area, p.batch_date, count(*) AS pages_upto, sum(n) AS recs
      FROM p JOIN k USING (area, batch_date) WHERE p.page BETWEEN 1 AND k.k GROUP BY ALL),
a AS (SELECT area, batch_date, count(*) AS attempts FROM feed_responses GROUP BY ALL)
SELECT a.area, a.batch_date, a.attempts, coalesce(k.pages_ok, 0) AS pages_ok,
       coalesce(k.k IS NOT NULL AND u.pages_upto = k.k, false) AS complete,
       CASE WHEN coalesce(k.k IS NOT NULL AND u.pages_upto = k.k, false) THEN CAST(u.recs AS BIGINT) END AS records
FROM a LEFT JOIN k USING (area, batch_date) LEFT JOIN u USING (area, batch_date)
"""

# Record totals per batch day, null unless all its areas are complete.
LANDED_DAYS_SQL = f"""
SELECT batch_date, CASE WHEN bool_and(complete) THEN CAST(sum(records) AS BIGINT) END AS feed_records
FROM ({FETCH_COMPLETENESS_SQL}) GROUP BY batch_date
"""


def feed_windows(ledger: DataFrame, areas: list[str]) -> DataFrame:
    """Every unfetched ledger day for every area: ``area, batch_date, occurred_after, occurred_before``.

    ``areas`` is the configured list of feed areas; the ledger has one row per day.
    """
    days = ledger.where(~F.col("fetched")).select(
        "batch_date", F.col("window_start").alias("occurred_after"),
        F.col("window_end").alias("occurred_before"))
    area = F.explode(F.array(*[F.lit(a) for a in areas])) if areas else F.lit(None).cast("string")
    return days.select(area.alias("area"), "*").where(F.col("area").isNotNull())


def report_by_area(responses: DataFrame) -> DataFrame:
    """Daily counts by type per feed area, over the records of completely fetched area-days.

    A record's type is its ``type`` field when that is a JSON string, else
    null (one group). Only area-days whose pages ``1..k`` all succeeded
    count, each page through its earliest good response, as they would land.
    """
    pages = judged_pages(response_status(responses)).where("complete and counted")
    typed = page_records(responses, pages).select("area", "batch_date", J.string_field(J.parse("line"), "type").alias("type"))
    return typed.groupBy("area", "batch_date", "type").agg(F.count(F.lit(1)).alias("count"))


def run_report_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts by area, day and type of the fully fetched feed."""
    return report_by_area(_responses(spark, tables_dir))


REPORT_BY_AREA_SQL = f"""
WITH g AS ({_GOOD_SQL}),
p AS (SELECT area, batch_date, page, arg_min(response_id, (received_at, response_id)) AS rid,
             arg_min(n_records, (received_at, response_id)) AS n FROM g GROUP BY ALL),
k AS (SELECT area, batch_date, min(page) FILTER (WHERE n = 0) AS k FROM p GROUP BY ALL),
u AS (SELECT p.area, p.batch_date, count(*) AS pages FROM p JOIN k USING (area, batch_date)
      WHERE p.page BETWEEN 1 AND k.k GROUP BY ALL),
done AS (SELECT k.area, k.batch_date, k.k FROM k JOIN u USING (area, batch_date) WHERE u.pages = k.k),
keep AS (SELECT p.rid FROM p JOIN done USING (area, batch_date) WHERE p.page <= done.k),
rec AS (SELECT r.area, r.batch_date, json_extract(r.body, '$.incidents[' || i || ']') AS j
        FROM feed_responses r JOIN keep ON r.response_id = keep.rid,
             range(CAST(json_array_length(r.body, '$.incidents') AS BIGINT)) AS t(i))
SELECT area, batch_date,
       CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN json_extract_string(j, '$.type') END AS type,
       count(*) AS count
FROM rec GROUP BY ALL
"""
