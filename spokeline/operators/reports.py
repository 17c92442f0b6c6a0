"""Counting reports over incident rows.

Every report counts delivered rows, repeats and null ids included, and
compares types exactly unless it says otherwise. Reports aggregate first
(two-phase, map-side combined) and only then reshape, so the work after the
first aggregation is bounded by days x types, not by rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from spokeline.functions.text import normalize_type
from spokeline.functions.timefmt import date_parts, day_start
from spokeline.schema import SECONDS_PER_DAY
from spokeline.session import read_table


def count_by_type(df: DataFrame, type_col: str = "type") -> DataFrame:
    """Rows per exact type value; null type is one group."""
    return df.groupBy(type_col).agg(F.count(F.lit(1)).alias("count"))


def daily_counts(df: DataFrame, type_col: str = "type") -> DataFrame:
    """Rows per batch day and exact type: ``batch_date, type, count``."""
    return df.groupBy("batch_date", type_col).agg(F.count(F.lit(1)).alias("count"))


def daily_report(df: DataFrame) -> DataFrame:
    """The daily report keyed by the zero-padded batch day: ``year, month, day, type, count``."""
    return daily_counts(df).select(*date_parts("batch_date"), "type", "count")


def layer_report(layer: DataFrame) -> DataFrame:
    """The daily report of a layer that already carries ``year, month, day``."""
    return layer.groupBy("year", "month", "day", "type").agg(F.count(F.lit(1)).alias("count"))


def type_share(df: DataFrame) -> DataFrame:
    """Each type's count and share of its batch day's rows."""
    counts = daily_counts(df)
    day_total = F.sum("count").over(Window.partitionBy("batch_date"))
    return counts.select("batch_date", "type", "count",
                         (F.col("count") / day_total).cast("double").alias("share"))


def _present_days(df: DataFrame) -> DataFrame:
    # One row per batch day: bounded by the calendar, so safe to broadcast.
    return F.broadcast(df.select("batch_date").distinct())


def report_day_over_day(df: DataFrame) -> DataFrame:
    """Each present day's count per type next to the previous calendar day's.

    ``prev_count`` is 0 for a type absent the day before, and null when the
    table has no rows at all on the day before.
    """
    counts = daily_counts(df)
    shifted = counts.select(F.date_add("batch_date", 1).alias("batch_date"), "type",
                            F.lit(0).cast("bigint").alias("count"),
                            F.col("count").alias("prev"))
    both = (counts.select("batch_date", "type", "count", F.lit(0).cast("bigint").alias("prev"))
            .unionByName(shifted)
            .groupBy("batch_date", "type")
            .agg(F.sum("count").alias("count"), F.sum("prev").alias("prev")))
    days = _present_days(df)
    prev_days = days.select(F.date_add("batch_date", 1).alias("batch_date"),
                            F.lit(True).alias("has_prev"))
    out = (both.join(days, "batch_date", "left_semi")
           .join(F.broadcast(prev_days), "batch_date", "left"))
    prev_count = F.when(F.col("has_prev"), F.col("prev")).cast("bigint")
    return out.select("batch_date", "type", F.col("count").cast("bigint").alias("count"),
                      prev_count.alias("prev_count"),
                      (F.col("count") - prev_count).alias("change"))


def rolling_report_7d(df: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day counts per type for every present batch day."""
    counts = daily_counts(df)
    present = _present_days(df)
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("k")
    spread = (counts.select("batch_date", "type", "count", ahead)
              .select(F.date_add("batch_date", F.col("k")).alias("batch_date"), "type", "count")
              .join(present, "batch_date", "left_semi")
              .groupBy("batch_date", "type").agg(F.sum("count").alias("count_7d")))
    covered = (present.select("batch_date", ahead)
               .select(F.date_add("batch_date", F.col("k")).alias("batch_date"))
               .join(present, "batch_date", "left_semi")
               .groupBy("batch_date").agg(F.count(F.lit(1)).cast("int").alias("days_covered")))
    return (spread.join(F.broadcast(covered), "batch_date")
            .select("batch_date", "type", F.col("count_7d").cast("bigint"), "days_covered"))


def report_rollup(df: DataFrame) -> DataFrame:
    """Counts by day and type, with day, month and grand totals in one result."""
    keyed = df.select(F.date_format("batch_date", "yyyy-MM").alias("month"), "batch_date", "type")
    rolled = keyed.rollup("month", "batch_date", "type").agg(
        F.count(F.lit(1)).alias("count"), F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, "day_type").when(F.col("gid") == 1, "day")
             .when(F.col("gid") == 3, "month").otherwise("all"))
    return rolled.select(level.alias("level"), "month", "batch_date", "type", "count")


def type_normalized_report(df: DataFrame) -> DataFrame:
    """Daily counts after folding case and white space of the type."""
    return (df.groupBy("batch_date", normalize_type("type").alias("type_norm"))
            .agg(F.count(F.lit(1)).alias("count")))


def media_coverage(df: DataFrame) -> DataFrame:
    """Share of each batch day's rows that carry a non-empty photo link."""
    url = F.col("media.image_url")
    has = F.col("media").isNotNull() & url.isNotNull() & (url != "")
    return (df.groupBy("batch_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(has, True)).alias("with_image"))
            .withColumn("share", (F.col("with_image") / F.col("rows")).cast("double")))


# Fields watched by the null profile, in report order.
PROFILE_FIELDS = ["id", "type", "title", "description", "location_type",
                  "location_description", "media", "image_url", "occurred_at",
                  "updated_at", "type_properties"]


def null_profile(df: DataFrame) -> DataFrame:
    """Per batch day and field, how many rows lack it (empty text counts as present)."""
    def missing(name: str):
        c = F.col("media.image_url") if name == "image_url" else F.col(name)
        return F.count(F.when(c.isNull(), True)).alias(name)

    wide = df.groupBy("batch_date").agg(F.count(F.lit(1)).alias("rows"),
                                        *[missing(n) for n in PROFILE_FIELDS])
    return wide.unpivot(["batch_date", "rows"], PROFILE_FIELDS, "field", "nulls").select(
        "batch_date", "field", "rows", "nulls")


def late_arrivals(df: DataFrame) -> DataFrame:
    """Per batch day: rows that occurred before or after the day's UTC window, and how late."""
    start = day_start("batch_date")
    occ = F.col("occurred_at")
    late = occ < start
    early = occ >= start + F.lit(SECONDS_PER_DAY)
    late_days = F.when(late, F.expr(f"(unix_date(batch_date) * {SECONDS_PER_DAY} - occurred_at) div {SECONDS_PER_DAY}") + 1)
    return df.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, True)).alias("late_rows"),
        F.count(F.when(early, True)).alias("early_rows"),
        F.max(late_days).cast("bigint").alias("max_late_days"))


def _versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incident_versions")


def run_count_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per type over the whole incident table."""
    return count_by_type(_versions(spark, tables_dir))


def run_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each type's share of every batch day."""
    return type_share(_versions(spark, tables_dir))


def run_report_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change of the daily counts."""
    return report_day_over_day(_versions(spark, tables_dir))


def run_rolling_report_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day counts per type."""
    return rolling_report_7d(_versions(spark, tables_dir))


def run_report_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day/type counts with day, month and grand totals."""
    return report_rollup(_versions(spark, tables_dir))


def run_type_normalized_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of folded types."""
    return type_normalized_report(_versions(spark, tables_dir))


def run_media_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photo-link coverage per batch day."""
    return media_coverage(_versions(spark, tables_dir))


def run_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per batch day and field."""
    return null_profile(_versions(spark, tables_dir))


def run_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows outside their batch window, per batch day."""
    return late_arrivals(_versions(spark, tables_dir))


# Reference SQL (DuckDB) for the reports above.
COUNT_BY_TYPE_SQL = "SELECT type, count(*) AS count FROM incident_versions GROUP BY type"

DAILY_REPORT_SQL = """
SELECT strftime(batch_date, '%Y') AS year, strftime(batch_date, '%m') AS month,
       strftime(batch_date, '%d') AS day, type, count(*) AS count
FROM incident_versions GROUP BY batch_date, type
"""

TYPE_SHARE_SQL = """
SELECT batch_date, type, count(*) AS count,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY batch_date) AS share
FROM incident_versions GROUP BY batch_date, type
"""

REPORT_DAY_OVER_DAY_SQL = """
WITH c AS (SELECT batch_date, type, count(*) AS n FROM incident_versions GROUP BY 1, 2),
days AS (SELECT DISTINCT batch_date FROM incident_versions),
keys AS (SELECT batch_date, type FROM c
         UNION SELECT CAST(batch_date + INTERVAL 1 DAY AS DATE), type FROM c)
SELECT k.batch_date, k.type, coalesce(cur.n, 0) AS count,
       CASE WHEN pd.batch_date IS NOT NULL THEN coalesce(prev.n, 0) END AS prev_count,
       coalesce(cur.n, 0) - CASE WHEN pd.batch_date IS NOT NULL THEN coalesce(prev.n, 0) END AS change
FROM keys k
JOIN days d ON d.batch_date = k.batch_date
LEFT JOIN days pd ON pd.batch_date = CAST(k.batch_date - INTERVAL 1 DAY AS DATE)
LEFT JOIN c cur ON cur.batch_date = k.batch_date AND cur.type IS NOT DISTINCT FROM k.type
LEFT JOIN c prev ON prev.batch_date = CAST(k.batch_date - INTERVAL 1 DAY AS DATE)
                AND prev.type IS NOT DISTINCT FROM k.type
"""

ROLLING_REPORT_7D_SQL = """
WITH days AS (SELECT DISTINCT batch_date FROM incident_versions)
SELECT d.batch_date, v.type, count(*) AS count_7d,
       CAST((SELECT count(*) FROM days x WHERE x.batch_date BETWEEN d.batch_date - 6 AND d.batch_date) AS INTEGER) AS days_covered
FROM days d JOIN incident_versions v
  ON v.batch_date BETWEEN d.batch_date - 6 AND d.batch_date
GROUP BY d.batch_date, v.type
"""

REPORT_ROLLUP_SQL = """
SELECT CASE grouping(month, batch_date, type) WHEN 0 THEN 'day_type' WHEN 1 THEN 'day'
            WHEN 3 THEN 'month' ELSE 'all' END AS level,
       month, batch_date, type, count(*) AS count
FROM (SELECT strftime(batch_date, '%Y-%m') AS month, batch_date, type FROM incident_versions)
GROUP BY ROLLUP (month, batch_date, type)
"""

MEDIA_COVERAGE_SQL = """
SELECT batch_date, count(*) AS rows,
       count(*) FILTER (WHERE media IS NOT NULL AND media.image_url IS NOT NULL
                        AND media.image_url <> '') AS with_image,
       CAST(count(*) FILTER (WHERE media IS NOT NULL AND media.image_url IS NOT NULL
                        AND media.image_url <> '') AS DOUBLE) / count(*) AS share
FROM incident_versions GROUP BY batch_date
"""

NULL_PROFILE_SQL = """
SELECT batch_date, field, rows, nulls FROM (
  SELECT batch_date, count(*) AS rows,
    count(*) FILTER (WHERE id IS NULL) AS "id",
    count(*) FILTER (WHERE type IS NULL) AS "type",
    count(*) FILTER (WHERE title IS NULL) AS "title",
    count(*) FILTER (WHERE description IS NULL) AS "description",
    count(*) FILTER (WHERE location_type IS NULL) AS "location_type",
    count(*) FILTER (WHERE location_description IS NULL) AS "location_description",
    count(*) FILTER (WHERE media IS NULL) AS "media",
    count(*) FILTER (WHERE media IS NULL OR media.image_url IS NULL) AS "image_url",
    count(*) FILTER (WHERE occurred_at IS NULL) AS "occurred_at",
    count(*) FILTER (WHERE updated_at IS NULL) AS "updated_at",
    count(*) FILTER (WHERE type_properties IS NULL) AS "type_properties"
  FROM incident_versions GROUP BY batch_date
) UNPIVOT (nulls FOR field IN ("id", "type", "title", "description", "location_type",
  "location_description", "media", "image_url", "occurred_at", "updated_at", "type_properties"))
"""

LATE_ARRIVALS_SQL = """
SELECT batch_date, count(*) AS rows,
       count(*) FILTER (WHERE occurred_at < epoch(batch_date)) AS late_rows,
       count(*) FILTER (WHERE occurred_at >= epoch(batch_date) + 86400) AS early_rows,
       CAST(max(CASE WHEN occurred_at < epoch(batch_date)
                     THEN (CAST(epoch(batch_date) AS BIGINT) - occurred_at) // 86400 + 1 END) AS BIGINT) AS max_late_days
FROM incident_versions GROUP BY batch_date
"""

TYPE_NORMALIZED_REPORT_SQL = """
SELECT batch_date,
       nullif(lower(trim(regexp_replace(type, '\\s+', ' ', 'g'))), '') AS type_norm,
       count(*) AS count
FROM incident_versions GROUP BY 1, 2
"""
