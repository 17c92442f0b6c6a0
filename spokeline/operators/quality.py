"""Feed-quality and summary operators: repeats, sketches and top places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from spokeline.schema import VERSION_COLUMNS
from spokeline.session import read_table


def exact_duplicates(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Groups of rows identical in every column (nulls equal) that occur more than once."""
    cols = columns or VERSION_COLUMNS
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("batch_date", "id", "title", "updated_at", "copies"))


def dedupe_exact(df: DataFrame) -> DataFrame:
    """One copy of each distinct row; rows differing in any column all stay."""
    return df.distinct()


def approx_distinct_incidents(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per batch day: exact rows and a HyperLogLog++ estimate of distinct non-null ids."""
    return df.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", rsd).cast("double").alias("distinct_ids"))


def approx_lag_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of ``updated_at - occurred_at`` per exact type."""
    lag = (F.col("updated_at") - F.col("occurred_at")).alias("lag")
    lags = df.where(F.col("updated_at").isNotNull() & F.col("occurred_at").isNotNull()).select("type", lag)
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return (lags.groupBy("type").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("type", "n", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"),
                    F.col("q")[2].cast("bigint").alias("p99")))


def top_locations(df: DataFrame, top: int = 10) -> DataFrame:
    """Per type, the ``top`` places with most distinct incidents (ties by place, binary order)."""
    known = df.where(F.col("id").isNotNull() & F.col("type").isNotNull()
                     & F.col("location_description").isNotNull())
    counts = (known.select("type", "location_description", "id").distinct()
              .groupBy("type", "location_description").agg(F.count(F.lit(1)).alias("incidents")))
    order = Window.partitionBy("type").orderBy(F.col("incidents").desc(), F.col("location_description").asc())
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top)
            .select("type", "rank", "location_description", "incidents"))


def _versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incident_versions")


def run_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered more than once, per batch day."""
    return exact_duplicates(_versions(spark, tables_dir))


def run_dedupe_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incident table without exact repeats."""
    return dedupe_exact(_versions(spark, tables_dir).select(*VERSION_COLUMNS))


def run_approx_distinct_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct incidents per batch day."""
    return approx_distinct_incidents(_versions(spark, tables_dir))


def run_approx_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate update-lag quantiles per type."""
    return approx_lag_quantiles(_versions(spark, tables_dir))


def run_top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest places of each type."""
    return top_locations(_versions(spark, tables_dir))


# Reference SQL (DuckDB) for the exact operators above.
EXACT_DUPLICATES_SQL = """
SELECT batch_date, id, title, updated_at, count(*) AS copies FROM incident_versions
GROUP BY batch_date, id, type, title, description, location_type, location_description,
         media, occurred_at, updated_at, type_properties
HAVING count(*) > 1
"""

DEDUPE_EXACT_SQL = """
SELECT DISTINCT id, type, title, description, location_type, location_description, media,
       occurred_at, updated_at, type_properties, batch_date
FROM incident_versions
"""

TOP_LOCATIONS_SQL = """
SELECT type, CAST(rank AS INTEGER) AS rank, location_description, incidents FROM (
  SELECT type, location_description, incidents,
         row_number() OVER (PARTITION BY type ORDER BY incidents DESC, location_description ASC) AS rank
  FROM (SELECT type, location_description, count(DISTINCT id) AS incidents FROM incident_versions
        WHERE id IS NOT NULL AND type IS NOT NULL AND location_description IS NOT NULL
        GROUP BY type, location_description))
WHERE rank <= 10
"""
