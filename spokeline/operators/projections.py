"""Layer projections and row filters.

Layers never drop rows; they only project. Partition values follow the
batch day a row was delivered in, not the time the incident occurred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from spokeline.functions.timefmt import date_parts, format_epoch
from spokeline.schema import FINAL_COLUMNS, INITIAL_COLUMNS
from spokeline.session import read_table


def stamp_partitions(df: DataFrame, date_col: str = "batch_date") -> DataFrame:
    """Add zero-padded ``year``, ``month``, ``day`` text taken from the batch day."""
    return df.select("*", *date_parts(date_col))


def initial_projection(df: DataFrame) -> DataFrame:
    """The initial layer: thirteen fixed columns, the photo link lifted out of ``media``.

    ``df`` holds incident records with ``year``, ``month``, ``day`` already stamped.
    """
    return df.select(
        "id", "type", "title", "description", "location_type",
        "location_description", F.col("media.image_url").alias("image_url"),
        "occurred_at", "updated_at", "type_properties", "year", "month", "day",
    )


def final_projection(initial: DataFrame) -> DataFrame:
    """The final layer: drop place kind and properties; both times as UTC text."""
    return initial.select(
        "id", "type", "title", "description", "location_description", "image_url",
        format_epoch("occurred_at").alias("occurred_at"),
        format_epoch("updated_at").alias("updated_at"),
        "year", "month", "day",
    )


def occurred_between(df: DataFrame, start: int, end: int, col: str = "occurred_at") -> DataFrame:
    """Rows whose occurrence time lies in the half-open window ``[start, end)``."""
    return df.where((F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end)))


# Default window: 2025-03-10 00:00 UTC up to 2025-03-17 00:00 UTC.
DEFAULT_WINDOW = (1741564800, 1742169600)


def run_stamp_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partition values of every delivered incident row."""
    rows = read_table(spark, tables_dir, "incident_versions")
    return stamp_partitions(rows.select("id", "batch_date", "occurred_at"))


def run_initial_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The initial layer over every delivered incident row."""
    rows = read_table(spark, tables_dir, "incident_versions")
    return initial_projection(stamp_partitions(rows)).select(*INITIAL_COLUMNS)


def run_final_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final layer over every delivered incident row."""
    rows = read_table(spark, tables_dir, "incident_versions")
    return final_projection(initial_projection(stamp_partitions(rows))).select(*FINAL_COLUMNS)


def run_occurred_between(spark: SparkSession, tables_dir: str,
                         start: int = DEFAULT_WINDOW[0], end: int = DEFAULT_WINDOW[1]) -> DataFrame:
    """Incident rows that occurred in ``[start, end)``, whatever their batch day."""
    rows = read_table(spark, tables_dir, "incident_versions")
    return occurred_between(rows, start, end).select("id", "occurred_at", "updated_at", "batch_date")


_PARTS_SQL = ("strftime(batch_date, '%Y') AS year, strftime(batch_date, '%m') AS month, "
              "strftime(batch_date, '%d') AS day")

# Reference SQL (DuckDB) for the projections above.
STAMP_PARTITIONS_SQL = f"SELECT id, batch_date, occurred_at, {_PARTS_SQL} FROM incident_versions"

INITIAL_PROJECTION_SQL = f"""
SELECT id, type, title, description, location_type, location_description,
       media.image_url AS image_url, occurred_at, updated_at, type_properties, {_PARTS_SQL}
FROM incident_versions
"""

FINAL_PROJECTION_SQL = f"""
SELECT id, type, title, description, location_description, media.image_url AS image_url,
       strftime(make_timestamp(occurred_at * 1000000), '%Y-%m-%d %H:%M:%S') AS occurred_at,
       strftime(make_timestamp(updated_at * 1000000), '%Y-%m-%d %H:%M:%S') AS updated_at,
       {_PARTS_SQL}
FROM incident_versions
"""

OCCURRED_BETWEEN_SQL = """
SELECT id, occurred_at, updated_at, batch_date FROM incident_versions
WHERE occurred_at >= 1741564800 AND occurred_at < 1742169600
"""


def epoch_texts(df: DataFrame, cols: tuple[str, ...] = ("occurred_at", "updated_at")) -> DataFrame:
    """Every distinct non-null epoch value of ``cols`` with its UTC text."""
    values = None
    for c in cols:
        part = df.select(F.col(c).alias("epoch"))
        values = part if values is None else values.unionByName(part)
    distinct = values.where(F.col("epoch").isNotNull()).distinct()
    return distinct.select("epoch", format_epoch("epoch").alias("text"))


def run_format_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC text of every distinct incident time."""
    return epoch_texts(read_table(spark, tables_dir, "incident_versions"))


FORMAT_EPOCH_SQL = """
SELECT epoch, strftime(make_timestamp(epoch * 1000000), '%Y-%m-%d %H:%M:%S') AS text
FROM (SELECT occurred_at AS epoch FROM incident_versions UNION SELECT updated_at FROM incident_versions)
WHERE epoch IS NOT NULL
"""
