"""How incident counts by day of occurrence change with every later load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from spokeline.session import read_table


def report_maturity(df: DataFrame) -> DataFrame:
    """Per batch day loaded, day of occurrence and type: distinct incidents among the latest versions of that time.

    A version counts from the load that delivered it until a load brings a
    newer one. These spans come from one row per id and batch day, so an id
    with very many rows stays small. Entries and exits are then added up per
    day and type. Rows without id or time of occurrence aren't counted, but
    such a row replaces older versions of its id.
    """
    known = df.where(F.col("id").isNotNull()).select(
        "id", "type", "batch_date", F.struct("updated_at").alias("version"),  # in a struct, null is the smallest
        F.expr("date_add(DATE'1970-01-01', CAST(floor(occurred_at / 86400) AS INT))").alias("occurred_on"))
    by_load = Window.partitionBy("id").orderBy("batch_date")
    newest = (known.groupBy("id", "batch_date").agg(F.max("version").alias("top"))
              .select("id", "batch_date", F.max("top").over(by_load).alias("version"))
              .groupBy("id", "version").agg(F.min("batch_date").alias("batch_date"))
              .select("id", "version", F.lead("batch_date").over(by_load).alias("replaced")))
    states = (known.where(F.col("occurred_on").isNotNull())
              .groupBy("id", "version", "occurred_on", "type").agg(F.min("batch_date").alias("delivered"))
              .join(newest, ["id", "version"]).where("replaced IS NULL OR delivered < replaced"))
    moves = (states.select("occurred_on", "type", F.explode(F.array(
                 F.struct(F.col("delivered").alias("load"), F.lit(1).alias("change")),
                 F.struct(F.col("replaced").alias("load"), F.lit(-1).alias("change")))).alias("move"))
             .where("move.load IS NOT NULL").groupBy("occurred_on", "type", "move.load").agg(F.sum("move.change").alias("change")))
    by_group = Window.partitionBy("occurred_on", "type").orderBy("load")
    levels = moves.select("occurred_on", "type", "load", F.sum("change").over(by_group).alias("incidents"),
                          F.lead("load").over(by_group).alias("next")).where("incidents > 0")
    last = df.agg(F.max("batch_date")).first()[0]
    until = F.coalesce(F.date_sub("next", 1), F.lit(last).cast("date"))
    return (levels.select(F.explode(F.sequence("load", until)).alias("loaded_through"), "occurred_on", "type", "incidents")
            .join(df.select(F.col("batch_date").alias("loaded_through")).distinct(), "loaded_through", "left_semi"))


def run_report_maturity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts by day of occurrence and type after every load of incident versions."""
    return report_maturity(read_table(spark, tables_dir, "incident_versions"))


# Reference SQL (DuckDB) for run_report_maturity.
REPORT_MATURITY_SQL = """
WITH loads AS (SELECT DISTINCT batch_date AS loaded_through FROM incident_versions),
seen AS (SELECT DISTINCT l.loaded_through, v.id, v.type, v.occurred_at, v.updated_at
         FROM loads l JOIN incident_versions v ON v.batch_date <= l.loaded_through WHERE v.id IS NOT NULL),
latest AS (SELECT * FROM seen QUALIFY updated_at IS NOT DISTINCT FROM max(updated_at) OVER (PARTITION BY loaded_through, id))
SELECT loaded_through, DATE '1970-01-01' + CAST(floor(occurred_at / 86400) AS INTEGER) AS occurred_on, type,
       count(DISTINCT id) AS incidents
FROM latest WHERE occurred_at IS NOT NULL GROUP BY ALL
"""
