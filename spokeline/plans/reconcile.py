"""Post-load reconciliation: every layer and the report hold a day's rows exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from spokeline.functions.timefmt import date_from_parts
from spokeline.sources.layers import Lake


def _per_day(df: DataFrame, name: str, value=None) -> DataFrame:
    agg = F.sum(value) if value is not None else F.count(F.lit(1))
    return df.groupBy(date_from_parts().alias("batch_date")).agg(agg.cast("bigint").alias(name))


def reconcile_layers(raw: DataFrame, initial: DataFrame, final: DataFrame, report: DataFrame) -> DataFrame:
    """Rows per batch day in each layer and the report total, with ``ok`` when all four agree."""
    counts = [_per_day(raw, "raw_rows"), _per_day(initial, "initial_rows"),
              _per_day(final, "final_rows"), _per_day(report, "report_total", F.col("count"))]
    joined = counts[0]
    for c in counts[1:]:
        joined = joined.join(c, "batch_date", "full_outer")
    cols = ["raw_rows", "initial_rows", "final_rows", "report_total"]
    filled = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in cols]
    out = joined.select("batch_date", *filled)
    ok = (F.col("raw_rows") == F.col("initial_rows")) & (F.col("initial_rows") == F.col("final_rows")) \
        & (F.col("final_rows") == F.col("report_total"))
    return out.withColumn("ok", ok)


def reconcile_lake(spark: SparkSession, lake: Lake) -> DataFrame:
    """Reconcile the layer tables and the report table of a lake."""
    return reconcile_layers(spark.table(lake.table("raw")), spark.table(lake.table("initial")),
                            spark.table(lake.table("final")), spark.table(lake.report_table))
