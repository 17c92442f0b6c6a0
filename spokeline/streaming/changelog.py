"""An idempotent micro-batch changelog on shared storage.

``foreachBatch`` writes each micro-batch's rows to ``<path>/batch_id=<n>``
with overwrite, so a batch replayed after a restart replaces its own
earlier attempt instead of adding to it. Readers fold the log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function appending each micro-batch (optionally transformed) to the log."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The changelog rows with their ``batch_id``; ``schema`` names the row columns."""
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(path)


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row written by the newest micro-batch (running aggregates in update mode).

    A two-phase aggregate: each key has at most one row per micro-batch.
    """
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    folded = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return folded.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def start_empty(spark: SparkSession, path: str, schema: str) -> None:
    """Create an empty log so that it can be read before the first micro-batch."""
    spark.createDataFrame([], f"{schema}, batch_id bigint").write.mode("append").partitionBy("batch_id").parquet(path)
