"""The ledger as an append-only Parquet log, folded on read.

Registrations and stage completions are appended as rows; reading folds
them per day: the window of the day's first registration and each flag set
once any row set it. Appends never rewrite earlier rows, so flags can only
go from unset to set and a crashed writer leaves at most an uncommitted
file behind. One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from spokeline.schema import LEDGER_COLUMNS, LEDGER_SCHEMA, STAGES

LOG_SCHEMA = T.StructType(LEDGER_SCHEMA.fields + [T.StructField("logged_at", T.TimestampType())])


class LedgerLog:
    """An append-only ledger at ``path`` on shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _append(self, rows: DataFrame) -> None:
        (rows.select(*LEDGER_COLUMNS).withColumn("logged_at", F.current_timestamp())
         .coalesce(1).write.parquet(f"{self.path}/{uuid.uuid4().hex}"))

    def initialise(self, entries: DataFrame) -> None:
        """Start the log from existing ledger rows (an empty frame gives an empty ledger)."""
        self._append(entries)

    def read(self) -> DataFrame:
        """The folded ledger: one row per day."""
        log = self.spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(self.path)
        registered_at = F.when(F.col("window_start").isNotNull(), F.struct("logged_at", "window_start", "window_end"))
        return (log.groupBy("batch_date")
                .agg(F.min_by(F.struct("window_start", "window_end"), registered_at).alias("w"),
                     *[F.bool_or(flag).alias(flag) for _, flag in STAGES])
                .select("batch_date", "w.window_start", "w.window_end",
                        *[flag for _, flag in STAGES]))

    def register(self, entries: DataFrame) -> None:
        """Append entries (one per day) for days not yet in the ledger."""
        known = F.broadcast(self.read().select("batch_date"))
        self._append(entries.select(*LEDGER_COLUMNS).join(known, "batch_date", "left_anti"))

    def mark(self, days: DataFrame, *stages: str) -> None:
        """Append completions of ``stages`` for ``days`` (``batch_date`` rows) known to the ledger."""
        flags = {dict(STAGES)[stage] for stage in stages}
        known = days.select("batch_date").distinct().join(
            F.broadcast(self.read().select("batch_date")), "batch_date", "left_semi")
        self._append(known.select(
            "batch_date", F.lit(None).cast("bigint").alias("window_start"),
            F.lit(None).cast("bigint").alias("window_end"),
            *[F.lit(f in flags).alias(f) for _, f in STAGES]))

    def append_marks(self, marks: DataFrame) -> None:
        """Append logged stage marks (``batch_date, stage`` rows) for days known to the ledger."""
        known = marks.join(F.broadcast(self.read().select("batch_date")), "batch_date", "left_semi")
        self._append(known.select(
            "batch_date", F.lit(None).cast("bigint").alias("window_start"),
            F.lit(None).cast("bigint").alias("window_end"),
            *[(F.col("stage") == stage).alias(flag) for stage, flag in STAGES]))
