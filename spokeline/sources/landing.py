"""The landing zone: one folder of JSON-lines text files per batch day.

Writes replace whole days (``batch_date=<day>`` folders), so landing a day
again gives the same lines, not twice as many.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import re
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F, types as T

from spokeline.schema import LANDED_LINE_SCHEMA
from spokeline.session import spread


def encode_record(df: DataFrame, fields: list[str]) -> DataFrame:
    """Each row as one JSON object text ``json`` holding ``fields``, null fields written as null."""
    return spread(df).select("*", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("json"))


# Files that one task keeps open at a time when it writes by day.
OPEN_DAYS = 400


@contextlib.contextmanager
def open_days(spark: SparkSession):
    """Within the block, a task keeps a file open per day that it writes instead of sorting its rows by day.

    Sorting holds all of a task's rows in memory, while an open text file
    needs only a small buffer. An open Parquet file buffers encoded rows,
    which suits tasks that read one split each.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    old = spark.conf.get(key)
    spark.conf.set(key, str(OPEN_DAYS))
    try:
        yield
    finally:
        spark.conf.set(key, old)


def replace_days(rows: DataFrame, path: str, source: str, days: Collection[dt.date] = ()) -> None:
    """Write ``rows`` under ``path/batch_date=<day>``, replacing each of their days whole.

    ``days`` names further days that are replaced: those without rows end
    empty. The days written are observed during the write, not counted first.
    """
    written = Observation()
    with contextlib.nullcontext() if source == "parquet" else open_days(rows.sparkSession):
        (rows.observe(written, F.collect_set("batch_date").alias("days"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_date").format(source).save(path))
    absent = set(days) - set(written.get["days"])
    if absent:
        nothing = rows.sparkSession.createDataFrame(
            [], T.StructType([f for f in rows.schema.fields if f.name != "batch_date"]))
        for day in sorted(absent):
            nothing.write.mode("overwrite").format(source).save(f"{path}/batch_date={day}")


def land_lines(lines: DataFrame, path: str, line_col: str = "line", days: Collection[dt.date] = ()) -> None:
    """Write ``batch_date, line`` rows as text under ``path/batch_date=<day>``, replacing those and the named days."""
    replace_days(lines.select("batch_date", F.col(line_col).alias("value")), path, "text", days)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Landing text read back: ``batch_date, line``."""
    return (spark.read.schema("value string, batch_date date").text(path)
            .select("batch_date", F.col("value").alias("line")))


def stage_lines(lines: DataFrame, path: str, days: Collection[dt.date] = ()) -> None:
    """Write staged lines keeping file and line number, replacing their days and the named ones."""
    replace_days(lines.select(*[f.name for f in LANDED_LINE_SCHEMA.fields]), path, "parquet", days)


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """Staged or promoted lines read back: ``batch_date, file_path, line_no, line``."""
    return spark.read.schema(LANDED_LINE_SCHEMA).parquet(path).select(
        "batch_date", "file_path", "line_no", "line")


def stored_days(*zones: DataFrame) -> set[dt.date]:
    """Batch days that have a folder in the given zones, days landed without lines included."""
    found = {day for zone in zones for path in zone.inputFiles() for day in re.findall(r"/batch_date=(\d{4}-\d\d-\d\d)/", path)}
    return set(map(dt.date.fromisoformat, found))


def read_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """Landing text as line rows: ``batch_date, file_path, line_no (null), line``.

    The text reader keeps no line numbers, so ``line_no`` is null here.
    """
    text = spark.read.schema("value string, batch_date date").text(path)
    return text.select("batch_date", F.col("_metadata.file_path").alias("file_path"),
                       F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line"))


def read_landing_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Landing files read with Spark's JSON schema inference, for exploring a day's fields.

    Inference runs per read and follows whatever the files hold (a day
    without any ``media`` object infers no struct for it), so jobs use the
    declared schema instead; this reader is for looking at new or drifting data.
    """
    return spark.read.json(path)
