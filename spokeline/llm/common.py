"""What the text operators share: reading texts, small Arrow slices and model files."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.session import ship_package

SLICE_ROWS = 256


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``tables_dir``, read through Spark only; tasks get this package."""
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Only the id and the whole text, a null text as the empty one; tasks get this package."""
    ship_package(docs.sparkSession)
    return docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"))


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of few rows, so that Python holds few texts at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def file_bytes(spark: SparkSession, path: str) -> bytes:
    """A small model file's content, read on the driver: tasks get the bytes, not the path."""
    if "://" not in path:
        with open(path, "rb") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])

