"""Merge small files of the layer tables and remove superseded copies of the latest table.

A day's files are merged in steps between which the table always reads the
same rows: the merged rows are written to a folder of their own, the table's
day is pointed there, the day's own folder is written anew from it, and the
day is pointed back. A log names each such folder before the first day moves,
so what a stopped run left undone is finished by the next one.

Only folders that the running application made itself are removed. Whatever
else is superseded is returned by name for the storage's owner to remove.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from spokeline.plans.refine import WriteHook
from spokeline.schema import PARTITION_COLUMNS
from spokeline.session import made_folders, remember_folder, remove_made_folder
from spokeline.sources import layers as LY

FILE_BYTES = 256 * 2**20
LOG_SCHEMA = "layer string, folder string, finished boolean"


def _log(spark: SparkSession, lake: LY.Lake, layer: str, folder: str, finished: bool) -> None:
    spark.createDataFrame([(layer, folder, finished)], LOG_SCHEMA).write.mode("append").parquet(f"{lake.root}/compaction/log")


def _unfinished(spark: SparkSession, lake: LY.Lake) -> list[tuple[str, str]]:
    """Layers and folders of merges that began to move days and did not end."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{lake.root}/compaction/log")
        return [(row.layer, row.folder) for row in log.groupBy("layer", "folder").agg(F.bool_or("finished").alias("f")).where("not f").collect()]
    except AnalysisException:
        return []


def crowded_days(table: DataFrame, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Days kept in more files than their size needs: ``year, month, day, files`` with the number they need."""
    files = (table.select(*PARTITION_COLUMNS, "_metadata.file_path", "_metadata.file_size").distinct()
             .groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("n"), F.sum("file_size").alias("bytes")))
    needed = F.ceil(F.col("bytes") / file_bytes)
    return files.where(F.col("n") > needed).select(*PARTITION_COLUMNS, needed.cast("int").alias("files"))


def _in_several_files(table: DataFrame) -> bool:
    """Whether any folder of the table holds more than one file, told from the files' names without reading rows."""
    files = table.inputFiles()
    return len(set(map(os.path.dirname, files))) < len(files)


def _written_days(merged: DataFrame) -> list[dict[str, str]]:
    """The days that have files in a folder written by day, told from the files' names."""
    keys = "/".join(f"{column}=([^/]+)" for column in PARTITION_COLUMNS)
    found = {re.search(f"/{keys}/[^/]+$", path).groups() for path in merged.inputFiles()}
    return [dict(zip(PARTITION_COLUMNS, day)) for day in sorted(found)]


def _point_days(spark: SparkSession, name: str, days: list, folder: str) -> None:
    for day in days:
        keys = [(column, day[column]) for column in PARTITION_COLUMNS]
        spark.sql(f"ALTER TABLE {name} PARTITION ({', '.join(f'{k}={v!r}' for k, v in keys)}) "
                  f"SET LOCATION '{'/'.join([folder, *(f'{k}={v}' for k, v in keys)])}'")
    spark.catalog.refreshTable(name)


def _write(rows: DataFrame, path: str, *together: Column | str) -> None:
    """Write rows by day, replacing those days; rows that agree in ``together`` share a file."""
    (rows.repartition(*PARTITION_COLUMNS, *together).drop("_file").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITION_COLUMNS).parquet(path))


def _move_in(spark: SparkSession, lake: LY.Lake, layer: str, folder: str, hook: WriteHook) -> None:
    """Replace the files of the days in ``folder`` by the merged ones, then note that it is done."""
    name, path = lake.table(layer), lake.table_path(layer)
    merged = LY.read_partitioned(spark, folder, spark.table(name).schema)
    days = _written_days(merged)
    _point_days(spark, name, days, folder)
    hook("pointed")
    _write(merged.withColumn("_file", F.col("_metadata.file_path")), path, "_file")
    hook("rewritten")
    _point_days(spark, name, days, path)
    hook("pointed_back")
    _log(spark, lake, layer, folder, True)


def merge_small_files(spark: SparkSession, lake: LY.Lake, layer: str, file_bytes: int = FILE_BYTES,
                      on_write: WriteHook | None = None) -> list[str]:
    """Merge the files of every crowded day of a layer; returns superseded folders that were left in place.

    Nothing else may write to the layer meanwhile. A second run finds nothing to do.
    """
    hook = on_write or (lambda name: None)
    name, left = lake.table(layer), []
    for earlier, folder in _unfinished(spark, lake):
        _move_in(spark, lake, earlier, folder, hook)
        left += [] if remove_made_folder(spark, folder) else [folder]
    table = spark.table(name)
    days = crowded_days(table, file_bytes).dropna().collect() if _in_several_files(table) else []
    if not days:
        return left
    crowded = spark.createDataFrame(days, "year string, month string, day string, files int")
    # Named days let the scan leave out the files of all others.
    rows = table.where(F.concat_ws("-", *PARTITION_COLUMNS).isin(["-".join(day[:3]) for day in days]))
    folder = remember_folder(f"{lake.root}/compaction/{layer}-{uuid.uuid4().hex[:12]}")
    part = F.pmod(F.xxhash64(*table.columns), F.col("files"))
    _write(rows.join(F.broadcast(crowded), PARTITION_COLUMNS).withColumn("_file", part).drop("files"), folder, "_file")
    hook("merged")
    _log(spark, lake, layer, folder, False)
    hook("logged")
    _move_in(spark, lake, layer, folder, hook)
    remove_made_folder(spark, folder)
    return left


def remove_superseded(spark: SparkSession, lake: LY.Lake) -> list[str]:
    """Remove every copy of the latest table but the current one; returns the copies left in place.

    Jobs that still read an older copy must have ended.
    """
    kept = {LY.current_version(spark, lake.latest_path)}
    if spark.catalog.tableExists(lake.latest_table):
        # A run stopped while replacing the table may have left it at the copy before the newest.
        about = spark.sql(f"DESCRIBE TABLE EXTENDED {lake.latest_table}").where("col_name = 'Location'").first()
        kept.add(f"{lake.latest_path}/{about['data_type'].rsplit('/', 1)[-1]}")
    made = {folder for folder in made_folders() if folder.startswith(f"{lake.latest_path}/")}
    old = sorted((set(LY.committed_versions(spark, lake.latest_path)) | made) - kept)
    return [folder for folder in old if not remove_made_folder(spark, folder)]
