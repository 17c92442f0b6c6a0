"""Layer tables, snapshots and the latest table on shared storage.

A :class:`Lake` names one deployment: a root folder on shared storage and a
namespace prefix. Layer tables (raw, initial, final) are Parquet tables
partitioned by ``year, month, day`` text; the daily report is partitioned
the same way. Writes replace whole day partitions, so a rerun never
doubles a day, and replacing the latest table is atomic: a new version is
written to its own folder and the table is then pointed at it.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, functions as F, types as T

from spokeline.functions.timefmt import date_from_parts
from spokeline.schema import LANDED_LINE_SCHEMA, PARTITION_COLUMNS, RECORD_SCHEMA
from spokeline.session import fresh_dir, fresh_prefix, remember_folder
from spokeline.sources.landing import replace_days

LAYERS = ("raw", "initial", "final")


@dataclass(frozen=True)
class Lake:
    """Where one deployment keeps its data: a shared ``root`` and a catalog ``prefix``."""

    root: str
    prefix: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Lake":
        """A new lake under the session's shared folder, with a unique prefix."""
        return cls(fresh_dir(spark, name), fresh_prefix(name))

    def database(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def table(self, layer: str) -> str:
        return f"{self.database(layer)}.incidents_{layer}"

    def table_path(self, layer: str) -> str:
        return f"{self.root}/warehouse/{layer}/incidents_{layer}"

    def snapshot_path(self, layer: str) -> str:
        return f"{self.root}/snapshots/{layer}"

    @property
    def report_table(self) -> str:
        return f"{self.database('final')}.incident_reports"

    @property
    def report_path(self) -> str:
        return f"{self.root}/warehouse/final/incident_reports"

    @property
    def latest_table(self) -> str:
        return f"{self.database('final')}.incidents_latest"

    @property
    def latest_path(self) -> str:
        return f"{self.root}/warehouse/final/incidents_latest"

    @property
    def landing_path(self) -> str:
        return f"{self.root}/landing"

    @property
    def staging_path(self) -> str:
        return f"{self.root}/staging"

    @property
    def raw_zone_path(self) -> str:
        return f"{self.root}/raw_zone"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/ledger"

    @property
    def checkpoint_path(self) -> str:
        return f"{self.root}/checkpoints"


def create_namespaces(spark: SparkSession, lake: Lake) -> None:
    """Create the raw, initial and final namespaces if absent."""
    for layer in LAYERS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {lake.database(layer)} "
                  f"LOCATION '{lake.root}/warehouse/{layer}'")


@contextlib.contextmanager
def dynamic_overwrite(spark: SparkSession):
    """Within the block, overwriting a partitioned table replaces only the partitions written.

    ``insertInto`` ignores the per-write option, so the session setting is
    switched for the block and restored afterwards.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    old = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, old)


def declare_table(spark: SparkSession, name: str, path: str, schema: T.StructType) -> None:
    """Declare an empty day-partitioned table over ``path``.

    The folder may hold files, as after a first load that was stopped; they
    are not part of the table until their days are written or recovered.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet "
              f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION '{path}'")


def create_partitioned_table(spark: SparkSession, name: str, path: str, df: DataFrame) -> bool:
    """Create a day-partitioned table from ``df`` on its first load; False when it already exists."""
    if spark.catalog.tableExists(name):
        return False
    write_days(spark, name, path, df)
    return True


def table_days(spark: SparkSession, name: str) -> set[dt.date]:
    """Batch days that have a partition in a day-partitioned table (empty when it does not exist)."""
    if not spark.catalog.tableExists(name):
        return set()
    days = set()
    for row in spark.sql(f"SHOW PARTITIONS {name}").collect():
        kv = dict(p.split("=", 1) for p in row[0].split("/"))
        days.add(dt.date(int(kv["year"]), int(kv["month"]), int(kv["day"])))
    return days


def write_days(spark: SparkSession, name: str, path: str, df: DataFrame, replace: bool = True,
               days: Collection[dt.date] = ()) -> str:
    """Write ``df`` into a day-partitioned table, creating it on first load.

    The table is looked up in the catalog first. Existing tables get the
    rows appended, or (``replace``) each day present in ``df`` replaced
    whole; the catalog learns the new partitions in the same write. ``days``
    names days that are replaced even if ``df`` has no rows for them: they
    end empty. Returns ``created``, ``replaced`` or ``appended``.
    """
    created = not spark.catalog.tableExists(name)
    if created:
        declare_table(spark, name, path, df.schema)
    ordered = df.select(*spark.table(name).columns)
    if not (created or replace):
        ordered.write.insertInto(name)
        return "appended"
    written = Observation()
    with dynamic_overwrite(spark):
        (ordered.observe(written, F.collect_set(F.concat_ws("-", *PARTITION_COLUMNS)).alias("days"))
         .write.insertInto(name, overwrite=True))
    absent = {day for day in days if day.isoformat() not in written.get["days"]}
    if absent:
        empty_days(spark, name, [tuple(day.isoformat().split("-")) for day in sorted(absent & table_days(spark, name))])
    return "created" if created else "replaced"


def write_layer(spark: SparkSession, lake: Lake, layer: str, df: DataFrame, replace: bool = True,
                days: Collection[dt.date] = ()) -> str:
    """Write one layer's rows, replacing (default) or appending their day partitions."""
    return write_days(spark, lake.table(layer), lake.table_path(layer), df, replace, days)


def empty_days(spark: SparkSession, name: str, days: list[tuple[str, str, str]]) -> None:
    """Leave the named ``(year, month, day)`` partitions of a table with no rows."""
    table = spark.table(name)
    data_cols = [f for f in table.schema.fields if f.name not in PARTITION_COLUMNS]
    empty = spark.createDataFrame([], T.StructType(data_cols))
    view = f"_spokeline_empty_{uuid.uuid4().hex[:8]}"
    empty.createOrReplaceTempView(view)
    try:
        for y, m, d in days:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (year='{y}', month='{m}', day='{d}') "
                      f"SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def append_by_path(df: DataFrame, path: str) -> None:
    """Append day partitions straight into a table's folder, bypassing the catalog."""
    df.write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(path)


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Register in the catalog every partition found in the table's folder."""
    spark.catalog.recoverPartitions(name)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a day-partitioned Parquet folder by path, keeping partition values as text.

    ``schema`` lists the data columns; ``year``, ``month``, ``day`` are added as strings,
    so '03' stays '03'. Filters on them prune partitions.
    """
    full = T.StructType([f for f in schema.fields if f.name not in PARTITION_COLUMNS]
                        + [T.StructField(c, T.StringType()) for c in PARTITION_COLUMNS])
    return spark.read.schema(full).parquet(path)


def write_snapshot(layer_rows: DataFrame, path: str, days: Collection[dt.date] = ()) -> None:
    """Write each batch day's rows as JSON under ``batch_date=<day>``, replacing only those and the named days.

    Each record holds the whole row, ``year``, ``month`` and ``day`` included.
    Spark's JSON writer leaves out null-valued fields.
    """
    replace_days(layer_rows.withColumn("batch_date", date_from_parts()), path, "json", days)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Snapshot objects read back as text: ``batch_date, record``."""
    return (spark.read.schema("value string, batch_date date").text(path)
            .select("batch_date", F.col("value").alias("record")))


def replace_table(spark: SparkSession, name: str, path: str, df: DataFrame) -> str:
    """Replace an unpartitioned table's whole content atomically.

    The new rows go to a fresh version folder under ``path``; only after
    that write commits is the table (re)pointed at it, so readers see the old
    or the new content, never a partial one. The table may be read while it
    is replaced. Returns the new version folder.
    """
    version = remember_folder(f"{path}/v-{uuid.uuid4().hex[:12]}")
    df.write.parquet(version)
    (spark.createDataFrame([(version,)], "version string").withColumn("committed_at", F.current_timestamp())
     .write.mode("append").parquet(f"{path}/{VERSION_LOG}"))
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=version, source="parquet")
    return version


# Folder (ignored by Parquet readers) listing committed versions of a replaced table.
VERSION_LOG = "_versions"


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """All committed version folders of a table replaced by :func:`replace_table`, oldest first."""
    try:
        log = spark.read.schema("version string, committed_at timestamp").parquet(f"{path}/{VERSION_LOG}")
        return [row["version"] for row in log.orderBy("committed_at").collect()]
    except AnalysisException:
        return []


def current_version(spark: SparkSession, path: str) -> str | None:
    """The newest committed version folder of a table replaced by :func:`replace_table`."""
    return (committed_versions(spark, path) or [None])[-1]


def write_report(spark: SparkSession, lake: Lake, report: DataFrame, days: Collection[dt.date] = ()) -> str:
    """Store daily report rows, replacing the reported days and the named ones."""
    # Report rows are few per day: gather each day's rows into one task, one file per day.
    rows = report.select("type", "count", *PARTITION_COLUMNS).repartition(*PARTITION_COLUMNS)
    return write_days(spark, lake.report_table, lake.report_path, rows, days=days)


def _layer_schemas() -> dict[str, T.StructType]:
    def strings(names):
        return [T.StructField(n, T.StringType()) for n in names]

    record = list(RECORD_SCHEMA.fields)
    raw = T.StructType([T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType()),
                        T.StructField("payload", T.StringType()), T.StructField("corrupt", T.BooleanType()),
                        *record, *strings(PARTITION_COLUMNS)])
    by_name = {f.name: f for f in record}
    initial = T.StructType([by_name[c] for c in ("id", "type", "title", "description", "location_type",
                                                 "location_description")]
                           + [T.StructField("image_url", T.StringType()), by_name["occurred_at"],
                              by_name["updated_at"], by_name["type_properties"], *strings(PARTITION_COLUMNS)])
    final = T.StructType([T.StructField("id", T.LongType())] + strings(
        ["type", "title", "description", "location_description", "image_url", "occurred_at",
         "updated_at", *PARTITION_COLUMNS]))
    report = T.StructType(strings(["type"]) + [T.StructField("count", T.LongType())] + strings(PARTITION_COLUMNS))
    return {"raw": raw, "initial": initial, "final": final, "report": report}


def attach_tables(spark: SparkSession, lake: Lake) -> list[str]:
    """Register a lake's tables found on storage in this session's catalog (after a restart).

    Layer and report tables get their declared schemas (partition values as
    text) and their partitions recovered; the latest table points at its
    newest committed version. Tables already in the catalog are left alone.
    Returns the names registered.
    """
    create_namespaces(spark, lake)
    schemas = _layer_schemas()
    targets = [(lake.table(layer), lake.table_path(layer), schemas[layer]) for layer in LAYERS]
    targets.append((lake.report_table, lake.report_path, schemas["report"]))
    attached = []
    for name, path, schema in targets:
        if spark.catalog.tableExists(name):
            continue
        try:
            spark.read.schema(schema).parquet(path).limit(0).collect()
        except AnalysisException:
            continue
        declare_table(spark, name, path, schema)
        recover_partitions(spark, name)
        attached.append(name)
    version = current_version(spark, lake.latest_path)
    if version and not spark.catalog.tableExists(lake.latest_table):
        spark.catalog.createTable(lake.latest_table, path=version, source="parquet")
        attached.append(lake.latest_table)
    return attached


def create_zones(spark: SparkSession, lake: Lake) -> None:
    """Create the (empty) landing and raw zones so that readers find them."""
    empty_text = spark.createDataFrame([], "value string, batch_date date")
    empty_text.write.mode("append").partitionBy("batch_date").text(lake.landing_path)
    empty_lines = spark.createDataFrame([], LANDED_LINE_SCHEMA)
    empty_lines.write.mode("append").partitionBy("batch_date").parquet(lake.raw_zone_path)


def fresh_lake(spark: SparkSession, name: str, zones: bool = False) -> Lake:
    """A new lake with its namespaces (and, when asked, its empty landing and raw zones) created."""
    lake = Lake(fresh_dir(spark, name), fresh_prefix(name))
    create_namespaces(spark, lake)
    if zones:
        create_zones(spark, lake)
    return lake
