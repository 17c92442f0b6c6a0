"""Session helpers: UTC time, input tables and shared scratch locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, and read JSON objects that repeat a key by its last value."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    use_utc(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without one gets a fresh folder of its own, which
    then also becomes its checkpoint folder; a cluster session must name a
    shared folder, since executors on other hosts cannot see a local one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is unset; set it to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="spokeline-")
    sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def fresh_prefix(name: str) -> str:
    """A unique, catalog-safe namespace prefix for one run of a job."""
    return f"{name}_{uuid.uuid4().hex[:10]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy per-row work, when the scan yields too few splits.

    A Parquet file with one large row group is read by one task; JSON parsing
    of such input would then run on one core. On a real dataset of many
    files the scan already has enough splits and this returns ``df``
    unchanged, so no shuffle is added. Streaming frames are returned as
    they are.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


_MADE: set[str] = set()
_REMOVED: set[str] = set()


def remember_folder(path: str) -> str:
    """Note that this application is about to make the folder ``path``, which must be new; returns it."""
    _MADE.add(path)
    return path


def made_folders() -> set[str]:
    """Folders that this application made and did not remove."""
    return _MADE - _REMOVED


def remove_made_folder(spark: SparkSession, path: str) -> bool:
    """Remove a folder if this application made it; False for any other folder, which stays."""
    if path not in _MADE:
        return False
    if path not in _REMOVED:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        _REMOVED.add(path)
    return True


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers (once per application).

    Python code that runs inside tasks is loaded there by module name. The
    package is zipped on the driver and handed out with ``addPyFile``, as one
    would with ``--py-files``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="spokeline-"), "spokeline.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
