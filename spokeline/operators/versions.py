"""Version semantics: each incident id is versioned by ``updated_at``.

Rules kept throughout:

* null ids form one group;
* a null ``updated_at`` loses to any time, and when every time of a group is
  null all of its rows stay;
* ties survive: every row at the newest time stays, exact repeats included.

Skew: one id may hold a large share of all rows. No operator here sends all
rows of an id to one task. Per-id maxima are two-phase aggregates, and rows
are matched back on the pair ``(id, updated_at)``, so a hot id's rows spread
over partitions by their times. Ordered work (ranks, next versions) runs on
the distinct versions only, split into value buckets per id (see
:func:`version_index`). Attaching a per-id value to that id's versions is an
equi-join on the id against one row per id, which adaptive execution splits
when one id's partition is skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from spokeline.schema import LATEST_COLUMNS
from spokeline.session import read_table


def _pair_match(key: str, version: str, k: str, v: str) -> Column:
    # Null-safe equality on both columns: null ids match null ids, and a null
    # newest time matches null row times (the all-null group).
    return F.col(key).eqNullSafe(F.col(k)) & F.col(version).eqNullSafe(F.col(v))


def newest_per_key(df: DataFrame, key: str = "id", version: str = "updated_at") -> DataFrame:
    """One row per key (null one group): ``_k`` and its greatest non-null ``_newest``."""
    return df.groupBy(F.col(key).alias("_k")).agg(F.max(version).alias("_newest"))


def latest_rows(df: DataFrame, key: str = "id", version: str = "updated_at") -> DataFrame:
    """Every row holding its key's newest version, ties and repeats kept; all columns of ``df``."""
    newest = newest_per_key(df, key, version)
    return df.join(newest, _pair_match(key, version, "_k", "_newest"), "left_semi")


# Keys are hashed into this many slots, and one bit tells whether any key fell into a slot: 16 MB for any number of keys.
KEY_SLOTS = 2**27


def mark_possible(df: DataFrame, columns: list[str], keys: DataFrame) -> DataFrame:
    """``df`` with ``_possible``: false only for rows whose ``columns`` equal no row of ``keys`` (nulls are equal).

    The keys reach every task as a bitmap of bounded size, so that rows that
    need no comparison can be told apart before a join shuffles the others.
    ``keys`` has columns of the same types in the same order.
    """
    slot = F.pmod(F.xxhash64(*keys.columns), F.lit(KEY_SLOTS))
    bits = (keys.select(slot.alias("_slot")).groupBy(F.bitmap_bucket_number("_slot").alias("_block"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_slot")).alias("_bits")))
    placed = df.withColumn("_slot", F.pmod(F.xxhash64(*columns), F.lit(KEY_SLOTS)))
    at = F.bitmap_bit_position("_slot")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return (placed.join(F.broadcast(bits), F.bitmap_bucket_number("_slot") == F.col("_block"), "left")
            .select(*df.columns, is_set.alias("_possible")))


def with_image_url(df: DataFrame) -> DataFrame:
    """Lift ``media.image_url`` to a top-level ``image_url`` when rows still carry ``media``."""
    if "image_url" in df.columns:
        return df
    return df.withColumn("image_url", F.col("media.image_url"))


def latest_records(df: DataFrame) -> DataFrame:
    """The latest table: newest rows per id over all history, in the latest-table columns.

    Most of history is superseded; those rows are left out before the join
    that finds the newest ones, so that they are not shuffled.
    """
    rows = with_image_url(df).select(*LATEST_COLUMNS)
    newest = newest_per_key(rows)
    possible = mark_possible(rows, ["id", "updated_at"], newest).where("_possible").drop("_possible")
    return possible.join(newest, _pair_match("id", "updated_at", "_k", "_newest"), "left_semi")


def latest_as_of(df: DataFrame, as_of: str) -> DataFrame:
    """The latest table as it stood after batch day ``as_of`` was loaded."""
    return latest_records(df.where(F.col("batch_date") <= F.to_date(F.lit(as_of))))


def merge_latest(latest: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Fold new rows into a latest table: latest(A + B) == latest(latest(A) + B).

    Only ids that occur among the new rows are compared; the rows of all
    other ids pass on without a shuffle.
    """
    new_rows = new_rows.select(*latest.columns)
    new_ids = new_rows.select(F.col("id").cast(latest.schema["id"].dataType))
    marked = mark_possible(latest, ["id"], new_ids)
    compared = marked.where("_possible").drop("_possible").unionByName(new_rows)
    return marked.where("not _possible").drop("_possible").unionByName(latest_rows(compared))


def latest_changes(df: DataFrame, from_day: str, to_day: str | None = None) -> DataFrame:
    """What changed in the latest table between two loads: distinct rows with ``change``, copies to add or (negative) remove.

    ``to_day`` defaults to the last batch day. Applying the changes to the
    table as of ``from_day`` gives exactly the table as of ``to_day``.
    """
    sides = [(latest_as_of(df, from_day), -1), (latest_as_of(df, to_day) if to_day else latest_records(df), 1)]
    before, after = (side.withColumn("change", F.lit(n)) for side, n in sides)
    return before.unionByName(after).groupBy(*LATEST_COLUMNS).agg(F.sum("change").alias("change")).where("change <> 0")


def renew_latest(latest: DataFrame, history: DataFrame, replaced: Column) -> DataFrame:
    """The latest table after some batch days of ``history`` were replaced; ``replaced`` is true for rows of those days.

    Only ids that had a newest row in those days can fall back to an older
    one, so only they are looked up in all of history. Every other id keeps
    its rows unless the replaced days hold newer ones.
    """
    lost = latest.where(replaced).select(F.col("id").alias("_k")).distinct()
    is_lost = F.col("id").eqNullSafe(F.col("_k"))
    history = history.select(*latest.columns)
    return latest_rows(latest.join(lost, is_lost, "left_anti")
                       .unionByName(history.where(replaced).join(lost, is_lost, "left_anti"))
                       .unionByName(history.join(lost, is_lost, "left_semi")))


# Each id's version range is split into at most this many value buckets, so that
# ordered work (ranks, next versions) runs per (id, bucket), never per whole id.
VERSION_BUCKETS = 4096


def version_index(df: DataFrame, key: str = "id", version: str = "updated_at",
                  buckets: int = VERSION_BUCKETS) -> DataFrame:
    """One row per distinct ``(key, version)``: its row count, dense rank and neighbours.

    ``rank`` is the dense rank by version descending with nulls last;
    ``newest`` is the key's greatest non-null version; ``next_version`` the
    next greater non-null version of the key.

    A hot key is split: its versions fall into at most ``buckets`` equal-width
    value ranges; ranks and neighbours are computed inside each
    ``(key, bucket)`` and offset by the counts of the higher buckets, whose
    per-key prefix sums see at most ``buckets + 1`` rows. Bucket bounds come
    from per-key minimum and maximum, so the split is deterministic.
    """
    pairs = df.groupBy(key, version).agg(F.count(F.lit(1)).alias("rows"))
    stats = pairs.groupBy(F.col(key).alias("_k")).agg(
        F.min(version).alias("_lo"), F.max(version).alias("newest"))
    width = F.expr(f"((newest - _lo) div {buckets}) + 1")
    bucket = F.when(F.col(version).isNull(), F.lit(-1).cast("bigint")).otherwise(
        F.expr(f"({version} - _lo)") / width).cast("bigint")
    placed = (pairs.join(stats, F.col(key).eqNullSafe(F.col("_k")))
              .select(key, version, "rows", "newest", F.floor(bucket).alias("_b")))
    in_bucket = Window.partitionBy(key, "_b").orderBy(F.col(version).desc_nulls_last())
    local = placed.select("*", F.row_number().over(in_bucket).alias("_local"),
                          F.lag(version).over(in_bucket).alias("_next_here"))
    hist = placed.groupBy(F.col(key).alias("_k"), F.col("_b").alias("_hb")).agg(
        F.count(F.lit(1)).alias("_c"), F.min(version).alias("_bmin"))
    higher_first = Window.partitionBy("_k").orderBy(F.col("_hb").desc())
    offsets = hist.select(
        "_k", "_hb",
        F.coalesce(F.sum("_c").over(higher_first.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_above"),
        F.lag("_bmin").over(higher_first).alias("_next_above"))
    same = F.col(key).eqNullSafe(F.col("_k")) & (F.col("_b") == F.col("_hb"))
    return local.join(offsets, same).select(
        key, version, "rows",
        (F.col("_above") + F.col("_local")).cast("bigint").alias("rank"),
        "newest",
        F.when(F.col(version).isNotNull(), F.coalesce("_next_here", "_next_above")).alias("next_version"))


def _attach_index(df: DataFrame, index: DataFrame, key: str, version: str, cols: list[str]) -> DataFrame:
    idx = index.select(F.col(key).alias("_k"), F.col(version).alias("_v"), *cols)
    return df.join(idx, _pair_match(key, version, "_k", "_v"), "inner").drop("_k", "_v")


def rank_versions(df: DataFrame, key: str = "id", version: str = "updated_at") -> DataFrame:
    """Every row with the dense rank of its version within its key (newest first, nulls last)."""
    return _attach_index(df, version_index(df, key, version), key, version, ["rank"])


def superseded_versions(df: DataFrame, key: str = "id", version: str = "updated_at") -> DataFrame:
    """Rows the latest table drops, with the newer time that replaced them."""
    rows = _attach_index(df, version_index(df, key, version), key, version, ["newest"])
    dropped = F.col("newest").isNotNull() & (F.col(version).isNull() | (F.col(version) < F.col("newest")))
    return rows.where(dropped)


def version_history(df: DataFrame, key: str = "id", version: str = "updated_at") -> DataFrame:
    """Validity intervals of each id's versions: from one update to the next newer one."""
    known = df.where(F.col(key).isNotNull() & F.col(version).isNotNull())
    idx = version_index(known, key, version)
    return idx.select(
        F.col(key).alias("id"), F.col(version).alias("valid_from"),
        F.col("next_version").alias("valid_to"),
        F.col("next_version").isNull().alias("is_current"), "rows")


def latest_ties(df: DataFrame, key: str = "id", version: str = "updated_at") -> DataFrame:
    """Ids whose latest version is ambiguous: several rows share the newest time."""
    kept = latest_rows(df, key, version)
    distinct_rows = kept.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (distinct_rows.groupBy(key)
            .agg(F.sum("_n").alias("kept_rows"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.max(version).alias("newest"))
            .where(F.col("kept_rows") > 1)
            .select(F.col(key).alias("id"), "kept_rows", "distinct_rows", "newest"))


def hot_incidents(df: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` ids with most delivered rows (null ids one group), ties by id, null last."""
    per_id = df.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("updated_at").alias("versions"),
        F.min("batch_date").alias("first_batch"),
        F.max("batch_date").alias("last_batch"))
    return per_id.orderBy(F.col("rows").desc(), F.col("id").asc_nulls_last()).limit(top)


def hourly_profile(latest: DataFrame) -> DataFrame:
    """Current versions by type and UTC hour of occurrence."""
    hour = (F.pmod(F.col("occurred_at"), F.lit(86400)) / 3600).cast("int")
    return (latest.where(F.col("occurred_at").isNotNull())
            .groupBy("type", hour.alias("hour")).agg(F.count(F.lit(1)).alias("count")))


def update_lag_stats(latest: DataFrame) -> DataFrame:
    """Seconds from occurrence to the current version, per type."""
    base = (latest.where(F.col("id").isNotNull() & F.col("occurred_at").isNotNull()
                         & F.col("updated_at").isNotNull())
            .select("id", "occurred_at", "updated_at", "type").distinct()
            .withColumn("lag", F.col("updated_at") - F.col("occurred_at")))
    return base.groupBy("type").agg(
        F.count(F.lit(1)).alias("incidents"), F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"), F.avg("lag").cast("double").alias("avg_lag"))


def _versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incident_versions")


def run_latest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every incident over all delivered rows."""
    return latest_records(_versions(spark, tables_dir))


def run_rank_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered row with its version rank."""
    return rank_versions(_versions(spark, tables_dir)).select(
        "id", "updated_at", "batch_date", "title", "rank")


def run_latest_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2025-03-15") -> DataFrame:
    """The latest table as it stood after ``as_of`` was loaded."""
    return latest_as_of(_versions(spark, tables_dir), as_of)


def run_latest_changes(spark: SparkSession, tables_dir: str, from_day: str = "2025-03-15") -> DataFrame:
    """Rows to add to and remove from a copy of the latest table that was taken after ``from_day``."""
    return latest_changes(_versions(spark, tables_dir), from_day)


def run_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of every incident version."""
    return version_history(_versions(spark, tables_dir))


def run_latest_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents whose newest version is tied."""
    return latest_ties(_versions(spark, tables_dir))


def run_superseded_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows replaced by a newer version."""
    return superseded_versions(_versions(spark, tables_dir)).select(
        "id", "updated_at", "batch_date", "newest")


def run_hot_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incidents with most delivered rows."""
    return hot_incidents(_versions(spark, tables_dir))


def run_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current versions by type and hour of occurrence."""
    return hourly_profile(latest_records(_versions(spark, tables_dir)))


def run_update_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update lag of current versions per type."""
    return update_lag_stats(latest_records(_versions(spark, tables_dir)))


# Reference SQL (DuckDB): the latest rows per id, null ids one group.
LATEST_RECORDS_SQL = """
WITH g AS (SELECT id, max(updated_at) AS newest FROM incident_versions GROUP BY id)
SELECT v.id, v.type, v.title, v.description, v.location_description,
       v.media.image_url AS image_url, v.occurred_at, v.updated_at, v.batch_date
FROM incident_versions v JOIN g ON v.id IS NOT DISTINCT FROM g.id
WHERE v.updated_at IS NOT DISTINCT FROM g.newest
"""

LATEST_AS_OF_SQL = """
WITH v AS (SELECT * FROM incident_versions WHERE batch_date <= DATE '2025-03-15'),
g AS (SELECT id, max(updated_at) AS newest FROM v GROUP BY id)
SELECT v.id, v.type, v.title, v.description, v.location_description,
       v.media.image_url AS image_url, v.occurred_at, v.updated_at, v.batch_date
FROM v JOIN g ON v.id IS NOT DISTINCT FROM g.id
WHERE v.updated_at IS NOT DISTINCT FROM g.newest
"""

LATEST_CHANGES_SQL = f"""
SELECT * FROM (SELECT COLUMNS(* EXCLUDE (n)), CAST(sum(n) AS BIGINT) AS change
               FROM (SELECT *, -1 AS n FROM ({LATEST_AS_OF_SQL}) UNION ALL SELECT *, 1 FROM ({LATEST_RECORDS_SQL})) GROUP BY ALL)
WHERE change <> 0
"""

RANK_VERSIONS_SQL = """
SELECT id, updated_at, batch_date, title,
       CAST(dense_rank() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) AS BIGINT) AS rank
FROM incident_versions
"""

SUPERSEDED_VERSIONS_SQL = """
SELECT id, updated_at, batch_date, newest FROM (
  SELECT id, updated_at, batch_date, max(updated_at) OVER (PARTITION BY id) AS newest
  FROM incident_versions)
WHERE newest IS NOT NULL AND (updated_at IS NULL OR updated_at < newest)
"""

VERSION_HISTORY_SQL = """
SELECT id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) IS NULL AS is_current,
       rows
FROM (SELECT id, updated_at, count(*) AS rows FROM incident_versions
      WHERE id IS NOT NULL AND updated_at IS NOT NULL GROUP BY id, updated_at)
"""

LATEST_TIES_SQL = """
WITH g AS (SELECT id, max(updated_at) AS newest FROM incident_versions GROUP BY id),
k AS (SELECT v.* FROM incident_versions v JOIN g ON v.id IS NOT DISTINCT FROM g.id
      WHERE v.updated_at IS NOT DISTINCT FROM g.newest),
d AS (SELECT id, updated_at, count(*) AS n FROM k
      GROUP BY batch_date, id, type, title, description, location_type,
               location_description, media, occurred_at, updated_at, type_properties)
SELECT id, CAST(sum(n) AS BIGINT) AS kept_rows, count(*) AS distinct_rows, max(updated_at) AS newest
FROM d GROUP BY id HAVING sum(n) > 1
"""

HOT_INCIDENTS_SQL = """
SELECT id, count(*) AS rows, count(DISTINCT updated_at) AS versions,
       min(batch_date) AS first_batch, max(batch_date) AS last_batch
FROM incident_versions GROUP BY id
ORDER BY rows DESC, id ASC NULLS LAST LIMIT 20
"""

HOURLY_PROFILE_SQL = f"""
WITH l AS ({LATEST_RECORDS_SQL})
SELECT type, CAST((occurred_at % 86400 + 86400) % 86400 // 3600 AS INTEGER) AS hour, count(*) AS count
FROM l WHERE occurred_at IS NOT NULL GROUP BY 1, 2
"""

UPDATE_LAG_STATS_SQL = f"""
WITH l AS ({LATEST_RECORDS_SQL}),
d AS (SELECT DISTINCT id, occurred_at, updated_at, type FROM l
      WHERE id IS NOT NULL AND occurred_at IS NOT NULL AND updated_at IS NOT NULL)
SELECT type, count(*) AS incidents, min(updated_at - occurred_at) AS min_lag,
       max(updated_at - occurred_at) AS max_lag, avg(updated_at - occurred_at) AS avg_lag
FROM d GROUP BY type
"""
