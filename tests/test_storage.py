"""Layer tables, snapshots, partition recovery and atomic table replacement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F, types as T

from spokeline.sources import layers as LY
from spokeline.sources.landing import land_lines, read_landed

SCHEMA = "id bigint, title string, year string, month string, day string"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _counts(df):
    return sorted((r.day, r.n) for r in df.groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect())


def test_replace_days_and_append(spark):
    lake = LY.fresh_lake(spark, "t_storage")
    name, path = lake.table("final"), lake.table_path("final")
    first = _rows(spark, [(1, "a", "2025", "03", "01"), (2, "b", "2025", "03", "02")])
    assert LY.write_days(spark, name, path, first) == "created"
    assert LY.write_days(spark, name, path, first.where("day = '02'"), replace=False) == "appended"
    assert _counts(spark.table(name)) == [("01", 1), ("02", 2)]
    assert LY.write_days(spark, name, path, first.where("day = '02'")) == "replaced"
    assert _counts(spark.table(name)) == [("01", 1), ("02", 1)]
    LY.empty_days(spark, name, [("2025", "03", "02")])
    assert _counts(spark.table(name)) == [("01", 1)]


def test_partitions_written_by_path_become_visible(spark):
    lake = LY.fresh_lake(spark, "t_recover")
    name, path = lake.table("final"), lake.table_path("final")
    LY.write_days(spark, name, path, _rows(spark, [(1, "a", "2025", "03", "01")]))
    LY.append_by_path(_rows(spark, [(2, "b", "2025", "03", "07")]), path)
    LY.recover_partitions(spark, name)
    spark.catalog.refreshTable(name)
    assert _counts(spark.table(name)) == [("01", 1), ("07", 1)]


def test_read_by_path_keeps_partition_text(spark, tmp_path):
    path = str(tmp_path / "final")
    _rows(spark, [(1, "a", "2025", "03", "07")]).write.partitionBy("year", "month", "day").parquet(path)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("title", T.StringType())])
    row = LY.read_partitioned(spark, path, schema).collect()[0]
    assert (row.month, row.day) == ("03", "07")


def test_snapshots_replace_only_written_days(spark, tmp_path):
    path = str(tmp_path / "snap")
    rows = _rows(spark, [(1, None, "2025", "03", "01"), (2, "b", "2025", "03", "02")])
    LY.write_snapshot(rows, path)
    LY.write_snapshot(rows.where("day = '02'"), path)
    got = sorted((r.batch_date.day, r.record) for r in LY.read_snapshot(spark, path).collect())
    assert got == [(1, '{"id":1,"year":"2025","month":"03","day":"01"}'),
                   (2, '{"id":2,"title":"b","year":"2025","month":"03","day":"02"}')]


def test_replace_table_is_whole_and_repeatable(spark):
    lake = LY.fresh_lake(spark, "t_replace")
    big = spark.range(10).select(F.col("id"))
    LY.replace_table(spark, lake.latest_table, lake.latest_path, big)
    small = spark.table(lake.latest_table).where("id < 3")
    LY.replace_table(spark, lake.latest_table, lake.latest_path, small)
    LY.replace_table(spark, lake.latest_table, lake.latest_path, spark.table(lake.latest_table))
    assert sorted(r.id for r in spark.table(lake.latest_table).collect()) == [0, 1, 2]


def test_landing_a_day_again_replaces_it(spark, tmp_path):
    path = str(tmp_path / "landing")
    lines = spark.createDataFrame([(dt.date(2025, 3, 1), '{"id": 1}'), (dt.date(2025, 3, 2), '{"id": 2}')],
                                  "batch_date date, line string")
    land_lines(lines, path)
    land_lines(lines.where(F.col("batch_date") == dt.date(2025, 3, 2)), path)
    assert read_landed(spark, path).count() == 2


def test_inferred_reading_follows_the_files(spark, tmp_path):
    from spokeline.sources.landing import read_landing_inferred

    path = str(tmp_path / "day")
    lines = spark.createDataFrame([(dt.date(2025, 3, 1), '{"id": 1, "media": {"image_url": "u"}}')],
                                  "batch_date date, line string")
    land_lines(lines, path)
    df = read_landing_inferred(spark, path)
    assert "media" in df.columns and "batch_date" in df.columns


def test_snapshot_of_the_final_layer_matches_reference_sql(spark, sf01):
    from spokeline.operators.projections import run_final_projection
    from tests.compare import assert_same

    lake = LY.Lake.fresh(spark, "t_snapshot_sql")
    path = lake.snapshot_path("final")
    LY.write_snapshot(run_final_projection(spark, sf01), path)
    sql = """
    SELECT batch_date, CAST(to_json({'id': id, 'type': type, 'title': title, 'description': description,
           'location_description': location_description, 'image_url': media.image_url,
           'occurred_at': strftime(make_timestamp(occurred_at * 1000000), '%Y-%m-%d %H:%M:%S'),
           'updated_at': strftime(make_timestamp(updated_at * 1000000), '%Y-%m-%d %H:%M:%S'),
           'year': strftime(batch_date, '%Y'), 'month': strftime(batch_date, '%m'),
           'day': strftime(batch_date, '%d')}) AS VARCHAR) AS record
    FROM incident_versions
    """
    assert_same(LY.read_snapshot(spark, path), sf01, sql, ("record",), missing_is_null=True)


def test_landing_does_not_sort_lines_by_day(spark, tmp_path, monkeypatch):
    key, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    before = spark.conf.get(key)
    lines = spark.range(2000).selectExpr("date_add(DATE '2025-03-01', CAST(id % 40 AS int)) AS batch_date", "CAST(id AS string) AS line")
    write = type(lines.write).save
    monkeypatch.setattr(type(lines.write), "save", lambda self, path: seen.append(int(spark.conf.get(key))) or write(self, path))
    land_lines(lines, str(tmp_path / "landing"))
    assert seen[0] >= 40 and spark.conf.get(key) == before
    assert sorted(int(r.line) for r in read_landed(spark, str(tmp_path / "landing")).collect()) == list(range(2000))
