"""Streaming jobs: exactly-once results across restarts, equal to the batch jobs."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

from spokeline.operators.lines import bad_lines, read_records
from spokeline.operators.projections import final_projection, initial_projection, stamp_partitions
from spokeline.operators.versions import latest_records
from spokeline.streaming import jobs as S
from tests.fixtures import landed_lines, version_rows


def _write_files(df, path, files):
    for i in range(files):
        part = df.where(F.pmod(F.col("line_no"), F.lit(files)) == i)
        part.coalesce(1).write.mode("append").parquet(path)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_refine_stream_resumes_without_loss_or_repeats(spark, tmp_path):
    lines = landed_lines(spark, [(dt.date(2021, 7, 13), "x.json", 99, "")])
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    _write_files(lines.where("line_no <= 3"), src, 2)
    S.refine_stream(spark, src, out, ck, max_files=1).awaitTermination()
    _write_files(lines.where("line_no > 3"), src, 3)
    S.refine_stream(spark, src, out, ck, max_files=1).awaitTermination()
    S.refine_stream(spark, src, out, ck, max_files=1).awaitTermination()
    batch = final_projection(initial_projection(stamp_partitions(read_records(lines, keep=["batch_date"]))))
    assert _rows(S.read_refined(spark, out)) == _rows(batch.select(*S.FINAL_COLUMNS))


def test_stream_report_and_dedupe_match_batch_counts(spark, tmp_path):
    lines = landed_lines(spark)
    src = str(tmp_path / "src")
    _write_files(lines, src, 3)
    S.stream_report(spark, src, str(tmp_path / "rlog"), str(tmp_path / "rck"), max_files=1).awaitTermination()
    S.stream_report(spark, src, str(tmp_path / "rlog"), str(tmp_path / "rck"), max_files=1).awaitTermination()
    got = {(r.batch_date.day, r.type): r["count"] for r in S.read_report(spark, str(tmp_path / "rlog")).collect()}
    assert got[(13, "Crash")] == 3 and got[(12, None)] == 1 and sum(got.values()) == 14
    S.stream_dedupe(spark, src, str(tmp_path / "dlog"), str(tmp_path / "dck"), max_files=1).awaitTermination()
    dd = S.read_dedupe(spark, str(tmp_path / "dlog")).collect()
    assert len(dd) == 13 and max(r.copies for r in dd) == 2
    assert {r.first_line_no for r in dd if r.copies == 2} == {6}


def test_stream_quarantine_sets_each_bad_line_aside_once(spark, tmp_path):
    day = dt.date(2021, 7, 13)
    # Deliberately bad lines made up for the test.
    lines = landed_lines(spark, [(day, "x.json", 90, " "), (day, "x.json", 91, '{"id":1} x'), (day, "x.json", 92, '{"id":"1"}'), (day, "x.json", 93, " ")])
    src, log, ck = (str(tmp_path / name) for name in ("src", "log", "ck"))
    _write_files(lines.where("line_no <> 92"), src, 3)
    S.stream_quarantine(spark, src, log, ck, max_files=1).awaitTermination()
    _write_files(lines.where("line_no = 92"), src, 1)
    for _ in range(2):
        S.stream_quarantine(spark, src, log, ck, max_files=1).awaitTermination()
    assert {r.line_no: r.reason for r in S.read_quarantine(spark, log).collect()} == {90: "blank", 91: "malformed", 92: "bad_type", 93: "blank"}
    assert _rows(S.read_quarantine(spark, log)) == _rows(bad_lines(lines))
    assert S.read_quarantine(spark, log, good=True).count() == lines.count() - 4


def test_stream_latest_equals_batch_latest(spark, tmp_path):
    d = dt.date(2025, 3, 1)
    rows = [(1, "a", 10, d), (1, "b", 20, d), (1, "c", 20, d), (2, "d", None, d), (2, "e", None, d),
            (None, "f", 3, d), (None, "g", 1, d), (1, "z", 15, d)]
    df = version_rows(spark, rows).withColumn("line_no", F.monotonically_increasing_id())
    src = str(tmp_path / "src")
    _write_files(df, src, 4)
    S.stream_latest(spark, src, str(tmp_path / "log"), str(tmp_path / "ck"), max_files=1).awaitTermination()
    got = _rows(S.read_latest(spark, str(tmp_path / "log")))
    assert got == _rows(latest_records(df.drop("line_no")))


def test_feed_landing_lands_complete_area_days_once(spark, tmp_path):
    day = dt.date(2025, 3, 1)
    t0 = dt.datetime(2025, 3, 2)
    # Made-up feed answers for the test.
    answers = [(1, "a", 1, 200, json.dumps({"incidents": [{"id": 1}, {"id": 2}]})),
               (2, "a", 2, 500, "x"), (3, "b", 1, 200, json.dumps({"incidents": [{"id": 9}]})),
               (4, "a", 2, 200, json.dumps({"incidents": []})), (5, "a", 1, 200, json.dumps({"incidents": [{"id": 7}]}))]
    rows = [(rid, area, day, page, 2, 0, 1, status, body, t0 + dt.timedelta(seconds=rid))
            for rid, area, page, status, body in answers]
    df = spark.createDataFrame(rows, "response_id bigint, area string, batch_date date, page int, per_page int, "
                                     "occurred_after bigint, occurred_before bigint, status int, body string, "
                                     "received_at timestamp")
    src = str(tmp_path / "src")
    for i in range(1, 6):
        df.where(F.col("response_id") == i).coalesce(1).write.mode("append").parquet(src)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    S.stream_feed_landing(spark, src, out, ck, max_files=2).awaitTermination()
    S.stream_feed_landing(spark, src, out, ck, max_files=2).awaitTermination()
    got = S.read_feed_landing(spark, out)
    assert sorted((r.area, r.page, r.position, json.loads(r.record)["id"]) for r in got.collect()) == [
        ("a", 1, 0, 1), ("a", 1, 1, 2)]


def test_event_time_windows_drop_rows_later_than_the_allowance(spark, tmp_path):
    d = dt.date(2025, 3, 1)
    hour = 3600
    base = 1740787200

    def rows(times):
        return version_rows(spark, [(i, "t", 0, d) for i in range(len(times))]).drop("occurred_at").withColumn(
            "occurred_at", F.element_at(F.array(*[F.lit(t) for t in times]), (F.col("id") + 1).cast("int")))

    # Late rows are judged against the watermark of the batch before, so the late
    # file comes two micro-batches after the one that moves the watermark.
    src = str(tmp_path / "src")
    rows([base + 10, base + 20, base + 10 * hour]).coalesce(1).write.parquet(src + "/a")
    rows([base + 10 * hour + 100]).coalesce(1).write.parquet(src + "/b")
    rows([base + 30, base + 9 * hour + 5]).coalesce(1).write.parquet(src + "/c")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    S.stream_event_time_counts(spark, src + "/*", out, ck, lateness="2 hours", max_files=1).awaitTermination()
    got = {(r.window_start.hour, r["count"]) for r in S.read_parquet_sink(
        spark, out, "window_start timestamp, window_end timestamp, count bigint").collect()}
    assert (0, 2) in got
    assert all(c != 3 for h, c in got if h == 0)


def test_a_date_after_delivery_closes_no_windows(spark, tmp_path):
    src, out, ck = (str(tmp_path / name) for name in ("src", "out", "ck"))
    start = 1740787200  # 2025-03-01
    for day, hours in enumerate(([1, 24 * 3000], [25], [49], [73], [97])):
        rows = version_rows(spark, [(i, "t", 0, dt.date(2025, 3, 1 + day)) for i in range(len(hours))]).drop("occurred_at")
        at = F.array(*[F.lit(start + 3600 * hour) for hour in hours])
        rows.withColumn("occurred_at", F.element_at(at, (F.col("id") + 1).cast("int"))).coalesce(1).write.mode("append").parquet(src)
    S.stream_event_time_counts(spark, src, out, ck, max_files=1).awaitTermination()
    got = S.read_parquet_sink(spark, out, "window_start timestamp, window_end timestamp, count bigint")
    hours = got.select((F.unix_timestamp("window_start") - start) / 3600, "count").collect()
    assert sorted(map(tuple, hours)) == [(1, 1), (25, 1), (49, 1), (73, 1)]


def test_compacted_latest_reads_the_same_rows(spark, tmp_path):
    d = dt.date(2025, 3, 1)
    rows = [(1, "a", 10, d), (1, "b", 20, d), (2, "c", None, d), (3, "d", 5, d), (3, "e", 5, d), (1, "f", 20, d)]
    df = version_rows(spark, rows).withColumn("line_no", F.monotonically_increasing_id())
    src, log, ck = str(tmp_path / "src"), str(tmp_path / "log"), str(tmp_path / "ck")
    _write_files(df.where("line_no % 2 = 0"), src, 2)
    S.stream_latest(spark, src, log, ck, max_files=1).awaitTermination()
    before = _rows(S.read_latest(spark, log))
    assert S.compact_latest(spark, log) is not None
    assert _rows(S.read_latest(spark, log)) == before
    _write_files(df.where("line_no % 2 = 1"), src, 2)
    S.stream_latest(spark, src, log, ck, max_files=1).awaitTermination()
    assert _rows(S.read_latest(spark, log)) == _rows(latest_records(df.drop("line_no")))


def test_dedupe_with_day_lateness_matches_when_days_arrive_in_order(spark, tmp_path):
    lines = landed_lines(spark)
    src = str(tmp_path / "src")
    for day in sorted({r.batch_date for r in lines.select("batch_date").collect()}):
        lines.where(F.col("batch_date") == day).coalesce(1).write.mode("append").parquet(src)
    log, ck = str(tmp_path / "log"), str(tmp_path / "ck")
    S.stream_dedupe(spark, src, log, ck, max_files=1, day_lateness="2 days").awaitTermination()
    got = S.read_dedupe(spark, log)
    batch = (lines.where(~F.col("line").rlike(r"^\\s*$")).groupBy("batch_date", "line")
             .agg(F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("copies")))
    assert _rows(got) == _rows(batch)
