"""Version rules checked against a brute-force Python model on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from spokeline.operators.versions import (latest_rows, latest_ties, merge_latest, rank_versions,
                                          superseded_versions, version_history)
from tests.fixtures import version_rows

D = dt.date(2025, 3, 1)


def _random_rows(seed: int, n: int = 120):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = rnd.choice([None, 1, 2, 2, 3, 3, 3, 4])
        upd = rnd.choice([None, 10, 20, 20, 30])
        rows.append((key, f"t{rnd.randint(0, 5)}", upd, D + dt.timedelta(days=rnd.randint(0, 3))))
    rows += rows[:5]
    rows.append((9, "only-null", None, D))
    return rows


def _brute_latest(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[0]].append(r)
    out = []
    for grp in groups.values():
        times = [r[2] for r in grp if r[2] is not None]
        newest = max(times) if times else None
        out += [r for r in grp if r[2] == newest]
    return Counter(out)


def _tuples(df):
    return Counter((r.id, r.title, r.updated_at, r.batch_date) for r in df.collect())


def test_latest_matches_brute_force(spark):
    for seed in (1, 2):
        rows = _random_rows(seed)
        got = _tuples(latest_rows(version_rows(spark, rows)))
        assert got == _brute_latest(rows)


def test_latest_is_idempotent_and_mergeable(spark):
    rows = _random_rows(3)
    df = version_rows(spark, rows)
    once = latest_rows(df)
    assert _tuples(latest_rows(once)) == _tuples(once)
    half_a = version_rows(spark, rows[:60])
    half_b = version_rows(spark, rows[60:])
    assert _tuples(merge_latest(latest_rows(half_a), half_b)) == _tuples(once)


def test_superseded_and_latest_partition_the_table(spark):
    rows = _random_rows(4)
    df = version_rows(spark, rows)
    sup = Counter((r.id, r.title, r.updated_at, r.batch_date) for r in superseded_versions(df).collect())
    assert sup + _tuples(latest_rows(df)) == Counter(rows)


def test_rank_is_dense_newest_first_nulls_last(spark):
    rows = _random_rows(5)
    ranked = rank_versions(version_rows(spark, rows)).collect()
    assert len(ranked) == len(rows)
    by_key = defaultdict(set)
    for r in rows:
        by_key[r[0]].add(r[2])
    for r in ranked:
        known = sorted((t for t in by_key[r.id] if t is not None), reverse=True)
        want = known.index(r.updated_at) + 1 if r.updated_at is not None else len(known) + 1
        assert r["rank"] == want


def test_version_history_intervals(spark):
    rows = [(1, "a", 10, D), (1, "b", 30, D), (1, "c", 30, D), (1, "d", 20, D), (1, "e", None, D), (None, "f", 5, D)]
    got = {(r.valid_from, r.valid_to, r.is_current, r.rows) for r in version_history(version_rows(spark, rows)).collect()}
    assert got == {(10, 20, False, 1), (20, 30, False, 1), (30, None, True, 2)}


def test_ties(spark):
    rows = [(1, "a", 10, D), (1, "a", 10, D), (1, "b", 10, D), (2, "c", 5, D), (None, "d", None, D), (None, "e", None, D)]
    got = {(r.id, r.kept_rows, r.distinct_rows, r.newest) for r in latest_ties(version_rows(spark, rows)).collect()}
    assert got == {(1, 3, 2, 10), (None, 2, 2, None)}


def test_latest_join_spreads_a_hot_id_by_time(spark):
    plan = latest_rows(version_rows(spark, _random_rows(6)))._jdf.queryExecution().executedPlan().toString()
    assert "updated_at" in plan and "PythonUDF" not in plan


def test_version_index_with_few_buckets_matches_brute_force(spark):
    from spokeline.operators.versions import version_index

    rnd = random.Random(11)
    rows = [(rnd.choice([None, 1, 2, 7]), "t", rnd.choice([None, *range(0, 400, 7)]), D) for _ in range(300)]
    for buckets in (1, 2, 3):
        idx = version_index(version_rows(spark, rows), buckets=buckets).collect()
        by_key = defaultdict(set)
        counts = Counter((r[0], r[2]) for r in rows)
        for r in rows:
            by_key[r[0]].add(r[2])
        assert len(idx) == len(counts)
        for r in idx:
            known = sorted((t for t in by_key[r.id] if t is not None), reverse=True)
            want_rank = known.index(r.updated_at) + 1 if r.updated_at is not None else len(known) + 1
            greater = [t for t in known if r.updated_at is not None and t > r.updated_at]
            assert (r["rank"], r.rows, r.newest) == (want_rank, counts[(r.id, r.updated_at)],
                                                     known[0] if known else None)
            assert r.next_version == (min(greater) if greater else None)


def test_rows_that_need_no_comparison_are_told_apart_without_a_shuffle(spark):
    from spokeline.operators.versions import mark_possible

    rows = version_rows(spark, [(n, "t", n, D) for n in range(3000)] + [(None, "t", None, D)])
    keys = spark.createDataFrame([(5,), (None,), (2999,), (10**12,)], "k bigint")
    marked = mark_possible(rows, ["id"], keys)
    possible = {r.id for r in marked.where("_possible").collect()}
    assert {5, None, 2999} <= possible and len(possible) < 30
    assert marked.count() == 3001
    assert "hashpartitioning(id" not in marked._jdf.queryExecution().executedPlan().toString()


def test_merging_a_day_compares_only_its_ids(spark, monkeypatch):
    from spokeline.operators import versions as VS

    compared, find = [], VS.latest_rows
    monkeypatch.setattr(VS, "latest_rows", lambda df: compared.append(df.count()) or find(df))
    latest = version_rows(spark, [(n, "old", 10, D) for n in range(3000)])
    merged = merge_latest(latest, version_rows(spark, [(7, "new", 20, D), (8, "late", 5, D)]))
    assert _tuples(merged) == Counter([(n, "old", 10, D) for n in range(3000) if n != 7] + [(7, "new", 20, D)])
    assert compared[0] < 30


def test_latest_records_leaves_superseded_rows_out_before_the_join(spark):
    from spokeline.operators.versions import latest_records

    rows = _random_rows(8)
    df = version_rows(spark, rows).selectExpr("*", *[f"CAST(NULL AS {kind}) AS {name}" for name, kind in (
        ("type", "string"), ("description", "string"), ("location_description", "string"), ("image_url", "string"),
        ("occurred_at", "bigint")) if name not in version_rows(spark, rows).columns])
    latest = latest_records(df)
    assert _tuples(latest) == _brute_latest(rows)
    assert "bitmap_construct_agg" in latest._jdf.queryExecution().optimizedPlan().toString()
