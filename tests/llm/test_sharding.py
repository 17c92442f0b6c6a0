"""Shards on the hash ring: full, gapless, and stable when their number changes."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from spokeline.llm import sharding

SCHEMA = "doc_id long, text string, cell string, shard string"


def _sharded(spark, rows, shards: int) -> list:
    docs = spark.createDataFrame([(*row, "clash", "clash") for row in rows], SCHEMA).repartition(3)
    return sharding.shard_documents(docs, shards).collect()


@pytest.mark.parametrize("n, shards", [(0, 8), (3, 8), (1003, 8), (1003, 1)])
def test_counts_differ_by_one_at_most_and_places_have_no_gaps(spark, n, shards):
    rows = [(i, f"text é {i % 7}") for i in range(n)]
    found = _sharded(spark, rows, shards)
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in found) == [
        (i, len(text.encode()) + 1, zlib.crc32(text.encode())) for i, text in rows]
    slots = defaultdict(list)
    for row in found:
        slots[row.shard].append(row.slot)
    assert set(slots) <= set(range(shards))
    assert all(sorted(places) == list(range(len(places))) for places in slots.values())
    counts = [len(slots[shard]) for shard in range(shards)]
    assert max(counts) - min(counts) <= 1


def test_rows_without_id_or_text_and_repeated_rows_each_get_a_place(spark):
    rows = [(None, None), (None, ""), (1, None), (2, "")] + [(5, "same")] * 30 + [(None, "same")] * 30
    found = _sharded(spark, rows, 4)
    assert Counter(row.shard for row in found) == Counter(dict.fromkeys(range(4), 16))
    assert len({(row.shard, row.slot) for row in found}) == len(rows)
    assert {row.size for row in found} == {1, 5}


def test_few_documents_move_to_other_shards_when_one_is_added(spark):
    rows = [(i, "") for i in range(4000)]
    before, after = ({row.doc_id: row.shard for row in _sharded(spark, rows, shards)} for shards in (8, 9))
    moved = sum(before[i] != after[i] for i in before)
    # A ninth of the rows must move; dealing them out by remainder would move eight ninths.
    assert len(rows) / 9 - 1 < moved < len(rows) / 4


def test_overflow_goes_to_the_next_shard_with_room():
    counts = np.zeros(64, np.int64)
    counts[5] = 100
    plan = sharding.plan_ring(counts, 4, 3).to_pylist()
    assert [row["last"] - row["first"] + 1 for row in plan] == [25] * 4
    assert {row["shard"] for row in plan} == {0, 1, 2, 3}
    with pytest.raises(ValueError):
        sharding.plan_ring(counts, 0)
