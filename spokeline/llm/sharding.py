"""Deal documents to shards of equal row counts on a consistent-hash ring.

The ring is cut into cells. Each shard owns the cells before its virtual
nodes, and a document belongs to the cell that its id hashes to. A shard takes
documents only while it has room; what overflows goes on clockwise to the next
shard with room. All rooms together hold exactly all documents, so the counts
of two shards differ by one at most, and when the number of shards changes few
documents move beyond those that must.

Only the number of documents per cell decides where the shards' borders fall.
That table has a fixed size, so the borders are planned on the driver; the
documents are then placed by a join with it.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeline.llm.common import read_table

CELLS = 65_536
VIRTUAL_NODES = 256


def plan_ring(counts: np.ndarray, shards: int, virtual_nodes: int = VIRTUAL_NODES) -> pa.Table:
    """Split the documents of every cell among the shards.

    ``counts`` holds the number of documents per cell. Each result row gives
    the documents of a cell numbered ``first`` to ``last`` to one shard, where
    they stand from ``slot`` on.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    names = [f"{shard}/{node}".encode() for shard in range(shards) for node in range(virtual_nodes)]
    at = np.array([zlib.crc32(name) for name in names], np.int64) * len(counts) >> 32
    order = np.argsort(at, kind="stable")
    at, owner = at[order], order // virtual_nodes
    room = np.full(shards, counts.sum() // shards)
    room[:counts.sum() % shards] += 1
    placed, slot, left, plan = np.zeros_like(counts), np.zeros_like(room), counts.copy(), []
    while left.any():
        has_room = room[owner] > 0
        nodes, owners = at[has_room], owner[has_room]
        cells = np.flatnonzero(left)
        next_owner = owners[np.searchsorted(nodes, cells) % len(nodes)]
        for shard in np.unique(next_owner):
            own = cells[next_owner == shard]
            before = np.cumsum(left[own]) - left[own]
            taken = np.clip(room[shard] - before, 0, left[own])
            own, before, taken = own[taken > 0], before[taken > 0], taken[taken > 0]
            plan.append(np.stack([own, placed[own], placed[own] + taken - 1, np.full_like(own, shard), slot[shard] + before]))
            placed[own] += taken
            left[own] -= taken
            room[shard] -= taken.sum()
            slot[shard] += taken.sum()
    columns = np.concatenate(plan, axis=1) if plan else np.zeros((5, 0), np.int64)
    return pa.table(list(columns), names=["cell", "first", "last", "shard", "slot"])


def shard_documents(docs: DataFrame, shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = CELLS) -> DataFrame:
    """One row per document: its size, text checksum, shard and place in the shard, from 0 without gaps.

    The size is the text's UTF-8 bytes and one more. A null text counts as
    empty. A document without an id is placed by its text, and repeated rows
    each get their own place. With fewer documents than shards some shards
    stay empty. Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    cell = F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), text)), F.lit(cells)).alias("cell")
    counts = np.zeros(cells, np.int64)
    for row in docs.groupBy(cell).count().collect():
        counts[row["cell"]] = row["count"]
    plan = docs.sparkSession.createDataFrame(plan_ring(counts, shards, virtual_nodes))
    narrow = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), cell)
    numbered = narrow.withColumn("n", F.row_number().over(Window.partitionBy("cell").orderBy("doc_id", "text_crc32", "size")) - 1)
    return (numbered.join(F.broadcast(plan), "cell").where(F.col("n").between(F.col("first"), F.col("last")))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int"),
                    (F.col("slot") + F.col("n") - F.col("first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard")))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts."""
    return shard_documents(read_table(spark, tables_dir, "documents"), 8)
