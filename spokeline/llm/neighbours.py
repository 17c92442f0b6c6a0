"""Nearest neighbours by largest inner product: an NN-descent graph and greedy search over it.

Equal vectors are one node. Nodes first meet others in the leaves of a few
random partitions of the space. Then, round by round, each node brings its
neighbours together: Spark joins fetch their vectors, all their pairs are
compared, and every node keeps the best it has met, until hardly any list
changes. Parts of the graph without a link between them are joined through one
node each. Queries walk the finished graph, always on to the neighbours of the
nearest nodes found so far, until they have looked behind all that they keep.

For vectors of unequal length the graph compares them with one coordinate
added that makes all equally long, so that near in the graph means a large
inner product for any query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeline.llm.common import read_table, slices
from spokeline.llm.components import connected_components
from spokeline.session import cut_lineage

NEAREST = 20
DEGREE = 32
PARTITIONS = 16
LEAF = 4096
BLOCK = 512
SAMPLE = 5_000
#: The graph is finished when a round changes no more than this share of its entries.
SETTLED = 0.001
OFFERS = 4
#: Enough for a whole answer, so that no group of fewer vectors fills its lists from within.
LEAF_OFFERS = NEAREST + 1
ENTRIES = 4096
FRONTIER = 12
BEAM = 64
QUERY_EVERY = 20
PAIRS_TYPE = "node long, near long, score double"


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a whole, finite vector that isn't zero, in double precision."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
            .where(F.col("vec_id").isNotNull() & F.coalesce(F.forall("v", finite), F.lit(False)) & F.exists("v", lambda x: x != 0)))


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a column; all have one length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _pairs(node: np.ndarray, near: np.ndarray, score: np.ndarray) -> dict:
    return {"node": pa.array(node, pa.int64()), "near": pa.array(near, pa.int64()), "score": pa.array(score, pa.float64())}


def _best_within(nodes: np.ndarray, vectors: np.ndarray, count: int, fresh: np.ndarray | None = None) -> dict:
    """For every node its ``count`` best partners among the others; of ``fresh`` nodes, one must be in each pair."""
    count, found = min(count, len(nodes) - 1), []
    for start in range(0, len(nodes) if count > 0 else 0, BLOCK):
        scores = vectors[start:start + BLOCK] @ vectors.T
        rows = np.arange(len(scores))
        scores[rows, start + rows] = -np.inf
        if fresh is not None:
            scores[~(fresh[start + rows, None] | fresh)] = -np.inf
        best = np.argpartition(-scores, count - 1, axis=1)[:, :count]
        score = np.take_along_axis(scores, best, 1).ravel()
        met = score > -np.inf
        found.append((np.repeat(nodes[start + rows], count)[met], nodes[best.ravel()][met], score[met]))
    return _pairs(*(map(np.concatenate, zip(*found)) if found else (nodes[:0], nodes[:0], nodes[:0])))


def _leaves(normals: np.ndarray, middles: np.ndarray) -> Callable:
    """Put vectors in one leaf per partition, by the side of each plane on which they lie."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sides = np.einsum("nd,pbd->npb", _matrix(batch.column("v")), normals) > middles
                codes = (sides @ (1 << np.arange(sides.shape[2], dtype=np.int64))) * len(normals) + np.arange(len(normals))
                yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("v"), pa.array(list(codes), pa.list_(pa.int64()))],
                                                 names=["node", "v", "leaves"])
    return assign


def _leaf_pairs(table: pa.Table) -> pa.Table:
    table = table.combine_chunks()
    return pa.table(_best_within(table.column("node").to_numpy(), _matrix(table.column("v").combine_chunks()), LEAF_OFFERS))


def _introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the neighbours of each node with one another, but for pairs that have met there before."""
    for batch in batches:
        for members in batch.column("members"):
            values = members.values
            yield pa.RecordBatch.from_pydict(_best_within(values.field("near").to_numpy(), _matrix(values.field("v")), OFFERS,
                                                             values.field("fresh").to_numpy(zero_copy_only=False)))


def _best(pairs: DataFrame, count: int) -> DataFrame:
    """The ``count`` best partners of every node, ``fresh`` if all their rows are; Spark limits groups before it shuffles them."""
    rank = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("score"), "near"))
    return (pairs.groupBy("node", "near").agg(F.max("score").alias("score"), F.min("fresh").alias("fresh")).withColumn("rank", rank)
            .where(F.col("rank") <= count).drop("rank"))


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """``node``, ``near`` and ``score``: for every node (``node``, ``v``) about ``DEGREE`` near ones, by NN-descent.

    Any two nodes are connected, if links are followed both ways.
    """
    count, longest = nodes.agg(F.count("*"), F.max(_dot("v", "v"))).first()
    level = nodes.select("node", F.concat("v", F.array(F.sqrt(F.greatest(F.lit(longest or 0.0) - _dot("v", "v"), F.lit(0.0))))).cast("array<float>").alias("v"))
    level = cut_lineage(level)
    sample = np.array([row["v"] for row in level.orderBy(F.xxhash64("node")).limit(SAMPLE).collect()], float)
    if not len(sample):
        return nodes.sparkSession.createDataFrame([], PAIRS_TYPE)
    bits = max(int(np.ceil(np.log2(count / LEAF))), 0)
    normals = np.random.default_rng(7).normal(size=(PARTITIONS, bits, sample.shape[1]))
    middles = np.median(np.einsum("nd,pbd->npb", sample, normals), axis=0)
    placed = level.mapInArrow(_leaves(normals, middles), "node long, v array<float>, leaves array<long>").select("node", "v", F.explode("leaves").alias("leaf"))
    # Crowded leaves are split at random, so that no task compares more than some thousand vectors.
    parts = placed.groupBy("leaf").agg(F.ceil(F.count("*") / (2 * LEAF)).alias("parts"))
    graph = cut_lineage(_best(placed.join(parts, "leaf").withColumn("part", F.pmod(F.xxhash64("node", "leaf"), "parts"))
                              .groupBy("leaf", "part").applyInArrow(_leaf_pairs, PAIRS_TYPE).withColumn("fresh", F.lit(True)), DEGREE))
    vectors = level.withColumnRenamed("node", "near")
    changed = entries = graph.count()
    while changed > SETTLED * entries:
        met = (graph.join(vectors, "near").groupBy("node").agg(F.collect_list(F.struct("near", "v", "fresh")).alias("members"))
               .where(F.exists("members", lambda x: x["fresh"])).select("members").mapInArrow(_introduce, PAIRS_TYPE))
        back = graph.select(F.col("near").alias("node"), F.col("node").alias("near"), "score")
        graph = cut_lineage(_best(graph.withColumn("fresh", F.lit(False))
                                  .unionAll(back.unionAll(met).withColumn("fresh", F.lit(True))), DEGREE))
        changed, entries = graph.agg(F.count_if("fresh"), F.count("*")).first()
    graph = graph.select("node", "near", "score")
    heads = cut_lineage(part_heads(graph))
    if heads.count() < 2:
        return graph
    links = neighbour_graph(nodes.join(heads, "node", "left_semi"))
    return cut_lineage(graph.unionAll(links).distinct())


def part_heads(graph: DataFrame) -> DataFrame:
    """One ``node`` of every part of the graph that no link leaves."""
    return connected_components(graph.select(F.col("node").alias("a"), F.col("near").alias("b"))).select(F.col("component").alias("node")).distinct()


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            scores = np.einsum("nd,nd->n", _matrix(batch.column("q")), _matrix(batch.column("v")))
            yield pa.RecordBatch.from_pydict(_pairs(batch.column("node").to_numpy(), batch.column("near").to_numpy(), scores))


def _entries(nodes: np.ndarray, vectors: np.ndarray, count: int) -> Callable:
    """Give every query the best ``count`` of these nodes."""
    count = min(count, len(nodes))

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            best = np.argpartition(-(_matrix(batch.column("q")) @ vectors.T), count - 1, axis=1)[:, :count]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column("node").to_numpy(), count)), pa.array(nodes[best.ravel()])],
                                             names=["node", "near"])

    return enter


def search_graph(queries: DataFrame, graph: DataFrame, nodes: DataFrame, count: int) -> DataFrame:
    """The ``count`` nodes of largest inner product found for every query (a ``node`` of the graph), itself included.

    Greedy search: in each step a query looks at the neighbours of the nearest
    nodes that it hasn't looked behind yet, and keeps the ``BEAM`` best, until
    it has looked behind all of these. It starts from its own neighbours and
    from the best of ``ENTRIES`` nodes all over the graph, since a large inner
    product may lie far from the query.
    """
    vectors = nodes.withColumnRenamed("node", "near")
    own = queries.join(nodes, "node").withColumnRenamed("v", "q")
    scored = lambda pairs: pairs.join(vectors, "near").join(own, "node").mapInArrow(_score, PAIRS_TYPE)
    links = graph.select(F.col("node").alias("near"), F.col("near").alias("next"))
    entries = nodes.orderBy(F.xxhash64("node")).limit(ENTRIES).toArrow().combine_chunks()
    if not entries.num_rows:
        return nodes.sparkSession.createDataFrame([], PAIRS_TYPE)
    enter = _entries(entries.column("node").to_numpy(), _matrix(entries.column("v").combine_chunks()), max(BEAM, count))
    start = (graph.join(queries, "node", "left_semi").select("node", "near").unionAll(queries.select("node", F.col("node").alias("near")))
             .unionAll(own.mapInArrow(enter, "node long, near long")).distinct())
    beam = cut_lineage(scored(start).withColumn("done", F.col("node") == F.col("near")))
    order = Window.partitionBy("node").orderBy(F.desc("score"), "near")
    while not beam.where("NOT done").isEmpty():
        ahead = (beam.where("NOT done").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= FRONTIER)
                 .select("node", "near"))
        new = (ahead.join(links, "near").select("node", F.col("next").alias("near")).distinct()
               .join(beam.select("node", "near"), ["node", "near"], "left_anti"))
        known = beam.join(ahead.withColumn("now", F.lit(True)), ["node", "near"], "left").select(
            "node", "near", "score", (F.col("done") | F.coalesce("now", F.lit(False))).alias("done"))
        beam = cut_lineage(known.unionAll(scored(new).withColumn("done", F.lit(False)))
                           .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= max(BEAM, count)).drop("rank"))
    return beam.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("node", "near", "score")


def nearest_vectors(vectors: DataFrame, every: int = QUERY_EVERY, count: int = NEAREST) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``: each query's nearest other vectors found.

    ``vectors`` has ``vec_id`` and ``embedding``, all of one length; rows whose
    id ``every`` divides are the queries. Ties go to smaller ids. Null and zero
    vectors, those with a null or non-finite component, and null ids take no
    part. A table of ``count`` rows or fewer gives all others.
    """
    rows = cut_lineage(_usable(vectors))
    classes = rows.groupBy("v").agg(F.min("vec_id").alias("node"))
    nodes = cut_lineage(classes.select("node", "v"))
    members = cut_lineage(rows.join(nodes, "v").select("node", "vec_id"))
    asked = members.where(F.col("vec_id") % every == 0).select("node", F.col("vec_id").alias("query_id"))
    found = search_graph(asked.select("node").distinct(), neighbour_graph(nodes), nodes, count + 1)
    # No query needs more than the first few of equal vectors.
    rank = F.row_number().over(Window.partitionBy("near").orderBy("vec_id"))
    first = members.withColumnRenamed("node", "near").withColumn("rank", rank).where(F.col("rank") <= count + 1).drop("rank")
    order = Window.partitionBy("node").orderBy(F.desc("score"), "vec_id")
    lists = (found.join(first, "near").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count + 1)
             .groupBy("node").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("found")))
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, count)
    return (asked.join(lists, "node").select("query_id", F.posexplode(others))
            .select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest neighbours of every twentieth embedding among all."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"))
