"""Join documents whose sets of word n-grams are alike, by adaptive multi-match prefixes.

All shingles have one global order, rare ones first. Two sets whose Jaccard
similarity reaches the threshold must share a shingle among their first few,
the prefix; if each prefix is longer by some places, they must share as many
shingles more. A document whose prefix holds common shingles would meet many
candidates, so its prefix is lengthened and more shared shingles are required
before a pair is verified on the whole sets.

Only links that can still join two groups are looked for. Documents with equal
sets are one node. First each node is compared with its hub, the document
that its prefix lists name most often, which joins most copies. The others
around a hub are often near misses that share most shingles, so their prefixes
would pair them all. They are compared by their differences from the hub
instead: two sets that are alike, but not both like the hub, must differ from
it in common ways, and prefixes of the differences find those pairs alone.
Pairs around different hubs are generated from the first prefixes. All pairs
found are verified, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from spokeline.llm.common import id_and_text, read_table, slices
from spokeline.llm.components import connected_components
from spokeline.session import cut_lineage, fresh_dir

WORDS = 4
PERCENT = 85
COMMON_SHINGLES = 200_000
COMMON_IN_BATCH = 4
BATCH_SHINGLES = 1 << 21
CHEAP_CANDIDATES = 64
MOST_MATCHES = 5
#: Largest part of two sets' joint size in which a near miss differs from its hub.
NEAR_SHARE = 0.25
#: Least part of a document's prefix that must lead to its hub; chance alone makes unlike documents share less.
HUB_SHARE = 0.1
#: The ids whose texts are needed are marked in this many words of 64 bits, however many they are.
MARKED_WORDS = 1 << 18
SKETCH_TYPE = "doc_id long, n_shingles long, low long, high long, rest long, known long, prefix array<long>"
COMPARED_TYPE = "a long, b long, alike boolean, near boolean, n long, size long, prefix array<long>"


def shingle_set(text: str, size: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word n-grams, A-Z lower-cased; of fewer words, of all as one."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    hashed = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(size, len(words))
    if not width:
        return hashed
    out = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        out = (out ^ hashed[i:len(out) + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return _distinct(out)


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[np.append(True, values[1:] != values[:-1])]


def _count_common(size: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0

        def seen() -> pa.RecordBatch:
            shingles = np.sort(np.concatenate(held))
            first = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1])) if total else np.zeros(0, np.int64)
            counts = np.diff(np.append(first, total))
            often = counts >= COMMON_IN_BATCH
            return pa.RecordBatch.from_arrays([pa.array(shingles[first[often]].view(np.int64)), pa.array(counts[often])], names=["token", "n"])

        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                held.append(shingle_set(text, size))
                total += len(held[-1])
                if total >= BATCH_SHINGLES:
                    yield seen()
                    held, total = [], 0
        if held:
            yield seen()

    return count


def _often(common: tuple[np.ndarray, np.ndarray], found: np.ndarray) -> np.ndarray:
    """How often each shingle was counted; 0 for those that are not among the common ones."""
    tokens, counts = common
    if not len(tokens):
        return np.zeros(len(found), np.int64)
    at = np.minimum(np.searchsorted(tokens, found), len(tokens) - 1)
    return np.where(tokens[at] == found, counts[at], 0)


def _sketcher(common, size: int, percent: int) -> Callable:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                found = shingle_set(text, size)
                n = len(found)
                if not n:
                    rows.append((doc_id, 0, 0, 0, 0, 0, []))
                    continue
                often = _often(common.value, found)
                order = np.lexsort((found, often))
                least = -(-percent * n // 100)  # shingles that any partner must share
                need, most = 1, min(MOST_MATCHES, least)
                while need < most and often[order[:n - least + need]].sum() > CHEAP_CANDIDATES * 4 ** (need - 1):
                    need += 1
                mixed = found * np.uint64(0xC2B2AE3D27D4EB4F)
                mixed ^= mixed >> np.uint64(31)
                rows.append((doc_id, n, int(np.bitwise_xor.reduce(mixed).view(np.int64)), int((mixed * mixed).sum().view(np.int64)),
                             least - need, int(np.count_nonzero(often[order[:n - least + need]])), found[order[:n - least + need]].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(),) * 6 + (pa.list_(pa.int64()),))],
                names=["doc_id", "n_shingles", "low", "high", "rest", "known", "prefix"])

    return sketch


def _alike(size: int, percent: int) -> Callable:
    """Keep the pairs whose texts' whole sets are alike enough."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = []
            for left, right in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist()):
                one, other = shingle_set(left, size), shingle_set(right, size)
                shared = len(np.intersect1d(one, other, assume_unique=True))
                found.append(shared * 100 >= (len(one) + len(other) - shared) * percent)
            yield batch.select(["a", "b"]).filter(pa.array(found, pa.bool_()))

    return keep


def _compare(common, size: int, percent: int) -> Callable:
    """Compare each text (``right``) with its hub's (``left``): are they alike, and in which shingles do they differ?

    Sets that differ in more than half of their shingles are not ``near`` and
    have no prefix here: the differences would tell no more than the shingles.
    ``size`` counts the differences and ``prefix`` lists the first of them,
    those that few others around the hub should have. Sets that are alike
    differ from each other in at most ``most`` shingles, so of their
    differences from the hub they share at least half of what exceeds that.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub_text, hub, digest, usual = None, None, None, 0
        for batch in slices(batches):
            rows = []
            for a, b, left, right in zip(*(batch.column(name).to_pylist() for name in ("a", "b", "left", "right"))):
                if left != hub_text:
                    hub_text, hub = left, shingle_set(left, size)
                    digest, usual = np.uint64(xxh3_64_intdigest(hub.tobytes())), np.median(_often(common.value, hub))
                own = shingle_set(right, size)
                n, lost, added = len(own), np.setdiff1d(hub, own, True), np.setdiff1d(own, hub, True)
                differ = np.concatenate([added, lost])
                alike = len(differ) * (100 + percent) <= (n + len(hub)) * (100 - percent)
                if not alike and len(differ) > NEAR_SHARE * (n + len(hub)):
                    rows.append((a, b, False, False, n, len(differ), []))
                    continue
                often = _often(common.value, differ)
                often[len(added):] = np.maximum(usual - often[len(added):], 0)  # many hold it, so few lack it
                order = np.lexsort((differ, np.arange(len(differ)) >= len(added), often))
                if alike:  # the partners sought are not like the hub, so they have more differences
                    shared = (len(differ) * (100 + percent) + (len(hub) - n) * (100 - percent)) // (2 * (100 + percent)) + 1
                else:
                    most = (n + n * 100 // percent) * (100 - percent) // (100 + percent)
                    shared = max(len(differ) - most, 1)
                first = differ[order[:len(differ) - shared + 1]]
                rows.append((a, b, alike, True, n, len(differ), ((first ^ digest) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(),) * 2 + (pa.bool_(),) * 2 + (pa.int64(),) * 2 + (pa.list_(pa.int64()),))],
                names=["a", "b", "alike", "near", "n", "size", "prefix"])

    return compare


def _may_link(a: str, b: str, percent: int):
    """Whether two set sizes allow the similarity."""
    return (F.col(a) * 100 >= F.col(b) * percent) & (F.col(b) * 100 >= F.col(a) * percent)


def _enough(percent: int):
    """Whether sets of together ``n`` shingles that share ``matches`` in their prefixes can still be alike enough.

    All shared shingles up to the end of the prefix that ends first are among
    the matches, so no more than the rest of that set can be added; ``rest``
    is the larger one. Longer prefixes leave less and so ask for more.
    """
    return (F.col("matches") + F.col("rest")) * (100 + percent) >= F.col("n") * percent


def _enough_differences(percent: int):
    """Whether sets can be alike whose first common difference from their hub stands at ``at_a`` and ``at_b`` in its order."""
    left = F.least(F.col("size_a") - F.col("at_a"), F.col("size_b") - F.col("at_b"))
    return ((F.col("size_a") + F.col("size_b") - 2 * left) * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent))


def _marked(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of the ids (column ``id``) and a few others, picked out before any text is shuffled.

    Each id sets one bit of a table of fixed size, which is sent to the texts.
    """
    hashed = lambda name: F.xxhash64(name)
    word, bit = lambda name: F.pmod(hashed(name), F.lit(MARKED_WORDS)), lambda name: F.shiftrightunsigned(hashed(name), 58).cast("int")
    marks = ids.groupBy(word("id").alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit("id"))).alias("bits"))
    return (texts.join(F.broadcast(marks), word("doc_id") == F.col("word"))
            .where(F.getbit("bits", bit("doc_id")) == 1).select(texts.columns))


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) with their texts ``left`` and ``right``; hardly any other text is shuffled."""
    spark, path = texts.sparkSession, fresh_dir(texts.sparkSession, "pairs")
    pairs.write.parquet(path)
    pairs = spark.read.schema("a long, b long").parquet(path)
    # Texts are smaller on the way than their sets.
    firsts, seconds = (_marked(texts, pairs.select(F.col(side).alias("id"))) for side in "ab")
    return pairs.join(seconds.toDF("b", "right"), "b").join(firsts.toDF("a", "left"), "a")


def _of_list(value: Column) -> Column:
    """An aggregate over all rows of a list, which takes one shuffle by ``token``."""
    return value.over(Window.partitionBy("token"))


def _open_lists(rows: DataFrame) -> DataFrame:
    """The lists that hold nodes of several groups; others have nothing left to join."""
    several = rows.withColumns({"least": _of_list(F.min("group")), "largest": _of_list(F.max("group"))}).where("least < largest")
    return cut_lineage(several.drop("least", "largest"))


def _sides(rows: DataFrame) -> list[DataFrame]:
    """The lists twice, to be joined on ``token``, with columns that end in ``_a`` and ``_b``."""
    return [rows.select("token", *(F.col(c).alias(f"{c}_{side}") for c in rows.columns if c != "token")) for side in "ab"]


def _near_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs around one hub, from lists of differences."""
    left, right = _sides(lists)
    return (left.join(right, "token").where("group_a <> group_b AND node_a < node_b")
            .where(_may_link("n_a", "n_b", percent) & _enough_differences(percent))
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct())


def _far_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs around different hubs, from lists of shingles.

    Most of a long list stands around the list's own hub (``inside``), so only
    the others are joined with the whole list.
    """
    left, right = _sides(lists)
    return (left.where("NOT inside_a").join(right, "token").where("group_a <> group_b AND (inside_b OR node_a < node_b)")
            .where("hub_a <> hub_b AND node_a <> hub_b AND node_b <> hub_a").where(_may_link("n_a", "n_b", percent))
            .groupBy(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b"))
            .agg(F.count("*").alias("matches"), F.min(F.col("n_a") + F.col("n_b")).alias("n"), F.max(F.greatest("rest_a", "rest_b")).alias("rest"))
            .where(_enough(percent)).select("a", "b"))


def link_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked when ``percent`` or more of their joint
    ``words``-word shingles are common to both; ``component_id`` is the
    smallest id reached over links. Whole texts count. A null, empty or
    wordless text has no shingles and no links. Ids should be unique: rows
    that repeat an id are taken as linked.
    """
    spark, root, texts = docs.sparkSession, fresh_dir(docs.sparkSession, "ngram-join"), id_and_text(docs)
    # The order of shingles affects speed alone, so a bounded list of the most common ones will do.
    common = (texts.mapInArrow(_count_common(words), "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "token").limit(COMMON_SHINGLES).toArrow())
    tokens = common.column("token").to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    shared = spark.sparkContext.broadcast((tokens[order], common.column("n").to_numpy()[order]))
    texts.mapInArrow(_sketcher(shared, words, percent), SKETCH_TYPE).write.parquet(f"{root}/sketches")
    sketches = spark.read.schema(SKETCH_TYPE).parquet(f"{root}/sketches")

    same = ["n_shingles", "low", "high"]
    classes = cut_lineage(sketches.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("node")))
    entries = (sketches.join(classes.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
               .select(F.explode("prefix").alias("token"), F.col("doc_id").alias("node"), "known"))
    # Most shingles stand in one document only, so what else is needed joins the lists that are left.
    sizes = sketches.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), "rest").distinct()
    # Each list names the document with most common shingles in its prefix: those around it have changed some of them.
    most = F.max(F.struct("known", (-F.col("node")).alias("minus")))
    (entries.withColumns({"least": _of_list(F.min("node")), "largest": _of_list(F.max("node")), "most": _of_list(most)}).where("least < largest")
     .select("token", "node", F.col("most.known").alias("known"), (-F.col("most.minus")).alias("own_hub"))
     .write.parquet(f"{root}/lists"))
    lists = spark.read.parquet(f"{root}/lists")

    # Each node is compared with the hub it meets most often, unless they meet so seldom that they are hardly alike:
    # such a node stands alone, and its pairs are found among those around different hubs.
    hubs = (lists.where("node <> own_hub").groupBy("node", "own_hub")
            .agg(F.count("*").alias("matches"), F.max("known").alias("known"))
            .join(sizes, "node").where(F.col("matches") >= HUB_SHARE * (F.col("n") - F.col("rest")))
            .groupBy("node").agg(F.max_by("own_hub", F.struct("matches", "known", -F.col("own_hub"))).alias("hub")))
    compared = cut_lineage(_with_texts(hubs.select(F.col("hub").alias("a"), F.col("node").alias("b")), texts)
                           .mapInArrow(_compare(shared, words, percent), COMPARED_TYPE))
    edges = compared.where("alike").select("a", "b")
    groups = connected_components(edges).withColumnRenamed("component", "group")
    in_group = lambda rows: rows.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))

    # Around a hub that all are like, or that has one document only, no pair is left.
    missed = compared.where("near").groupBy("a").agg(F.count("*").alias("members"), F.bool_and("alike").alias("all")).where("members > 1 AND NOT all")
    differences = (in_group(compared.where("near").join(missed.select("a"), "a", "left_semi").withColumnRenamed("b", "node"))
                   .select("node", "group", "n", "size", F.posexplode("prefix").alias("at", "token")))
    hubs = compared.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("hub"), F.bool_and("near").alias("near")).where("near").drop("near")
    with_hubs = (in_group(lists.join(sizes, "node").join(hubs, "node", "left").withColumn("hub", F.coalesce("hub", "node")))
                 .withColumn("inside", F.col("hub") == F.col("own_hub")).drop("known", "own_hub"))
    pairs = _near_pairs(_open_lists(differences), percent).unionAll(_far_pairs(_open_lists(with_hubs), percent))
    edges = edges.unionAll(cut_lineage(_with_texts(pairs, texts).mapInArrow(_alike(words, percent), "a long, b long")))
    groups = classes.join(connected_components(edges), "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    return (sketches.select("doc_id", *same).join(groups, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of alike documents over all documents."""
    return link_documents(read_table(spark, tables_dir, "documents"))
