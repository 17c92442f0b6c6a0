"""Find the word sequences of a corpus that stand together more often than their parts suggest.

Counting every sequence of up to five words would need more room than the
corpus. Each pass therefore looks for frequent sequences first and counts only
those exactly:

* Sequences are known by hashes, and the hashes are dealt out to buckets. Per
  bucket, tasks merge their counts into a Misra-Gries summary with more
  counters than the bucket's occurrences divided by the wanted frequency, so no
  frequent sequence can lose its counter.
* The surviving hashes go into a table of bits of fixed size. It may let rare
  sequences through, never a frequent one out.
* Pairs of words are searched first, then longer sequences among those whose
  pairs all survived, and the single words of such pairs. The last pass counts
  what passed these tables, as text, and so exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeline.llm.common import read_table, slices
from spokeline.session import fresh_dir

LONGEST = 5
UNKNOWN = "und"
FILTER_BITS = 2**27
LEAST_BUCKETS, MOST_BUCKETS = 2**6, 2**20
TEXT_PER_BUCKET = 2**28
BLOCK_BYTES, BLOCKS_HELD = 2**20, 16
HASHES_PER_FLUSH = 4_000_000
PHRASES_PER_FLUSH = 300_000

# A-Z become lower case, tabs become spaces, and all signs that end a phrase become full stops.
_SIGNS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz .........")
_FACTOR = 0x9E3779B97F4A7C15
_STOP, _SPACE = b". "


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


class _Powers:
    """Powers of an odd number modulo 2**64, and of its inverse."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, size: int) -> None:
        if len(self.up) < size:
            for name, base in (("up", _FACTOR), ("down", pow(_FACTOR, -1, 2**64))):
                powers = np.full(size, base, np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Languages with texts in them, in blocks of about ``BLOCK_BYTES`` that end where a phrase ends."""
    held: dict[str, list[bytes]] = {}
    size: Counter = Counter()
    for batch in slices(batches):
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            data = text.encode().translate(_SIGNS) + b"."
            start = 0
            while len(data) - start > BLOCK_BYTES:
                end = data.find(b".", start + BLOCK_BYTES) + 1
                yield lang, data[start:end]
                start = end
            held.setdefault(lang, []).append(data[start:])
            size[lang] += len(data) - start
            if size[lang] > BLOCK_BYTES:
                yield lang, b"".join(held.pop(lang))
                del size[lang]
        if size.total() > BLOCKS_HELD * BLOCK_BYTES:
            yield from ((lang, b"".join(texts)) for lang, texts in held.items())
            held, size = {}, Counter()
    for lang, texts in held.items():
        yield lang, b"".join(texts)


def _hashes(lang: str, block: bytes, powers: _Powers) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For 1 to ``LONGEST`` words: the hashes of the sequences from each word on, and which stay within a phrase."""
    data = np.frombuffer(block, np.uint8)
    gap = np.concatenate([[True], (data == _STOP) | (data == _SPACE), [True]])
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers.reach(len(data) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers.up[:len(data)])])
    words = _mixed((total[ends] - total[starts]) * powers.down[starts])
    phrase = np.cumsum(data == _STOP)[starts] if len(starts) else starts
    salt = int.from_bytes(lang.encode()[:8].ljust(8, b"\0"), "little") + len(lang)
    found = _mixed(words ^ np.uint64(salt % 2**64))
    yield 1, found, np.ones(len(words), bool)
    for n in range(2, LONGEST + 1):
        found = _mixed(found[:-1] * np.uint64(_FACTOR) + words[n - 1:])
        yield n, found, phrase[n - 1:] == phrase[:len(found)]


def _holds(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash's place in the bit table, named by its first bits, is set."""
    at = hashes >> np.uint64(65 - FILTER_BITS.bit_length())
    return (table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _possible(lang: str, block: bytes, powers: _Powers, tables: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``_hashes``, with only those sequences marked that the tables found so far let through."""
    found = list(_hashes(lang, block, powers))
    _, hashes, pairs = found[1]
    if tables:
        pairs = pairs & _holds(tables[0], hashes)
    _, hashes, paired = found[0]
    if len(tables) > 1:
        paired = _holds(tables[1], hashes)
    else:
        paired = np.append(pairs, False)[:len(hashes)] | np.append(False, pairs)[:len(hashes)]
    yield 1, hashes, paired
    yield 2, found[1][1], pairs
    shorter = pairs
    for n, hashes, whole in found[2:]:
        # A sequence is as rare as its rarest pair of words.
        whole = whole & shorter[:len(hashes)] & pairs[n - 2:]
        shorter = whole & _holds(tables[1], hashes) if len(tables) > 1 else whole
        yield n, hashes, shorter


def _bucket_counts(buckets: int, tables: list[np.ndarray]) -> Callable:
    """Count the hashes of the next sequences; per flush and bucket a row with the occurrences and one with the counts."""
    sizes, shift = ((2,), (1, *range(3, LONGEST + 1)))[len(tables)], np.uint64(65 - buckets.bit_length())

    def flush(held: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(held), return_counts=True)
        bucket = found >> shift
        cuts = np.flatnonzero(np.diff(bucket, prepend=buckets)) if len(found) else np.zeros(0, np.int64)
        keys = (found << np.uint64(buckets.bit_length() - 1) >> np.uint64(32)).astype("<u4")
        ends = [*cuts[1:].tolist(), len(found)]
        parts = [(keys[a:b].tobytes(), n[a:b].astype("<u4").tobytes()) for a, b in zip(cuts.tolist(), ends)]
        mass = np.add.reduceat(n, cuts) if len(cuts) else cuts
        names, nothing = bucket[cuts].astype(np.int32), [None] * len(cuts)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.tile(names, 2)), pa.array([*mass.tolist(), *nothing], pa.int64()),
             pa.array([*nothing, *(keys for keys, _ in parts)], pa.binary()), pa.array([*nothing, *(n for _, n in parts)], pa.binary())],
            names=["bucket", "mass", "keys", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, held, size = _Powers(), [], 0
        for lang, block in _blocks(batches):
            for n, found, possible in _possible(lang, block, powers, tables):
                if n in sizes:
                    held.append(found[possible])
                    size += len(held[-1])
            if size > HASHES_PER_FLUSH:
                yield flush(held)
                held, size = [], 0
        if size:
            yield flush(held)

    return count


class Summary:
    """A Misra-Gries summary: whatever occurs more than ``mass / capacity`` times keeps a counter."""

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self._new: list[tuple[np.ndarray, np.ndarray]] = []
        self._size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge in another summary's counters."""
        self._new.append((keys, counts))
        self._size += len(keys)
        if self._size > self.capacity:
            self.settle()

    def settle(self) -> None:
        """Add up equal keys; if too many are left, take the same from all counters and drop the empty ones."""
        keys = np.concatenate([self.keys, *(keys for keys, _ in self._new)])
        counts = np.concatenate([self.counts, *(counts for _, counts in self._new)]).astype(np.int64)
        self._new, self._size = [], 0
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.diff(keys.astype(np.int64), prepend=-1))
        keys, counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        if len(keys) > self.capacity:
            cut = np.partition(counts, len(keys) - self.capacity - 1)[len(keys) - self.capacity - 1]
            self.lost += int(cut)
            keys, counts = keys[counts > cut], counts[counts > cut] - cut
        self.keys, self.counts = keys, counts

    def frequent(self, least: int) -> np.ndarray:
        """All keys that can have occurred ``least`` times."""
        self.settle()
        return self.keys[self.counts + self.lost >= least]


def _frequent_bits(buckets: int, least: int) -> Callable:
    """Merge each bucket's counts, which follow its occurrences, and give its slice of the bit table."""
    size = FILTER_BITS // buckets

    def bits(bucket: int, summary: Summary) -> pa.RecordBatch:
        slice_ = np.zeros(size, bool)
        slice_[summary.frequent(least) >> np.uint32(33 - size.bit_length())] = True
        return pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([np.packbits(slice_, bitorder="little").tobytes()])],
                                          names=["bucket", "bits"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, mass, summary = None, 0, None
        for batch in slices(batches, 16):
            for row in batch.to_pylist():
                if row["bucket"] != current:
                    if summary:
                        yield bits(current, summary)
                    current, mass, summary = row["bucket"], 0, None
                if row["keys"] is None:
                    mass += row["mass"]
                    continue
                summary = summary or Summary(mass // least + 1)
                summary.add(np.frombuffer(row["keys"], "<u4"), np.frombuffer(row["counts"], "<u4"))
        if summary:
            yield bits(current, summary)

    return merge


def _frequent_table(texts: DataFrame, least: int, buckets: int, tables: list[np.ndarray]) -> np.ndarray:
    """The bit table of the next sequences: its size is fixed, whatever the corpus holds."""
    counts = texts.mapInArrow(_bucket_counts(buckets, tables), "bucket int, mass long, keys binary, counts binary")
    found = (counts.repartition("bucket").sortWithinPartitions("bucket", F.col("keys").isNotNull())
             .mapInArrow(_frequent_bits(buckets, least), "bucket int, bits binary"))
    table = np.zeros((buckets, FILTER_BITS // buckets // 8), np.uint8)
    for row in found.toLocalIterator():
        table[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def _phrase_counter(tables: list[np.ndarray]) -> Callable:
    def rows(lang: str, n: int, counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(counts), pa.string()), pa.array([n] * len(counts), pa.int32()),
             pa.array([phrase.decode() for phrase in counts], pa.string()), pa.array(list(counts.values()), pa.int64())],
            names=["lang", "words", "phrase", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, held = _Powers(), {}
        for lang, block in _blocks(batches):
            words = block.replace(b".", b" ").split()
            held.setdefault((lang, 0), Counter())[b""] += len(words)
            for n, _, possible in _possible(lang, block, powers, tables):
                at = np.flatnonzero(possible).tolist()
                held.setdefault((lang, n), Counter()).update(
                    map(words.__getitem__, at) if n == 1 else [b" ".join(words[i:i + n]) for i in at])
            if sum(map(len, held.values())) > PHRASES_PER_FLUSH:
                yield from (rows(*key, counts) for key, counts in held.items())
                held = {}
        yield from (rows(*key, counts) for key, counts in held.items())

    return count


def frequent_phrases(docs: DataFrame, least: int = 100) -> DataFrame:
    """Every sequence of 2 to 5 words that occurs ``least`` times in its language, and all its parts: ``lang, words, phrase, n``.

    Sequences do not cross the signs that end a phrase. The row of no words
    has the number of all words of the language. Documents
    without a language form one of their own, null texts have no words, and a
    phrase is lower case (A-Z only) with single spaces.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), text.alias("text"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = min(max(1 << (size // TEXT_PER_BUCKET).bit_length(), LEAST_BUCKETS), MOST_BUCKETS)
    tables: list[np.ndarray] = []
    for _ in range(2):
        tables.append(_frequent_table(texts, least, buckets, tables))
    counted = texts.mapInArrow(_phrase_counter(tables), "lang string, words int, phrase string, n long")
    return (counted.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | (F.col("words") == 0)))


def collocations(frequent: DataFrame, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose parts most seldom stand apart, from :func:`frequent_phrases`.

    A phrase of ``a`` occurrences scores ``1000 * a * n / (l * r)``, rounded
    down, for its first words with ``l`` and its other words with ``r``
    occurrences among all ``n`` words, at the cut where that is least (of
    equal ones the first). A phrase that only occurs within one longer phrase
    gives way to it. Ties go to the more frequent phrase, then by bytes.
    """
    known = frequent.select("lang", "phrase", "n")
    phrases = frequent.where("words >= 2").withColumnRenamed("n", "a")
    within = (phrases.where("words > 2")
              .select("lang", F.explode(F.array(F.expr("substring_index(phrase, ' ', words - 1)"),
                                                F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    left = (phrases.join(within, ["lang", "phrase"], "left").where("longer is null or longer < a")
            .select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")))
    cuts = left.select("*", F.expr("substring_index(phrase, ' ', k)").alias("first"), F.expr("substring_index(phrase, ' ', k - words)").alias("rest"))
    whole = "cast({} as decimal(38, 0))".format
    scored = (cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .join(F.broadcast(frequent.where("words = 0").select("lang", "n")), "lang")
              .withColumn("score", F.expr(f"({whole(1000)} * {whole('a')} * {whole('n')}) div ({whole('l')} * {whole('r')})")))
    least = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best_first = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (least.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language of the documents."""
    path = fresh_dir(spark, "phrases")
    frequent_phrases(read_table(spark, tables_dir, "documents")).write.parquet(path)
    return collocations(spark.read.parquet(path))
