"""Find benchmark passages in documents by Wu-Manber multi-pattern search over words.

A pattern is a window of ten consecutive words of a benchmark item, or the
whole of a shorter item. The search slides a frame as long as the patterns
over a document. A shift table keyed by the frame's last two words tells how
far the frame may jump without missing an occurrence, nine words for a pair
that no pattern holds. Where it tells none, the frame's last words select a
bucket of patterns and direct comparison decides. Patterns shorter than ten
words are searched in the same way, one length at a time.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm.common import id_and_text, read_table, slices

WINDOW = 10
BUCKET_WORDS = 4
BLOCK_CHARS = 4 << 20
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z lower-cased.
_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
HITS_TYPE = "n_words long, hits array<long>, items array<string>"


def words_of(text: str) -> list[bytes]:
    """The words of a text, as UTF-8."""
    return _WORDS.findall(text.encode("utf-8", "surrogatepass").lower())


class PatternSearch:
    """Patterns of one length: jumps by word pair, and places of patterns by their last words."""

    def __init__(self, length: int):
        self.length, self.pair, self.tail = length, min(2, length), min(BUCKET_WORDS, length)
        self.jumps: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list[tuple[str, list[bytes], int]]] = defaultdict(list)

    def add(self, item: str, words: list[bytes]) -> None:
        """Make every window of the item a pattern."""
        length, jumps = self.length, self.jumps
        for end in range(self.pair, len(words) + 1):
            # The windows that hold this pair end from ``end`` on; the one that ends last in the item limits the rest.
            pair = tuple(words[end - self.pair:end])
            jumps[pair] = min(jumps.get(pair, length), max(length - end, 0))
        for start in range(len(words) - length + 1):
            self.buckets[tuple(words[start + length - self.tail:start + length])].append((item, words, start))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, str]]:
        """Start, end and item of every occurrence."""
        length, pair, tail, jump, buckets = self.length, self.pair, self.tail, self.jumps.get, self.buckets
        furthest, at = length - pair + 1, length
        while at <= len(words):
            step = jump(tuple(words[at - pair:at]), furthest)
            if not step:
                for item, source, start in buckets.get(tuple(words[at - tail:at]), ()):
                    if source[start:start + length] == words[at - length:at]:
                        yield at - length, at, item
                step = 1
            at += step


def searches(items: list[tuple[str, str]], window: int = WINDOW) -> list[PatternSearch]:
    """Search tables for the windows of ``(item id, text)`` pairs, one per pattern length."""
    found: dict[int, PatternSearch] = {}
    for item, text in items:
        if words := words_of(text):
            length = min(window, len(words))
            found.setdefault(length, PatternSearch(length)).add(item, words)
    return list(found.values())


def _blocks(benchmark: DataFrame, item_column: str, text_column: str) -> Iterator[list[tuple[str, str]]]:
    """The benchmark in blocks of bounded size, streamed through the driver one partition at a time."""
    block, held = [], 0
    rows = benchmark.where(F.col(text_column).isNotNull() & F.col(item_column).isNotNull())
    for item, text in rows.select(F.col(item_column).cast("string"), text_column).toLocalIterator():
        block.append((item, text))
        held += len(text)
        if held >= BLOCK_CHARS:
            yield block
            block, held = [], 0
    yield block


def _merged(spans: list[tuple[int, int]]) -> list[int]:
    out: list[int] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += (start, end)
    return out


def _searcher(block, window: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = searches(block.value, window)
        for batch in slices(batches):
            counts, hits, items = [], [], []
            for text, spans, known in zip(*(batch.column(c).to_pylist() for c in ("text", "hits", "items"))):
                words = words_of(text)
                found = [hit for table in tables for hit in table.find(words)]
                counts.append(len(words))
                hits.append(_merged([*zip(spans[::2], spans[1::2]), *((start, end) for start, end, _ in found)]))
                items.append(sorted({*known, *(item for _, _, item in found)}))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text"), pa.array(counts, pa.int64()),
                 pa.array(hits, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))],
                names=["doc_id", "text", "n_words", "hits", "items"])

    return search


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", window: int = WINDOW) -> DataFrame:
    """Per document its text, word count, the word ranges hit (start, end, start, ...) and the items found.

    One output row per input row; every whole text is searched for every
    window of every item. The items are sent to the tasks in blocks of at most
    ``BLOCK_CHARS`` characters and one item; a larger benchmark takes one pass
    per block. A null or wordless text has no words and no hits, a null or
    wordless item hits nothing, and an empty benchmark hits nothing.
    """
    found = (id_and_text(docs, id_column, text_column)
             .withColumns({"hits": F.array().cast("array<long>"), "items": F.array().cast("array<string>")}))
    for block in _blocks(benchmark, item_column, "text"):
        found = found.mapInArrow(_searcher(docs.sparkSession.sparkContext.broadcast(block), window),
                                 f"doc_id long, text string, {HITS_TYPE}")
    return found


def words_hit(hits: Column | str = "hits") -> Column:
    """Number of words in the ranges of ``benchmark_hits``."""
    column = F.col(hits) if isinstance(hits, str) else hits
    return F.aggregate(F.transform(column, lambda at, i: F.when(i % 2 == 0, -at).otherwise(at)),
                       F.lit(0).cast("long"), lambda total, at: total + at)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    found = benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", words_hit().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))
