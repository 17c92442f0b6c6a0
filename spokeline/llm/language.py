"""Language identification by bit-sliced Bloom filters over character n-grams.

Training counts the n-grams of labelled texts and notes for each n-gram the
languages it is typical of. The filters of all languages share one table: a
slot holds one bit per language, so the slots an n-gram hashes to, combined
with AND, give every language that contains it at once. A text's score for a
language is the share of its n-grams found there, corrected for the share
that the filter would report by chance; the highest decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm.common import read_table, slices

UNKNOWN = "und"
NGRAM_SIZES = (2, 3, 4)
HASHES = 2
SLOTS = 1 << 20
MAX_NGRAMS = 200_000
MIN_COUNT = 4
TYPICAL_SHARE = 0.5
PIECE = 1 << 20
#: A task adds up counts of n-grams until it holds this many.
HELD_NGRAMS = 1 << 20


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_hashes(text: str) -> Iterator[np.ndarray]:
    """64-bit hashes of all n-grams of lower-cased letters, where other characters count as word ends.

    Long texts come in pieces that overlap, so no n-gram is missed or doubled.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    for start in range(0, len(codes), PIECE):
        piece = codes[max(start - max(NGRAM_SIZES) + 1, 0):start + PIECE]
        fresh = min(start, max(NGRAM_SIZES) - 1)
        letter = _letters()[piece]
        # A word end on both sides of the text, so that its first and last words count like others.
        piece = np.where(letter, piece, 32).astype(np.uint64)
        if start == 0:
            piece, letter = np.append(np.uint64(32), piece), np.append(False, letter)
            fresh = 0
        if start + PIECE >= len(codes):
            piece, letter = np.append(piece, np.uint64(32)), np.append(letter, False)
        for n in NGRAM_SIZES:
            count = len(piece) - n + 1
            if count <= 0:
                continue
            hashed = np.full(count, n, np.uint64)
            keep = letter[:count] | letter[n - 1:]
            for i in range(n):
                hashed = (hashed ^ piece[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
                hashed ^= hashed >> np.uint64(29)
                if 0 < i < n - 1:
                    keep &= letter[i:i + count]
            keep[:max(fresh - n + 1, 0)] = False
            yield hashed[keep]


@dataclass(frozen=True)
class LanguageFilters:
    """The learned filters: language names, and one row of language bits per slot."""

    languages: tuple[str, ...]
    table: np.ndarray
    by_chance: np.ndarray

    @staticmethod
    def build(languages: tuple[str, ...], hashes: np.ndarray, members: np.ndarray) -> LanguageFilters:
        """``members``: one row per n-gram and one truth value per language."""
        masks = np.packbits(members, axis=1, bitorder="little")
        table = np.zeros((SLOTS, -(-len(languages) // 8)), np.uint8)
        for slot in _slots(hashes):
            np.bitwise_or.at(table, slot, masks)
        filled = np.unpackbits(table, axis=1, count=len(languages), bitorder="little").mean(axis=0)
        return LanguageFilters(languages, table, filled ** HASHES)

    def score(self, text: str) -> np.ndarray:
        """Per language, the corrected share of the text's n-grams that it contains."""
        found, total = np.zeros(len(self.languages), np.int64), 0
        for hashes in ngram_hashes(text):
            masks = np.bitwise_and.reduce([self.table[slot] for slot in _slots(hashes)])
            for byte in range(self.table.shape[1]):
                seen = np.bincount(masks[:, byte], minlength=256)
                part = slice(8 * byte, min(8 * byte + 8, len(self.languages)))
                found[part] += (seen @ _BITS)[:part.stop - part.start]
            total += len(hashes)
        share = found / max(total, 1)
        return np.clip((share - self.by_chance) / (1 - self.by_chance), 0, 1)


_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def _slots(hashes: np.ndarray) -> list[np.ndarray]:
    return [(hashes >> np.uint64(22 * i)) & np.uint64(SLOTS - 1) for i in range(HASHES)]


def _added_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Each n-gram once, with the sum of its counts."""
    hashes, counts = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(hashes)
    hashes, counts = hashes[order], counts[order]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
    return hashes[first], np.add.reduceat(counts, first) if len(first) else counts


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def told() -> Iterator[pa.RecordBatch]:
        for lang, parts in held.items():
            hashes, counts = _added_up(parts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(hashes), pa.string()), pa.array(hashes.view(np.int64)),
                                              pa.array(counts)], names=["lang", "ngram", "n"])
        held.clear()

    for batch in slices(batches):
        by_language: dict[str, list[np.ndarray]] = {}
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
            by_language.setdefault(lang, []).extend(ngram_hashes(text))
        for lang, found in by_language.items():
            held.setdefault(lang, []).append(np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True))
        if sum(len(hashes) for parts in held.values() for hashes, _ in parts) > HELD_NGRAMS:
            held.update({lang: [_added_up(parts)] for lang, parts in held.items()})
            if sum(len(parts[0][0]) for parts in held.values()) > HELD_NGRAMS // 2:
                yield from told()
    yield from told()


def learn_languages(labelled: DataFrame) -> LanguageFilters:
    """Fit the filters on labelled texts (columns ``text`` and ``lang``).

    Every text counts; rows with a null text or label teach nothing. An n-gram belongs to every language where it is at least
    half as frequent as in the language it is most frequent in; the
    ``MAX_NGRAMS`` most frequent are kept, which bounds the model.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    languages = tuple(sorted(row["lang"] for row in known.select("lang").distinct().collect()))
    if not languages:
        return LanguageFilters((), np.zeros((SLOTS, 1), np.uint8), np.zeros(0))
    # Columns are named by number: languages may differ in upper and lower case only.
    columns = [str(i) for i in range(1, len(languages) + 1)]
    number = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")).cast("string")
    counts = (known.mapInArrow(_count_ngrams, "lang string, ngram long, n long").withColumn("number", number)
              .groupBy("ngram").pivot("number", columns).agg(F.sum("n")).na.fill(0))
    total = sum(F.col(f"`{column}`") for column in columns)
    rows = counts.where(total >= MIN_COUNT).orderBy(total.desc(), "ngram").limit(MAX_NGRAMS).toArrow()
    hashes = rows.column("ngram").to_numpy().view(np.uint64)
    seen = np.stack([rows.column(column).to_numpy() for column in columns], axis=1).astype(float)
    rate = seen / np.maximum(seen.sum(axis=0), 1)
    members = (rate > 0) & (rate >= TYPICAL_SHARE * rate.max(axis=1, keepdims=True, initial=0))
    return LanguageFilters.build(languages, hashes, members)


def identify_language(docs: DataFrame, model: LanguageFilters, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, judged by the whole text.

    A null text, or one without a letter, is ``und`` with score 0; so is every
    text if no language was learned. Ties go to the name that sorts first.
    Columns of these two names are replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # SLOTS bytes per eight languages
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = docs.select(kept).schema.add("lang_pred", "string").add("score", "double")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = shared.value
        for batch in slices(batches):
            names, scores = [], []
            for text in batch.column(text_column).to_pylist():
                if text and filters.languages and any(map(str.isalpha, text)):
                    found = filters.score(text)
                    names.append(filters.languages[int(found.argmax())])
                    scores.append(float(found.max()))
                else:
                    names.append(UNKNOWN)
                    scores.append(0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*kept, "lang_pred", "score"])

    return docs.select(kept).mapInArrow(judge, schema)


def least_score(judged: DataFrame) -> float:
    """The score below which a text is in none of the learned languages: half of what 99 in 100 labelled texts reach.

    ``judged`` holds the labelled texts as ``identify_language`` returns them.
    Scores count to four digits, so that any number of texts has few values.
    """
    known = judged.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.col("lang_pred") != UNKNOWN))
    return (known.agg(F.percentile(F.round("score", 4), F.lit(0.01))).first()[0] or 0.0) / 2


def held_out(doc_id: str = "doc_id"):
    """One document in four is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from labelled documents that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_languages(docs.where(~held_out()))
    return (identify_language(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))
