"""Align the tokens of two tokenizers by the bytes where both end a token.

Both tokenizers give back every byte of a text, so each token ends at a byte
offset. Offsets that stand in both lists of ends cut the text into groups: the
smallest runs of tokens that cover the same bytes. They are found by a
galloping search: each value of the shorter list doubles its step through the
longer one until it has been passed, and then searches between the last steps.

Two tokens that end together are linked. The bytes of one are then the end of
the other's, so the vocabularies alone bound the number of different pairs,
however large the corpus is, and their counts can be sent to every task.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm.common import file_bytes, id_and_text, read_table, slices
from spokeline.session import fresh_dir

#: The pattern by which the byte-level tokenizer cuts texts.
CUTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE = "▁"
REMEMBERED = 400_000
LONG_TEXT = 500_000
DOCS_PER_SLICE = 64
PAIRS_PER_COUNT = 4_000_000
ALIGNED_TYPE = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs binary"


def common_values(few: np.ndarray, many: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the values that two ascending arrays share stand in each of them."""
    if len(few) > len(many):
        return common_values(many, few)[::-1]
    if not len(few):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    last = len(many) - 1
    # Start where a value would stand if both lists were equally dense.
    low = np.arange(len(few)) * len(many) // len(few)
    high = low.copy()
    for edge, beyond, way in ((low, np.greater, -1), (high, np.less, 1)):
        step, on = 1, np.flatnonzero(beyond(many[edge], few))
        while len(on):
            edge[on] = np.clip(edge[on] + way * step, 0, last)
            on = on[beyond(many[edge[on]], few[on]) & (edge[on] != (0 if way < 0 else last))]
            step *= 2
    while (low < high).any():
        middle = (low + high) // 2
        behind = many[middle] < few
        low = np.where(behind, np.minimum(middle + 1, high), low)
        high = np.where(behind, high, middle)
    found = np.flatnonzero(many[low] == few)
    return found, low[found]


class ByteTokens:
    """The byte-level tokenizer: texts to ids; special strings in a text are ordinary text."""

    def __init__(self, tokenizer_json: bytes):
        from tiktoken import Encoding

        model = json.loads(tokenizer_json)["model"]
        # Bytes that print stand for themselves in the vocabulary, the others for the characters from 256 on.
        printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)}.difference(printed)))}
        vocabulary = model["vocab"]
        merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
        if any(vocabulary[a + b] != 256 + i for i, (a, b) in enumerate(merges)):
            raise ValueError("the vocabulary is not in the order of its merges")
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items() if i < 256 + len(merges)}
        self._encode = Encoding("bytes", pat_str=CUTS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.sizes = np.zeros(len(ranks), np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))
        # No cut of the pattern reaches from a character over a single space into a word.
        self._seam = re.compile(r"(?<=\w) (?=\w)")

    def encode(self, text: str) -> np.ndarray:
        parts, start = [], 0
        while len(text) - start > LONG_TEXT and (seam := self._seam.search(text, start + LONG_TEXT)):
            parts.append(self._encode(text[start:seam.start()]))
            start = seam.start()
        parts.append(self._encode(text[start:]))
        return np.concatenate([np.array(part, np.int64) for part in parts])


class PieceTokens:
    """The piece tokenizer: texts to ids, each run of spaces with the word behind it encoded once and remembered."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self._encoder = SentencePieceProcessor(model_proto=model)
        pieces = [self._encoder.id_to_piece(i) for i in range(self._encoder.get_piece_size())]
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("the vocabulary holds entries that span words")
        self._bytes = [bytes([int(piece[3:5], 16)]) if self._encoder.is_byte(i) else piece.replace(SPACE, " ").encode()
                       for i, piece in enumerate(pieces)]
        self.sizes = np.array(list(map(len, self._bytes)), np.int64)
        self._known: dict[str, bytes | None] = {}
        self._spaced = re.compile(" +[^ ]*").findall
        self._width = "<u2" if len(pieces) <= 65_536 else "<u4"

    def encode(self, texts: list[str]) -> list[np.ndarray | None]:
        """The ids of each text with a space before it; None where they do not give back its bytes."""
        if len(self._known) > REMEMBERED:
            self._known = {}
        known = self._known
        units = [text.split(" ") if "  " not in text and text.strip(" ") == text else [unit[1:] for unit in self._spaced(" " + text)]
                 for text in texts]
        new = list({unit for found in units for unit in found if unit not in known})
        for unit, ids in zip(new, self._encoder.encode(new, num_threads=1)):
            # The encoder puts a space before whatever it is given, but for nothing at all.
            ids = ids or [self._encoder.piece_to_id(SPACE)]
            whole = b"".join(map(self._bytes.__getitem__, ids)) == b" " + unit.encode()
            known[unit] = np.array(ids, self._width).tobytes() if whole else None
        return [None if None in (found := list(map(known.__getitem__, unit))) else
                np.frombuffer(b"".join(found), self._width).astype(np.int64) for unit in units]


def _labels(n: int, ends: str) -> list[str]:
    return [f"{i}{end}" for i in range(n) for end in ends]


def _aligner(a_json: bytes, b_model: bytes) -> Callable:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_tokens, b_tokens = ByteTokens(a_json), PieceTokens(b_model)
        a_kinds, b_kinds = len(a_tokens.sizes), len(b_tokens.sizes)
        if a_kinds * b_kinds > 2**32:
            raise ValueError("the vocabularies are too large for pairs of four bytes")
        # Each id as text with the sign that follows it: a comma within a group, another at its end.
        labels = pa.array(_labels(a_kinds, ",|") + _labels(b_kinds, ",;"), pa.binary())
        none = np.zeros(0, np.int64)
        for batch in slices(batches, DOCS_PER_SLICE):
            texts = batch.column("text").to_pylist()
            b_ids = [none if ids is None or not text else ids for text, ids in zip(texts, b_tokens.encode(texts))]
            a_ids = [a_tokens.encode(" " + text) if len(ids) else none for text, ids in zip(texts, b_ids)]
            n_a, n_b = (np.array(list(map(len, ids))) for ids in (a_ids, b_ids))
            a, b = np.concatenate(a_ids), np.concatenate(b_ids)
            a_at, b_at = common_values(np.cumsum(a_tokens.sizes[a]), np.cumsum(b_tokens.sizes[b]))
            groups = np.searchsorted(a_at, np.cumsum(n_a))  # up to the end of each document
            a_last, b_last = np.zeros(len(a), bool), np.zeros(len(b), bool)
            a_last[a_at], b_last[b_at] = True, True
            # A token stands behind all earlier ones of its own list and the other list's tokens of earlier groups (and for b, of its own).
            a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
            written = np.empty(len(a) + len(b), np.int64)
            written[np.arange(len(a)) + np.append(0, b_at + 1)[a_group]] = 2 * a + a_last
            written[np.arange(len(b)) + (a_at + 1)[b_group]] = 2 * (a_kinds + b) + b_last
            text = labels.take(pa.array(written))
            signs, offsets = text.buffers()[2], np.frombuffer(text.buffers()[1], np.int32, len(written) + 1)
            ends = offsets[np.cumsum(n_a + n_b)].tolist()
            sums = [hashlib.sha256(memoryview(signs)[start:end - 1]).hexdigest() if end > start else ""
                    for start, end in zip([0, *ends], ends)] if len(written) else [""] * len(texts)
            pairs = (a[a_at] * b_kinds + b[b_at]).astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_a), pa.array(n_b), pa.array(np.diff(groups, prepend=0)), pa.array(sums),
                 pa.array([pairs[start:end].tobytes() for start, end in zip([0, *groups.tolist()], groups.tolist())], pa.binary())],
                names=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs"])

    return align


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n)], names=["pair", "n"])

    for batch in slices(batches):
        held += [np.frombuffer(pairs, "<u4") for pairs in batch.column("pairs").to_pylist()]
        size += sum(map(len, held[-batch.num_rows:]))
        if size > PAIRS_PER_COUNT:
            yield counted()
            held, size = [], 0
    if size:
        yield counted()


def _scorer(pairs: np.ndarray, n: np.ndarray, best: np.ndarray) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            at = [np.searchsorted(pairs, np.frombuffer(links, "<u4")) for links in batch.column("pairs").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("doc_id", "n_a", "n_b", "n_groups")),
                 *(pa.array([int(of(where)) for where in at], pa.int64()) for of in (len, lambda i: best[i].sum(), lambda i: n[i].sum())),
                 batch.column("groups_sha256")],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return score


def write_alignment(docs: DataFrame, path: str, a_path: str, b_path: str) -> None:
    """Encode every whole text, with a space before it, by both tokenizers and write groups and links to ``path``.

    ``a_path`` names a byte-level vocabulary of the ``tokenizers`` library,
    ``b_path`` a ``sentencepiece`` model. One row per input row. A null or
    empty text has no tokens, and neither has one that the second tokenizer
    does not give back byte by byte.
    """
    spark = docs.sparkSession
    align = _aligner(file_bytes(spark, a_path), file_bytes(spark, b_path))
    id_and_text(docs).mapInArrow(align, ALIGNED_TYPE).write.option("compression", "zstd").parquet(path)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids ends together in the whole corpus: ``pair, n``."""
    return aligned.select("pairs").mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def score_links(aligned: DataFrame, b_kinds: int) -> DataFrame:
    """Per document its links, how many of them join a second id to its most frequent partner, and the sum of their counts."""
    counts = link_counts(aligned).orderBy("pair").toPandas()
    pairs, n = counts["pair"].to_numpy(np.uint32), counts["n"].to_numpy(np.int64)
    most = np.zeros(b_kinds, np.int64)
    np.maximum.at(most, pairs % b_kinds, n)
    score = _scorer(pairs, n, n == most[pairs % b_kinds])
    return aligned.mapInArrow(score, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents aligned between the 50k byte vocabulary and the 32k piece vocabulary."""
    from sentencepiece import SentencePieceProcessor

    path, models = fresh_dir(spark, "alignment"), os.environ["TOKENIZER_DIR"]
    b_path = os.path.join(models, "piece_bpe_32k.model")
    write_alignment(read_table(spark, tables_dir, "documents"), path, os.path.join(models, "byte_bpe_50k.json"), b_path)
    kinds = SentencePieceProcessor(model_proto=file_bytes(spark, b_path)).get_piece_size()
    return score_links(spark.read.schema(ALIGNED_TYPE).parquet(path), kinds)
