"""Token counts per document for a sentencepiece model, without encoding common words.

The model joins characters only within a run of spaces and the word after it:
no vocabulary entry holds a space behind another character. A text's count is
therefore the sum over such units. Before the job, each vocabulary entry that
starts a word is encoded alone; those that come back as themselves are proven
whole tokens and count as one. Only other units go through merging, once per
distinct unit and Python worker.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from spokeline.llm.common import file_bytes, id_and_text, read_table, slices

SPACE = "▁"
REMEMBERED = 600_000
COUNTS_TYPE = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


def whole_tokens(model: bytes) -> frozenset[str]:
    """Words that the model, with the space before them, encodes as exactly one token.

    Raises ``ValueError`` for a model with an entry that reaches across a word
    start, for which units would not be independent.
    """
    from sentencepiece import SentencePieceProcessor

    encoder = SentencePieceProcessor(model_proto=model)
    pieces = [encoder.id_to_piece(i) for i in range(encoder.get_piece_size())]
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        raise ValueError("the vocabulary holds entries that span words")
    starts = [(i, piece[1:]) for i, piece in enumerate(pieces) if piece[:1] == SPACE and piece[1:2] not in ("", SPACE)]
    found = encoder.encode([word for _, word in starts], num_threads=1)
    return frozenset(word for (i, word), ids in zip(starts, found) if ids == [i])


def _units(text: str, spaced=re.compile(" +[^ ]*").findall) -> list[str]:
    """The units of a text, each without its first space."""
    text = text.replace(SPACE, " ")
    if "  " not in text and text.strip(" ") == text:
        return text.split(" ") if text else []
    return [unit[1:] for unit in spaced(" " + text)]


def _counter(model: bytes, whole: frozenset[str], limit: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        encoder = SentencePieceProcessor(model_proto=model)
        alone = {"": 1} | dict.fromkeys(whole, 1)  # a space with nothing behind it is a token too
        counts = dict(alone)
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            if len(counts) > REMEMBERED:
                counts = dict(alone)
            split = [_units(text) for text in texts]
            new = list({unit for found in split for unit in found if unit not in counts})
            # The encoder puts back the space that a unit starts with.
            counts.update(zip(new, map(len, encoder.encode(new, num_threads=1))))
            totals = [sum(map(counts.__getitem__, found)) for found in split]
            n_bytes = pc.binary_length(batch.column("text")).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), n_bytes, pa.array(totals, pa.int64()), pa.array([n > limit for n in totals], pa.bool_())],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return count


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every whole text, and whether the tokens exceed ``limit``.

    One output row per input row. A null or empty text has no bytes and no
    tokens; special strings inside a text count as ordinary characters.
    """
    model = file_bytes(docs.sparkSession, model_path)
    return id_and_text(docs).mapInArrow(_counter(model, whole_tokens(model), limit), COUNTS_TYPE)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents with the 32k piece vocabulary."""
    return count_tokens(read_table(spark, tables_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
