"""A store of token ids: documents in id order, their ids in compressed blocks.

``write_token_store`` encodes texts and writes a Parquet dataset whose rows
are segments: runs of whole documents with about 65,000 ids, packed as
patched frame-of-reference blocks (see ``pfor``), with the documents' ids and
lengths beside them. Spark's own writer commits the files, so a lost executor
never leaves half a segment and any storage that Spark reaches will do.
``read_token_store`` gives the documents back with their place in the whole
stream of ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeline.llm import pfor
from spokeline.llm.common import file_bytes, id_and_text, read_table, slices
from spokeline.llm.word_encoder import WordEncoder
from spokeline.session import fresh_dir

SEGMENT_IDS = 65_536
SEGMENT_TYPE = ("shard int, segment int, first_id long, doc_ids array<long>, lengths array<long>, "
                "n_ids long, blocks binary")
_SEGMENT = pa.schema([("shard", pa.int32()), ("segment", pa.int32()), ("first_id", pa.int64()),
                      ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                      ("n_ids", pa.int64()), ("blocks", pa.binary())])


def _segment_writer(tokenizer_json: bytes, end_id: int) -> Callable:
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = WordEncoder(tokenizer_json), TaskContext.get().partitionId()
        segment, before, held, ids, lengths = 0, 0, 0, [], []
        chunks: list[bytes] = []

        def close() -> pa.RecordBatch:
            blocks = pfor.pack(np.frombuffer(b"".join(chunks), "<u4"))
            return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(
                (shard, segment, before, ids, lengths, held, blocks), _SEGMENT.types)], schema=_SEGMENT)

        for batch in slices(batches, 64):
            for doc_id, found in zip(batch.column("doc_id").to_pylist(),
                                     encoder.encode(batch.column("text").to_pylist())):
                ids.append(doc_id)
                lengths.append(len(found) // 4 + 1)
                chunks += (found, end)
                held += lengths[-1]
                if held >= SEGMENT_IDS:
                    yield close()
                    segment, before = segment + 1, before + held
                    held, ids, lengths, chunks = 0, [], [], []
        if ids:
            yield close()

    return write


def write_token_store(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2) -> None:
    """Encode every whole text and write the store to the new folder ``path``.

    Documents stand in ascending id order (a null id first, repeated ids by
    text); each one's ids end with ``end_id``. A null or empty text gives the
    end id alone, an empty table an empty store. Texts are dealt out by id
    range, so no task holds more than its share.
    """
    spark = docs.sparkSession
    write = _segment_writer(file_bytes(spark, tokenizer_path), end_id)
    (id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write, SEGMENT_TYPE).write.parquet(path))


def _documents_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1):
        row = batch.to_pylist()[0]
        data = pfor.unpack(row["blocks"]).astype("<u4").tobytes()
        lengths = np.array(row["lengths"], np.int64)
        ends = np.cumsum(lengths)
        sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths),
             pa.array(lengths), pa.array(sums, pa.int64())],
            names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: its place, length and a checksum of its decoded ids."""
    segments = spark.read.schema(SEGMENT_TYPE).parquet(path)
    # One row of three numbers per writing task: small whatever the store holds.
    shards = segments.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    return (segments.join(F.broadcast(before), "shard")
            .select("doc_ids", "lengths", "blocks", (F.col("before") + F.col("first_id")).alias("start"))
            .mapInArrow(_documents_of, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to a fresh token store and list them as read back from it."""
    path = fresh_dir(spark, "token-store")
    write_token_store(read_table(spark, tables_dir, "documents"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_store(spark, path)
