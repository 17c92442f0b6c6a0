"""Pack documents into training sequences of several permitted lengths.

Best-fit decreasing with bins of variable capacity: the longest piece goes
first, into the open bin that it fills best. Where none has room, a new bin is
opened at the permitted length of least cost per token, judged by how well the
pieces still to come would fill it. In the end every bin is cut down to the
shortest permitted length that holds its contents.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from spokeline.llm.common import read_table
from spokeline.llm.token_counts import count_tokens

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
#: A sequence costs its length, as much again at this length (attention grows with the square), and a little for itself.
ATTENTION_LENGTH = 32_768
SEQUENCE_COST = 16
BLOCK_DOCUMENTS = 50_000
PACKED_TYPE = "bin_id long, capacity int, bin_start int, doc_id long, doc_start long, n_tokens int"


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence of this length."""
    return length * (1 + length / ATTENTION_LENGTH) + SEQUENCE_COST


def best_fit(lengths: list[int], capacities: tuple[int, ...] = SEQUENCE_LENGTHS) -> tuple[list[int], list[int]]:
    """Bin number of each piece, and the final capacity of each bin.

    Every length must be from 1 to the largest capacity. Equal lengths are
    placed in the order given.
    """
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    left: dict[int, int] = {}
    for length in lengths:
        left[length] = left.get(length, 0) + 1
    sizes = sorted(left)
    rooms: list[int] = []  # distinct free room of open bins
    by_room: dict[int, list[int]] = {}
    placed, opened, held = [0] * len(lengths), [], []

    def cost_per_token(capacity: int, length: int) -> float:
        """Fill a trial bin with the largest pieces that still fit."""
        filled, at = length, len(sizes)
        while at:
            at = bisect_right(sizes, capacity - filled, 0, at)
            if at:
                take = min(left[sizes[at - 1]], (capacity - filled) // sizes[at - 1])
                filled += take * sizes[at - 1]
                at -= 1
        return sequence_cost(capacity) / filled

    for i in order:
        length = lengths[i]
        left[length] -= 1
        if not left[length]:
            sizes.pop()  # pieces come longest first
        at = bisect_left(rooms, length)
        if at < len(rooms):
            room = rooms[at]
            number = by_room[room].pop()
            if not by_room[room]:
                del by_room[room]
                rooms.pop(at)
        else:
            capacity = min((c for c in capacities if c >= length), key=lambda c: (cost_per_token(c, length), -c))
            number, room = len(opened), capacity
            opened.append(capacity)
            held.append(0)
        placed[i] = number
        held[number] += length
        if room > length:
            if room - length not in by_room:
                by_room[room - length] = []
                insort(rooms, room - length)
            by_room[room - length].append(number)
    return placed, [min(c for c in capacities if c >= n) for n in held]


def _packer(capacities: tuple[int, ...]) -> Callable:
    most = max(capacities)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_bin = TaskContext.get().partitionId() << 40
        for ids, totals in _blocks(batches):
            pieces = np.maximum(-(-totals // most), 0)
            of = np.repeat(np.arange(len(ids)), pieces)
            starts = (np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * most
            lengths = np.minimum(totals[of] - starts, most)
            placed, final = best_fit(lengths.tolist(), capacities)
            number = np.array(placed, np.int64)
            order = np.lexsort((np.arange(len(number)), number))
            number, lengths, of, starts = number[order], lengths[order], of[order], starts[order]
            ends = np.cumsum(lengths)
            first = np.flatnonzero(np.diff(number, prepend=-1))
            before = np.repeat((ends - lengths)[first], np.diff(np.append(first, len(number))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(number + next_bin), pa.array(np.array(final, np.int32)[number] if len(final) else number.astype(np.int32)),
                 pa.array((ends - lengths - before).astype(np.int32)), ids.take(pa.array(of)), pa.array(starts),
                 pa.array(lengths.astype(np.int32))],
                names=["bin_id", "capacity", "bin_start", "doc_id", "doc_start", "n_tokens"])
            next_bin += len(final)

    return pack


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_DOCUMENTS):
            held.append(batch.slice(start, BLOCK_DOCUMENTS))
            if sum(b.num_rows for b in held) >= BLOCK_DOCUMENTS:
                yield _columns(held)
                held = []
    if held:
        yield _columns(held)


def _columns(held: list[pa.RecordBatch]) -> tuple[pa.Array, np.ndarray]:
    table = pa.Table.from_batches(held).combine_chunks()
    ids = table.column("doc_id").combine_chunks()
    return ids, table.column("n_tokens").fill_null(0).to_numpy().astype(np.int64)


def pack_documents(lengths: DataFrame, capacities: tuple[int, ...] = SEQUENCE_LENGTHS) -> DataFrame:
    """Place every token of every document (``doc_id``, ``n_tokens``) in a sequence.

    One row per piece: its sequence, the sequence's length and the piece's
    place there, then the document and the token range taken from it. A
    document longer than the longest sequence is cut into pieces. Documents
    without tokens, or with a null count, need no place and have no row.
    Documents are dealt out by a hash of their ids and packed in blocks of
    ``BLOCK_DOCUMENTS``, enough for bins to fill, so memory is bounded and a
    repeated task packs alike.
    """
    # A fixed number of tasks: the rows are tiny for the work they take, so by size they would all be merged into a few.
    tasks = int(lengths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (lengths.select("doc_id", "n_tokens").repartition(tasks, "doc_id", "n_tokens")
             .sortWithinPartitions("doc_id", "n_tokens"))
    return dealt.mapInArrow(_packer(tuple(sorted(capacities))), PACKED_TYPE)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents, measured in tokens of the 32k piece vocabulary."""
    return pack_counted(read_table(spark, tables_dir, "documents"))


def pack_counted(docs: DataFrame) -> DataFrame:
    """Count the tokens of every document and pack them."""
    return pack_documents(count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
