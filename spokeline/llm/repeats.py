"""Remove passages that an earlier document already holds, by suffix arrays over content shards.

Two documents that share a string of 50 bytes also share its *anchor*: the
16-byte string with the smallest hash among those inside it. The strings that
belong to one anchor form a short slice of the text. Everything is dealt out by
anchors, so equal strings meet in one shard without comparing shards pair by
pair:

1. Each document names its anchors, with a digest of each slice. Most text has
   anchors of its own and goes no further. A slice that a smaller document has
   too is covered as a whole, and its text is never sent.
2. Where the slices of one anchor differ, as at the ends of a repeated
   passage, each different slice is cut out of the smallest document that has
   it and goes to the shard of the anchor.
3. Each shard sorts the suffixes of its slices by Larsson-Sadakane refinement,
   takes common prefixes by Kasai's method, and so finds for every 50-byte
   string the smallest document that holds it.
4. The covered bytes are cut from the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm.common import id_and_text, read_table

LENGTH = 50
ANCHOR = 16
PLACE_BITS = 32
BATCH_BYTES = 4 << 20
#: Texts are hashed in pieces of about this size, which stay in the processor's cache.
PIECE_BYTES = 32 << 10
#: Text per group of anchors or documents, and per shard of slices. Small inputs get up to ``LEAST_GROUPS`` smaller groups.
GROUP_BYTES = 32 << 20
SHARD_BYTES = 4 << 20
LEAST_GROUPS = 256
#: A slice holds the strings of one anchor, at most this many bytes, and is followed by a byte that no UTF-8 text has.
SLICE_BYTES = 2 * LENGTH - ANCHOR
END = b"\xff"
SPANS_TYPE = "doc_id long, spans array<int>"


def _windows_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, in steps that double."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out


def _block_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of all strings of ``ANCHOR`` bytes."""
    hashed = data.astype(np.uint64) + np.uint64(1)
    have = 1
    while have < ANCHOR:  # the hash of up to twice as many bytes from two hashes
        step = min(have, ANCHOR - have)
        hashed = hashed[:-step] * np.uint64(0x9E3779B97F4A7C15) + (hashed[step:] ^ (hashed[step:] >> np.uint64(29)))
        have += step
    hashed ^= hashed >> np.uint64(32)
    hashed *= np.uint64(0xD6E8FEB86659FD93)
    return hashed


def _anchor_places(hashed: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the anchors of the strings at ``starts`` stand, and the first and last start of the strings that belong to each."""
    # The low bits hold the place, so that minima tell where they stand. Their number must not depend on the
    # text, or two texts could choose different anchors for one string when hashes agree in the other bits.
    bits = np.uint64(PLACE_BITS)
    placed = (hashed >> bits << bits) | np.arange(len(hashed), dtype=np.uint64)
    least = _windows_min(placed, length - ANCHOR + 1)[starts]
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1])[:len(least)])
    at = (least[first] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return at, starts[first], starts[np.append(first[1:], len(starts))[:len(first)] - 1]


def anchors(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hashes of a text, and the first and last start of the strings that belong to each.

    Of equal hashes within one string the leftmost counts.
    """
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashed = _block_hashes(data)
    at, first, last = _anchor_places(hashed, np.arange(len(data) - length + 1), length)
    return hashed[at], first, last


def _slice_digests(hashed: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """64-bit digests of slices, from the hashes of blocks that cover them."""
    digest = sizes.astype(np.uint64)
    for start in range(0, SLICE_BYTES, ANCHOR):
        digest = (digest ^ hashed[first + np.minimum(start, sizes - ANCHOR)]) * np.uint64(0x9E3779B97F4A7C15)
        digest ^= digest >> np.uint64(32)
    return digest


def _batches_of_texts(batches: Iterator[pa.RecordBatch], place: int | str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of about ``BATCH_BYTES`` of text, or one longer document."""
    for batch in batches:
        column = batch.column(place)
        ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:][:batch.num_rows + 1]
        start = 0
        while start < batch.num_rows:
            stop = max(int(np.searchsorted(ends, ends[start] + BATCH_BYTES, "right")) - 1, start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def _rows(rows: list[tuple], kinds: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ((),) * len(names)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names=names)


def _cuts(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of equal values."""
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    return zip(first.tolist(), [*first[1:].tolist(), len(values)])


#: A slice: its document and place there, its anchor and its digest.
SLICE = np.dtype([("doc", "<i8"), ("start", "<i4"), ("size", "u1"), ("anchor", "<u8"), ("digest", "<u8")])
PACKED_TYPE = "part long, kind int, slices binary"
#: Slices to compare, slices that a smaller document has too, and slices whose text must be compared.
ASKED, COVERED, OPEN = range(3)


def _packed(slices: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, so that those that hardly change compress well."""
    return slices.view(np.uint8).reshape(-1, SLICE.itemsize).T.tobytes()


def _unpacked(packed: list[bytes]) -> np.ndarray:
    parts = [np.frombuffer(data, np.uint8).reshape(SLICE.itemsize, -1).T for data in packed]
    return np.concatenate([np.zeros((0, SLICE.itemsize), np.uint8), *parts]).view(SLICE).ravel()


def _dealt(slices: np.ndarray, part: np.ndarray, kind: int) -> list[tuple[int, int, bytes]]:
    """One row per part, its slices in the order of their documents."""
    order = np.lexsort((slices["doc"], part))
    slices, part = slices[order], part[order]
    return [(int(part[a]), kind, _packed(slices[a:b])) for a, b in _cuts(part)]


def _packed_rows(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    return _rows(rows, [pa.int64(), pa.int32(), pa.binary()], ["part", "kind", "slices"])


def _group_of(docs: np.ndarray, groups: int) -> np.ndarray:
    """The group that collects what is found out about a document."""
    mixed = docs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) % np.uint64(groups)).astype(np.int64)


def _text_slices(batch: pa.RecordBatch) -> np.ndarray:
    """All slices of a batch's texts."""
    column = batch.column("text")
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:][:len(column) + 1].astype(np.int64)
    text, ids = np.frombuffer(column.buffers()[2] or b"", np.uint8), batch.column("doc_id").to_numpy()
    found, row = [np.zeros(0, SLICE)], 0
    while row < len(column):
        stop = max(int(np.searchsorted(ends, ends[row] + PIECE_BYTES, "right")) - 1, row + 1)
        data, begins, sizes = text[ends[row]:ends[stop]], ends[row:stop] - ends[row], np.diff(ends[row:stop + 1])
        of = np.repeat(np.arange(stop - row), sizes)
        starts = np.flatnonzero(of[:max(len(data) - LENGTH + 1, 0)] == of[LENGTH - 1:])  # strings inside one text
        if len(starts):
            hashed = _block_hashes(data)
            at, first, last = _anchor_places(hashed, starts, LENGTH)
            some = np.empty(len(at), SLICE)
            some["doc"], some["start"], some["size"] = ids[row:stop][of[first]], first - begins[of[first]], last - first + LENGTH
            some["anchor"], some["digest"] = hashed[at], _slice_digests(hashed, first, last - first + LENGTH)
            found.append(some)
        row = stop
    return np.concatenate(found)


def _compared(slices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The slices with equal ones together, where each new one begins, and which of them a smaller document has too."""
    slices = slices[np.lexsort((slices["doc"], slices["digest"]))]
    anchor, digest, doc = (np.ascontiguousarray(slices[name]) for name in ("anchor", "digest", "doc"))
    new = np.append(True, (digest[1:] != digest[:-1]) | (anchor[1:] != anchor[:-1]))[:len(slices)]
    return slices, new, doc > doc[np.flatnonzero(new)][np.cumsum(new) - 1]


def _named_slices(groups: int) -> Callable:
    """Name the slices of each batch to the groups of their anchors; of equal ones only the smallest document's."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches_of_texts(batches):
            slices, _, covered = _compared(_text_slices(batch))
            asked, known = slices[~covered], slices[covered]
            group = (asked["anchor"] % np.uint64(groups)).astype(np.int64)
            # Within a group 32 more bits tell anchors apart; two that agree are merely compared.
            asked["anchor"] = asked["anchor"] // np.uint64(groups) & np.uint64(0xFFFFFFFF)
            known["anchor"] = known["digest"] = 0
            yield _packed_rows(_dealt(asked, group, ASKED)
                               + _dealt(known, _group_of(known["doc"], groups), COVERED))

    return name


def _answers(groups: int) -> Callable:
    """Compare the slices of a group's anchors; slices of an anchor that no other slice has need no answer."""

    def answer(table: pa.Table) -> pa.Table:
        kinds, packed = table.column("kind").to_pylist(), table.column("slices").to_pylist()
        slices = _unpacked([data for kind, data in zip(kinds, packed) if kind == ASKED])
        order = np.argsort(slices["anchor"])
        anchor = slices["anchor"][order]
        new = np.append(True, anchor[1:] != anchor[:-1])[:len(anchor)]
        slices, new, covered = _compared(slices[order[~(new & np.append(new[1:], True)[:len(new)])]])
        slices["digest"] = 0  # not needed any more
        # Text is needed only for anchors whose different slices stand in two documents or more.
        anchors_found, of = np.unique(slices["anchor"][new], return_inverse=True)
        owner, least = slices["doc"][new], np.full(len(anchors_found), np.iinfo(np.int64).max)
        np.minimum.at(least, of, owner)
        several = np.zeros(len(anchors_found), bool)
        several[of[owner > least[of]]] = True
        still_open = slices[~covered & several[of][np.cumsum(new) - 1]]
        slices["anchor"] = 0
        known = np.concatenate([slices[covered], _unpacked([data for kind, data in zip(kinds, packed) if kind == COVERED])])
        return pa.Table.from_batches([_packed_rows(_dealt(known, _group_of(known["doc"], groups), COVERED)
                                                   + _dealt(still_open, _group_of(still_open["doc"], groups), OPEN))])

    return answer


def _merged(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> dict[int, np.ndarray]:
    """Per document the ranges joined where they overlap or touch: start, end, start, ..."""
    sort = np.lexsort((start, doc))
    doc, start, end = doc[sort], start[sort], end[sort]
    out = {}
    for a, b in _cuts(doc):
        reach = np.maximum.accumulate(end[a:b])
        new = np.flatnonzero(np.append(True, start[a + 1:b] > reach[:-1]))
        out[int(doc[a])] = np.column_stack([start[a:b][new], reach[np.append(new[1:], b - a) - 1]]).ravel()
    return out


def _by_document(table: pa.Table) -> pa.Table:
    """One row per document: its covered ranges, and its slices whose text must be compared."""
    kinds, packed = table.column("kind").to_pylist(), table.column("slices").to_pylist()
    known, still_open = (_unpacked([data for kind, data in zip(kinds, packed) if kind == wanted]) for wanted in (COVERED, OPEN))
    spans = _merged(known["doc"], known["start"], known["start"] + known["size"])
    asked = {doc: data for doc, _, data in _dealt(still_open, still_open["doc"], OPEN)}
    rows = [(doc, spans.get(doc), asked.get(doc)) for doc in spans.keys() | asked.keys()]
    return pa.Table.from_batches([_rows(rows, [pa.int64(), pa.list_(pa.int32()), pa.binary()], ["doc_id", "repeated", "compared"])])


SHARD_TYPE = "shard long, text binary, slices binary, doc_id long, spans array<int>"


def _cut_slices(shards: int, place: int) -> Callable:
    """Cut the slices to compare out of texts, for the shards of their anchors; ranges already known pass through."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches_of_texts(batches, place):
            spans, asked = batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1)
            wanted = np.flatnonzero(asked.is_valid().to_numpy(zero_copy_only=False))
            texts, slices = [], [np.zeros(0, SLICE)]
            for text, data in zip(batch.column(place).take(pa.array(wanted)).cast(pa.binary()).to_pylist(),
                                  asked.take(pa.array(wanted)).to_pylist()):
                some = _unpacked([data])
                some = some[some["start"] + some["size"] <= len(text or b"")]  # rows that share an id may differ in text
                texts += [text[a:b] for a, b in zip(some["start"].tolist(), (some["start"] + some["size"]).tolist())]
                slices.append(some)
            every = np.concatenate(slices)
            shard = (every["anchor"] % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            every["anchor"] = 0
            rows = [(int(shard[order[a]]), END.join([texts[i] for i in order[a:b].tolist()]) + END, _packed(every[order[a:b]]), None, None)
                    for a, b in _cuts(shard[order])]
            rows += [(doc % shards, None, None, doc, found) for doc, found in zip(batch.column("doc_id").to_pylist(), spans.to_pylist())
                     if found is not None]
            yield _rows(rows, [pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.list_(pa.int32())],
                        ["shard", "text", "slices", "doc_id", "spans"])

    return cut


def _words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every place, the first one lowest; ``END`` fills up the last."""
    padded = np.concatenate([text, np.full(7, 255, np.uint8)])
    out = np.zeros(len(text), np.uint64)
    for i in range(8):
        out |= padded[i:i + len(text)].astype(np.uint64) << np.uint64(8 * i)
    return out


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes sorted by their first ``depth`` bytes or more, by Larsson-Sadakane refinement.

    After sorting by eight bytes, a suffix's rank among its equals is settled by
    the rank of what follows them, which doubles the sorted length; groups of
    one are done and drop out.
    """
    order = np.argsort(_words_at(text).byteswap(), kind="stable").astype(np.int32)
    words = _words_at(text)[order]
    rank = np.empty(len(text) + 1, np.int32)
    rank[-1] = -1
    new = np.append(True, words[1:] != words[:-1])[:len(text)]
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(text)), 0))
    sorted_to = 8
    while sorted_to < depth:
        open_places = np.flatnonzero(~(new & np.append(new[1:], True)[:len(text)]))
        if not len(open_places):
            break
        suffixes = order[open_places]
        key = (rank[suffixes].astype(np.int64) << 32) + rank[np.minimum(suffixes.astype(np.int64) + sorted_to, len(text))] + 1
        by_key = np.argsort(key, kind="stable")
        order[open_places], key = suffixes[by_key], key[by_key]
        new[open_places] = np.append(True, key[1:] != key[:-1])
        rank[order[open_places]] = np.maximum.accumulate(np.where(new, np.arange(len(text)), 0))[open_places]
        sorted_to *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, breaks: np.ndarray, most: int) -> np.ndarray:
    """Length of the prefix that each sorted suffix shares with the one before, up to ``most``, by Kasai's method.

    Where a suffix and its neighbour both follow, in the text, a pair already
    compared, their prefix is that pair's less one byte. Only other places are
    compared, and those in ``breaks``.
    """
    before = np.full(len(text), -1, np.int64)
    before[order[1:]] = order[:-1]
    compare = np.append(True, (before[1:] != before[:-1] + 1) | (before[:-1] < 0))[:len(text)] | (before < 0)
    compare[breaks] = True
    places = np.flatnonzero(compare)
    found, active, words = np.zeros(len(places), np.int64), np.flatnonzero(before[places] >= 0), _words_at(text)
    for done in range(0, most, 8):
        a, b = places[active] + done, before[places[active]] + done
        inside = np.maximum(a, b) < len(text)
        active, a, b = active[inside], a[inside], b[inside]
        differ = words[a] ^ words[b]
        lowest = differ & (~differ + np.uint64(1))
        found[active] += np.where(differ == 0, 8, np.log2(np.maximum(lowest, 1).astype(np.float64)).astype(np.int64) // 8)
        active = active[differ == 0]
    source = np.maximum.accumulate(np.where(compare, np.arange(len(text)), 0))
    full = np.zeros(len(text), np.int64)
    full[places] = found
    return np.maximum(full[source] - (np.arange(len(text)) - source), 0)[order]


def _covered(table: pa.Table) -> pa.Table:
    """Parts of a shard's documents that hold a string of a smaller document, and the ranges that passed through."""
    told = table.filter(table.column("doc_id").is_valid()).select(["doc_id", "spans"])
    table = table.filter(table.column("text").is_valid())
    if not table.num_rows:
        return told
    text = np.frombuffer(b"".join(table.column("text").to_pylist()), np.uint8)
    slices = _unpacked(table.column("slices").to_pylist())
    docs, starts, lengths = slices["doc"], slices["start"], slices["size"].astype(np.int64) + 1
    offsets = np.cumsum(lengths) - lengths
    order = suffix_array(text, LENGTH)
    prefixes = common_prefixes(text, order, offsets, SLICE_BYTES + 1)
    of = np.repeat(np.arange(len(docs)), lengths)[order]
    place = order - offsets[of]
    whole = place + LENGTH < lengths[of]
    group = np.cumsum((prefixes < LENGTH) | ~whole) - 1
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    smallest = np.minimum.reduceat(docs[of], first)
    hit = whole & (smallest[group - group[0]] < docs[of])
    at = (starts[of] + place)[hit].astype(np.int32)
    found = _rows(list(_merged(docs[of][hit], at, at + LENGTH).items()), [pa.int64(), pa.list_(pa.int32())], ["doc_id", "spans"])
    return pa.concat_tables([told, pa.Table.from_batches([found])])


def _beside(docs: DataFrame, found: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, then what ``found`` has for the same ``doc_id``, or nulls."""
    # Both uses take whole rows of ``docs`` and filter none, so that Spark shuffles the texts once for both.
    return (docs.alias("docs").join(found.alias("found"), F.col("docs.doc_id") == F.col("found.doc_id"), "left")
            .select(*(F.col(f"docs.`{name}`") for name in docs.columns), *(F.col(f"found.{name}") for name in found.columns[1:])))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: byte ranges (start, end, start, ...) that repeat a smaller document's text.

    A document has as many rows as shards know of it, or none; ranges of
    different rows may overlap. Every whole text takes part. Null texts and
    ids, and texts of less than 50 bytes, repeat nothing.
    """
    texts = id_and_text(docs).where("doc_id IS NOT NULL")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(total // GROUP_BYTES, min(total >> 18, LEAST_GROUPS)) + 1
    shards = max(total // SHARD_BYTES, min(total >> 18, LEAST_GROUPS)) + 1
    answers = (texts.mapInArrow(_named_slices(groups), PACKED_TYPE).groupBy("part").applyInArrow(_answers(groups), PACKED_TYPE)
               .groupBy("part").applyInArrow(_by_document, "doc_id long, repeated array<int>, compared binary"))
    return (_beside(docs, answers).mapInArrow(_cut_slices(shards, docs.columns.index("text")), SHARD_TYPE)
            .groupBy("shard").applyInArrow(_covered, SPANS_TYPE))


def _cut(text: bytes, spans: list[list[int]] | None) -> tuple[bytes, int]:
    """The text without the spans, and how many separate parts they removed."""
    if not spans:
        return text, 0
    edges = np.minimum(np.array([edge for part in spans for edge in part], np.int64), len(text)).reshape(-1, 2)
    depth = np.zeros(len(text) + 1, np.int32)
    np.add.at(depth, edges[:, 0], 1)
    np.add.at(depth, edges[:, 1], -1)
    removed = np.cumsum(depth)[:-1] > 0
    return np.frombuffer(text, np.uint8)[~removed].tobytes(), int(removed[:1].sum()) + int((removed[1:] & ~removed[:-1]).sum())


def _with_spans(docs: DataFrame) -> DataFrame:
    """All columns and rows of ``docs``, and last ``repeated``, the list of its span lists, null if nothing repeats."""
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list("spans").alias("repeated"))
    return _beside(docs, spans)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The same rows and columns, each ``text`` without the bytes that repeat a smaller ``doc_id``'s text.

    Characters of which only a part repeats go too, so texts stay valid. A
    text that repeats altogether becomes empty; null texts stay null.
    """
    schema, place = docs.schema, docs.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches_of_texts(batches):
            spans = batch.column(batch.num_columns - 1).to_pylist()
            texts = [text if not found else _cut(text.encode("utf-8", "surrogatepass"), found)[0].decode("utf-8", "ignore")
                     for text, found in zip(batch.column(place).to_pylist(), spans)]
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, batch.column(place).type)
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return _with_spans(docs).mapInArrow(cut, schema)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _batches_of_texts(batches):
        rows = []
        for doc_id, text, spans in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(),
                                       batch.column("repeated").to_pylist()):
            kept, parts = _cut(text, spans)
            rows.append((doc_id, len(text), len(text) - len(kept), parts, hashlib.sha256(kept).hexdigest()))
        yield _rows(rows, [*[pa.int64()] * 4, pa.string()], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses to earlier ones, and a digest of what it keeps."""
    docs = id_and_text(read_table(spark, tables_dir, "documents"))
    return _with_spans(docs).mapInArrow(
        _digests, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
