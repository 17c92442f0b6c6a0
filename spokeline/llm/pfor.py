"""Patched frame-of-reference blocks for unsigned 32-bit integers.

Values are stored in blocks of 128. A block keeps its minimum and packs the
differences from it in as many bits as nine tenths of them need; the few that
need more are outliers, kept whole in an exception list. A directory of block
starts makes any range of values readable without unpacking what precedes it.

Layout, all little-endian: value count ``u4``, exception count ``u4``; per
block minimum ``u4``, width ``u1``, end of its exceptions ``u4`` and payload
start ``u4``; exceptions as position in block ``u1`` and difference ``u4``;
then the packed payload.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
INLINE_SHARE = 0.9
AT_ONCE = 4096
_POWERS = 2 ** np.arange(33, dtype=np.uint64)


def _pack(rows: np.ndarray, width: int) -> np.ndarray:
    if width in (8, 16, 32):
        return rows.astype(f"<u{width // 8}").view(np.uint8)
    bits = (rows[:, :, None] >> np.arange(width, dtype=np.uint32)) & np.uint32(1)
    return np.packbits(bits.astype(np.uint8).reshape(len(rows), -1), axis=1, bitorder="little")


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    if width in (8, 16, 32):
        return packed.view(f"<u{width // 8}").astype(np.uint32)
    bits = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(packed), BLOCK, width)
    return (bits.astype(np.uint32) << np.arange(width, dtype=np.uint32)).sum(axis=2, dtype=np.uint32)


def pack(values: np.ndarray) -> bytes:
    """Encode the values; the empty array gives a header alone."""
    count = len(values)
    blocks = -(-count // BLOCK)
    full = np.empty(blocks * BLOCK, np.uint32)
    full[:count] = values
    if count:
        full[count:] = values[-1]
    rows = full.reshape(blocks, BLOCK)
    low = rows.min(axis=1) if blocks else np.zeros(0, np.uint32)
    rest = rows - low[:, None]
    inline = int(np.ceil(INLINE_SHARE * BLOCK)) - 1
    typical = np.partition(rest, inline, axis=1)[:, inline] if blocks else low
    width = np.searchsorted(_POWERS, typical.astype(np.uint64), side="right").astype(np.uint8)
    outlier = rest.astype(np.uint64) >= _POWERS[width][:, None]
    where = np.nonzero(outlier)
    outliers = rest[where]
    rest[where] = 0
    sizes = width.astype(np.int64) * (BLOCK // 8)
    starts = np.cumsum(sizes) - sizes
    payload = np.zeros(int(sizes.sum()), np.uint8)
    for bits in np.unique(width[width > 0]).tolist():
        chosen = np.nonzero(width == bits)[0]
        for at in range(0, len(chosen), AT_ONCE):
            some = chosen[at:at + AT_ONCE]
            payload[starts[some][:, None] + np.arange(bits * BLOCK // 8)] = _pack(rest[some], bits)
    ends = np.cumsum(outlier.sum(axis=1))
    return b"".join((np.array([count, len(outliers)], "<u4").tobytes(), low.astype("<u4").tobytes(),
                     width.tobytes(), ends.astype("<u4").tobytes(), starts.astype("<u4").tobytes(),
                     where[1].astype(np.uint8).tobytes(), outliers.astype("<u4").tobytes(), payload.tobytes()))


def unpack(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """Decode values ``first`` to ``last`` (exclusive), touching only the blocks that hold them."""
    count, exceptions = np.frombuffer(data, "<u4", 2).tolist()
    last = count if last is None else min(last, count)
    if first >= last:
        return np.zeros(0, np.uint32)
    blocks, at = -(-count // BLOCK), 8
    parts = []
    for kind, length in (("<u4", blocks), ("u1", blocks), ("<u4", blocks), ("<u4", blocks),
                         ("u1", exceptions), ("<u4", exceptions)):
        parts.append(np.frombuffer(data, kind, length, at))
        at += parts[-1].nbytes
    low, width, ends, starts, places, outliers = parts
    payload = np.frombuffer(data, np.uint8, offset=at)
    a, b = first // BLOCK, -(-last // BLOCK)
    out = np.zeros((b - a, BLOCK), np.uint32)
    for bits in np.unique(width[a:b]).tolist():
        chosen = np.nonzero(width[a:b] == bits)[0]
        for some in (chosen[i:i + AT_ONCE] for i in range(0, len(chosen) if bits else 0, AT_ONCE)):
            packed = payload[starts[a:b][some].astype(np.int64)[:, None] + np.arange(bits * BLOCK // 8)]
            out[some] = _unpack(packed, bits)
    begin = int(ends[a - 1]) if a else 0
    end = int(ends[b - 1])
    block_of = np.searchsorted(ends[a:b], np.arange(begin, end), side="right")
    out[block_of, places[begin:end]] = outliers[begin:end]
    out += low[a:b, None]
    return out.reshape(-1)[first - a * BLOCK:last - a * BLOCK]
