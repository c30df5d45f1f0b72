"""Hashing the words and shingles of many texts at once.

The helpers run inside Arrow tasks.  They read the UTF-8 bytes of a string
column without making a Python object per word: words get 64-bit hashes from
prefix sums of a polynomial, so the cost is a few array passes per byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
"""Text bytes handled at once; a longer text is handled alone."""

SHINGLE_WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finalizer of the splitmix64 generator)."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_table() -> np.ndarray:
    """Value of each byte in a word hash, 0 for separators.

    Words are runs of digits, ASCII letters and non-ASCII characters; ASCII
    capitals count as small letters.
    """
    code = np.arange(256)
    code[65:91] += 32
    inside = (code >= 128) | ((code >= 48) & (code < 58)) | ((code >= 97) & (code < 123))
    return np.where(inside, mix(code.astype(np.uint64) + np.uint64(1)) | np.uint64(1), np.uint64(0))


WORD_TABLE = word_table()


def pieces(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices whose texts hold about ``limit`` bytes."""
    _, ends = utf8(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def text_pieces(texts: pa.Array) -> Iterator[pa.Array]:
    """``pieces`` of a single column."""
    for part in pieces(pa.RecordBatch.from_arrays([texts], names=["text"]), "text"):
        yield part.column(0)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the n + 1 offsets of its rows (null: empty)."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type)
    ends = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    ends = ends[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, ends - ends[0]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_cache: dict[str, np.ndarray] = {}


def _cached_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n > 2 * CHUNK_BYTES:
        return _powers(_BASE, n), _powers(_INVERSE, n)
    if "up" not in _cache or len(_cache["up"]) <= n:
        size = max(n, CHUNK_BYTES)
        _cache["up"], _cache["down"] = _powers(_BASE, size), _powers(_INVERSE, size)
    return _cache["up"], _cache["down"]


def spans(data: np.ndarray, ends: np.ndarray, table: np.ndarray = WORD_TABLE) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word, and the byte after its last one."""
    inside = table[data] != 0
    # A word starts where the byte before is a separator or belongs to another row.
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[ends] = False
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[ends] = False
    return np.flatnonzero(inside & ~before[:-1]), np.flatnonzero(inside & ~after[1:]) + 1


def words(data: np.ndarray, ends: np.ndarray, table: np.ndarray = WORD_TABLE):
    """Hashes of all words, and the n + 1 offsets of the rows into them."""
    starts, stops = spans(data, ends, table)
    up, down = _cached_powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * up[: len(data)], out=total[1:])
    return mix((total[stops] - total[starts]) * down[starts]), np.searchsorted(starts, ends)


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def stretches(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hashes of the bytes between each bound and the next one."""
    up, down = _cached_powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=total[1:])
    return mix((total[bounds[1:]] - total[bounds[:-1]]) * down[bounds[:-1]])


def shingles(hashes: np.ndarray, rows: np.ndarray, size: int = SHINGLE_WORDS):
    """Hashes of all runs of ``size`` words, with row offsets.

    A row with fewer words, but not none, has one shingle of all its words.
    """
    count = np.diff(rows)
    short = (count > 0) & (count < size)
    made = np.where(short, 1, np.maximum(count - size + 1, 0))
    ends = np.concatenate([[0], np.cumsum(made)])
    first = np.repeat(rows[:-1] - ends[:-1], made) + np.arange(ends[-1])
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    limit = np.repeat(rows[1:], made)
    out = np.zeros(len(first), np.uint64)
    for k in range(size):
        part = padded[first + k]
        if short.any():
            part = np.where(first + k < limit, part, np.uint64(0))
        out = mix(out + part + np.uint64(k + 1))
    return out, ends
