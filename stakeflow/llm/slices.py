"""Texts of any length in slices of bounded size.

``wordhash.pieces`` keeps each text whole.  Where a text may be cut at certain
bytes without changing what is measured, slices keep a very long one from
filling a task's memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from stakeflow.llm import wordhash


def byte_set(characters: str) -> np.ndarray:
    """Which of the 256 byte values are among these ASCII characters."""
    found = np.zeros(256, bool)
    found[[ord(c) for c in characters]] = True
    return found


def slices(
    texts: pa.Array, cuts: np.ndarray, limit: int = wordhash.CHUNK_BYTES
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """UTF-8 bytes, row offsets, and the index of the text that each row is of.

    A text over ``limit`` bytes is cut after bytes that are in ``cuts``, and
    becomes several rows; without such a byte it stays whole.
    """
    data, ends = wordhash.utf8(texts)
    extra, made = [], np.ones(len(texts), np.int64)
    for row in np.flatnonzero(np.diff(ends) > limit):
        first, last = int(ends[row]), int(ends[row + 1])
        while last - first > limit:
            cut = _last_cut(data, cuts, first, last, limit)
            if cut >= last:
                break
            extra.append(cut)
            made[row] += 1
            first = cut
    bounds = np.sort(np.concatenate([ends, np.array(extra, np.int64)])) if extra else ends
    owner = np.repeat(np.arange(len(texts)), made)
    first = 0
    while first < len(owner):
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(owner))
        a, b = int(bounds[first]), int(bounds[last])
        yield data[a:b], bounds[first : last + 1] - a, owner[first:last]
        first = last


def _last_cut(data: np.ndarray, cuts: np.ndarray, first: int, last: int, limit: int) -> int:
    """End of the longest slice within the limit, or of the shortest beyond it."""
    near = np.flatnonzero(cuts[data[first : first + limit]])
    if len(near):
        return first + int(near[-1]) + 1
    for at in range(first + limit, last, limit):
        far = np.flatnonzero(cuts[data[at : min(at + limit, last)]])
        if len(far):
            return at + int(far[0]) + 1
    return last
