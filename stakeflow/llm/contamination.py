"""Finding benchmark passages in documents with suffix arrays.

Each task builds a suffix array over the words of its documents and searches
it for every suffix of the benchmark.  Only stretches made of benchmark words
can match, so only their suffixes are sorted.  The benchmark is sent to the
tasks in blocks of bounded size; each block is one more pass over the rows,
without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.llm import wordhash

WINDOW_WORDS = 13
BLOCK_WORDS = 2_000_000
"""Benchmark words searched in one pass: 24 bytes each in a task's memory."""

BLOCK_HITS = 2_000_000
"""Places of benchmark windows in a task's texts that are listed at once, but for those of a single item."""

FOUND_TYPE = "struct<n_words:bigint, n_hit:bigint, matches:array<struct<item:string, start:int, length:int>>>"


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    found: str = "found",
    window: int = WINDOW_WORDS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """The documents with a struct column ``found``: ``n_words, n_hit, matches``.

    ``matches`` are the longest word sequences that a document shares with an
    item: the item's id as text, the first word's index and the number of
    words.  (Sequences that overlap by all but one word of a window count as one, which
    needs an item that repeats itself.)  Shared sequences count from ``window`` words, or from the whole
    item if it has fewer.  ``n_hit`` counts the document's words inside any
    match.  Null texts have no words; items without words never match.
    """
    udf = F.arrow_udf
    out = docs
    for i, block in enumerate(_blocks(benchmark, item_column, item_text_column, block_words)):
        # Sent once to each executor; a block has a fixed largest size.
        shared = docs.sparkSession.sparkContext.broadcast(Passages(*block, window))
        if i == 0:
            out = out.withColumn(found, udf(_search(shared), FOUND_TYPE)(F.col(f"`{text_column}`")))
        else:
            out = out.withColumn(
                found, udf(_search_more(shared), FOUND_TYPE)(F.col(f"`{text_column}`"), F.col(f"`{found}`"))
            )
    return out


def is_contaminated(found: str = "found", share: int = 20):
    """Whether at least one word in ``share`` lies in a benchmark passage."""
    hit, words = F.col(f"`{found}`.n_hit"), F.col(f"`{found}`.n_words")
    return (hit > 0) & (hit * share >= words)


def _blocks(benchmark: DataFrame, item: str, text: str, limit: int) -> Iterator[tuple]:
    """Item ids and word hashes, in blocks of at most ``limit`` words or one item."""
    names, hashes, total = [], [], 0
    rows = benchmark.select(F.col(f"`{item}`").cast("string"), F.col(f"`{text}`").cast("string"))
    for name, body in rows.toLocalIterator():
        words, _ = wordhash.words(*wordhash.utf8(pa.array([body], pa.string())))
        if names and total + len(words) > limit:
            yield names, hashes
            names, hashes, total = [], [], 0
        if len(words):
            names.append(name)
            hashes.append(words)
            total += len(words)
    yield names, hashes


class Passages:
    """The suffixes of a block of benchmark items, as ranks of its sorted words."""

    def __init__(self, names: list, hashes: list[np.ndarray], window: int):
        self.names, self.window = names, window
        self.words = np.unique(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
        sizes = np.array([len(x) for x in hashes], np.int64)
        # Suffixes that can hold a window; a shorter item has one.
        made = np.maximum(sizes - window + 1, np.minimum(sizes, 1))
        self.item = np.repeat(np.arange(len(hashes)), made)
        self.place = np.arange(made.sum()) - np.repeat(np.cumsum(made) - made, made)
        self.width = np.minimum(sizes, window)
        self.length = np.repeat(self.width, made)
        flat = np.searchsorted(self.words, np.concatenate(hashes)) + 1 if hashes else np.zeros(0, np.int64)
        self.text = np.concatenate([flat, np.zeros(window, np.int64)]).astype(np.int32)
        self.start = self.place + np.repeat(np.cumsum(sizes) - sizes, made)
        self.shortest = int(self.length.min()) if len(made) else 0

    def matches(self, hashes: np.ndarray, rows: np.ndarray):
        """Rows, items, first words and lengths of the longest shared sequences."""
        none = (np.zeros(0, np.int64),) * 4
        if not len(self.words) or not len(hashes):
            return none
        rank = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[rank] == hashes
        # The sequence with a 0 after each row and at words no item has.
        owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
        gap = np.zeros(len(hashes) + len(rows) - 1 + self.window, np.int32)
        at = np.arange(len(hashes)) + owner
        gap[at] = np.where(known, rank + 1, 0)
        # How many known words follow from each place; too few can't match.
        zeros = np.flatnonzero(gap == 0)
        run = zeros[np.searchsorted(zeros, at)] - at
        suffixes = at[run >= self.shortest]
        if not len(suffixes):
            return none
        suffixes = suffixes[self._order(gap, suffixes)]
        low = self._find(gap, suffixes, False)
        high = self._find(gap, suffixes, True)
        return self._longest(suffixes, low, high, owner, at, rows)

    def _order(self, text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        """Suffix array order, as far as the window reaches."""
        return np.lexsort([text[suffixes + k] for k in range(self.window - 1, -1, -1)])

    def _find(self, text: np.ndarray, suffixes: np.ndarray, after: bool) -> np.ndarray:
        """Binary search of all benchmark suffixes: the first place not below (or above) them."""
        low, high = np.zeros(len(self.start), np.int64), np.full(len(self.start), len(suffixes))
        while (open_ := low < high).any():
            middle = (low + high) // 2
            probe = suffixes[np.minimum(middle, len(suffixes) - 1)]
            order, same = np.zeros(len(low), np.int8), open_.copy()
            for k in range(self.window):
                same &= k < self.length
                if not same.any():
                    break
                a, b = text[probe[same] + k], self.text[self.start[same] + k]
                order[same] = np.sign(a.astype(np.int64) - b)
                same &= order == 0
            right = open_ & ((order < 0) | (after & (order == 0)))
            low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
        return low

    def _longest(self, suffixes, low, high, owner, at, rows):
        """Stretches of a row's words covered by an item's windows.

        Equal windows of an item share one range of suffixes and its different ones
        share none, so an item has at most one hit per word, however often words
        repeat.  Items are taken together up to ``BLOCK_HITS`` hits.
        """
        found = np.flatnonzero(high > low)
        found = found[np.lexsort([low[found], self.item[found]])]
        item, low, high = self.item[found], low[found], high[found]
        new = np.ones(len(found), bool)
        new[1:] = (item[1:] != item[:-1]) | (low[1:] != low[:-1])
        item, low, high = item[new], low[new], high[new]
        total = np.concatenate([[0], np.cumsum(high - low)])
        parts, first = [], 0
        while first < len(item):
            last = max(int(np.searchsorted(total, total[first] + BLOCK_HITS, side="right")) - 1, first + 1)
            last = int(np.searchsorted(item, item[last - 1], side="right"))
            count = (high - low)[first:last]
            shift = np.repeat(low[first:last] - (total[first:last] - total[first]), count)
            word = np.searchsorted(at, suffixes[np.arange(count.sum()) + shift])
            parts.append(self._stretches(np.repeat(item[first:last], count), word, owner, rows))
            first = last
        return tuple(np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 4

    def _stretches(self, item, word, owner, rows):
        """Join windows that begin at neighbouring words of a row."""
        order = np.lexsort([word, item])
        item, word = item[order], word[order]
        row = owner[word]
        first = np.ones(len(word), bool)
        first[1:] = (item[1:] != item[:-1]) | (word[1:] != word[:-1] + 1) | (row[1:] != row[:-1])
        start = np.flatnonzero(first)
        last = np.append(start[1:], len(word)) - 1
        return row[start], item[start], word[start] - rows[row[start]], word[last] - word[start] + self.width[item[start]]


def _found(passages: Passages, texts: pa.Array, before: pa.Array | None) -> pa.Array:
    hashes, rows = wordhash.words(*wordhash.utf8(texts))
    row, item, start, length = passages.matches(hashes, rows)
    matches: list[list] = [[] for _ in range(len(texts))]
    if before is not None:
        matches = [x["matches"] for x in before.to_pylist()]
    for r, i, s, n in zip(row.tolist(), item.tolist(), start.tolist(), length.tolist()):
        matches[r].append({"item": passages.names[i], "start": s, "length": n})
    counts = np.diff(rows)
    hit = np.zeros(len(texts), np.int64)
    for r in [r for r, x in enumerate(matches) if x]:
        edge = np.zeros(counts[r] + 1, np.int64)
        np.add.at(edge, [m["start"] for m in matches[r]], 1)
        np.add.at(edge, [m["start"] + m["length"] for m in matches[r]], -1)
        hit[r] = np.count_nonzero(np.cumsum(edge))
    kind = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(hit), pa.array(matches, kind)], names=["n_words", "n_hit", "matches"]
    )


def _in_pieces(passages: Passages, texts: pa.Array, before: pa.Array | None = None) -> pa.Array:
    columns = [texts] if before is None else [texts, before]
    batch = pa.RecordBatch.from_arrays(columns, names=["text", "before"][: len(columns)])
    parts = [_found(passages, *p.columns, *[None] * (2 - len(columns))) for p in wordhash.pieces(batch, "text")]
    return pa.concat_arrays(parts) if parts else _found(passages, texts, before)


def _search(shared):
    def search(texts: pa.Array) -> pa.Array:
        return _in_pieces(shared.value, texts)

    return search


def _search_more(shared):
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        return _in_pieces(shared.value, texts, before)

    return search
