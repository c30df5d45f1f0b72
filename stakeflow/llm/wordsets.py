"""Bounded samples of documents as sets of word hashes, and linear algebra on them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeflow.llm import wordhash

BLOCK_ROWS = 500


def sample_groups(docs: DataFrame, by: Column, group: Column, wanted: int, counts: dict) -> DataFrame:
    """About ``wanted`` rows of each group, chosen by a hash of ``by`` in one pass: always the same ones.

    ``counts`` holds the rows of each group; rows of other groups are left out.
    Rows that are equal in ``by`` are chosen together, so where there are such
    rows ``counts`` has to come from ``distinct_counts``.
    """
    if not counts:
        return docs.where(F.lit(False))
    whole = 1 << 40
    limit = F.create_map(
        *[F.lit(x) if i == 0 else F.lit(min(int(wanted / n * whole), whole)).cast("bigint") for x, n in counts.items() for i in (0, 1)]
    )
    return docs.where(F.pmod(F.xxhash64(F.lit("sample"), by), F.lit(whole)) < F.try_element_at(limit, group))


def distinct_counts(docs: DataFrame, by: Column, group: str) -> dict:
    """How many different values of ``by`` each group has."""
    return {r[0]: r[1] for r in docs.groupBy(group).agg(F.count_distinct(F.xxhash64(by))).collect()}


def distinct_words(batch_text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word hashes of each text, with row offsets."""
    hashes, rows = wordhash.words(*wordhash.utf8(batch_text))
    sets = [np.unique(hashes[a:b]) for a, b in zip(rows, rows[1:])]
    ends = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int64)
    return (np.concatenate(sets) if sets else hashes), ends


def collect_word_sets(sample: DataFrame, text_column: str, *labels: str) -> tuple[list[np.ndarray], list[list]]:
    """Distinct word sets with their label columns of a bounded sample, made in the tasks.

    Copies of a text count once, so a group of them can't outgrow the sample.
    """

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in wordhash.pieces(batch, "text"):
                words, ends = distinct_words(part.column("text"))
                sets = pa.array([words[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([sets, *part.columns[1:]], names=["words", *labels])

    source = sample.select(F.col(f"`{text_column}`").cast("string").alias("text"), *[F.col(x) for x in labels])
    kinds = ", ".join(f"`{x}` {source.schema[x].dataType.simpleString()}" for x in labels)
    rows = source.mapInArrow(make, "words binary" + (f", {kinds}" if kinds else "")).distinct().collect()
    rows.sort()
    return [np.frombuffer(r[0], np.uint64) for r in rows], [[r[i + 1] for r in rows] for i in range(len(labels))]


def sum_arrays(rows: DataFrame, make, size: int) -> np.ndarray:
    """Sum of the arrays of ``size`` numbers that ``make`` gives for the batches of a table.

    Tasks add up their batches, and Spark adds up the tasks by position, so the
    driver gets ``size`` numbers however many tasks there are.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += make(batch)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], names=["place", "value"])

    found = np.zeros(size)
    for place, value in rows.mapInArrow(add, "place bigint, value double").groupBy("place").agg(F.sum("value")).collect():
        found[place] = value
    return found


class SparseRows:
    """Which of the chosen features each row has."""

    def __init__(self, words: np.ndarray, ends: np.ndarray, features: np.ndarray):
        self.n, self.m = len(ends) - 1, len(features)
        if self.m:
            spot = np.minimum(np.searchsorted(features, words), self.m - 1)
            here = features[spot] == words
        else:
            spot, here = np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        self.column = spot[here]
        self.row = np.repeat(np.arange(self.n), np.diff(ends))[here]
        self.count = np.bincount(self.row, minlength=self.n)

    @classmethod
    def of_texts(cls, hashes: np.ndarray, rows: np.ndarray, features: np.ndarray) -> SparseRows:
        """The same from all words of the texts, repeats included."""
        found = cls(hashes, rows, features)
        once = np.unique(found.row * max(found.m, 1) + found.column)
        found.row, found.column = once // max(found.m, 1), once % max(found.m, 1)
        found.count = np.bincount(found.row, minlength=found.n)
        return found

    @classmethod
    def of(cls, sets: list[np.ndarray], features: np.ndarray) -> SparseRows:
        """The same from one array per row, some rows at a time."""
        found = cls(np.zeros(0, np.uint64), np.zeros(1, np.int64), features)
        found.n = len(sets)
        columns, rows = [found.column.astype(np.int32)], [found.row.astype(np.int32)]
        for first in range(0, len(sets), BLOCK_ROWS):
            block = sets[first : first + BLOCK_ROWS]
            part = cls(np.concatenate(block), np.concatenate([[0], np.cumsum([len(x) for x in block])]), features)
            columns.append(part.column.astype(np.int32))
            rows.append((part.row + first).astype(np.int32))
        found.column, found.row = np.concatenate(columns), np.concatenate(rows)
        found.count = np.bincount(found.row, minlength=found.n)
        return found

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], minlength=self.n)

    def transposed_dot(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, values[self.row], minlength=self.m)
