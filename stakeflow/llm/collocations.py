"""Phrases of two to four words that stand together more often than their parts suggest.

All counts come from suffixes of the texts cut off after four words.  Suffixes
are dealt out by their first words: a group holds as many prefixes as fit its
memory budget, and a prefix too frequent for one group is split by its next
word.  Each group sorts its suffixes into the leaves of a tree, whose totals
are the counts of all phrases on the way from the root.

Rare phrases would make up nearly all of that work.  So one pass before adds up
hashed counters of a fixed size; a phrase whose counter stays below the
threshold is rare for certain and ends its suffix early.  Counters shared by
chance keep some rare phrases until their true count is known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakeflow.llm import wordhash
from stakeflow.llm.slices import byte_set, slices
from stakeflow.runtime import materialize

MAX_WORDS = 4
MIN_COUNT = 30
ABSORBED_PERCENT = 80
"""A phrase goes if a longer one around it makes up this share of its occurrences."""

GROUP_SUFFIXES = 1_000_000
"""Different suffixes of one group, about 200 bytes each while it is sorted."""

COUNTER_BITS = 26
BLOCK_BITS = 16
PREFIXES = 1 << 12
BUFFER_WORDS = 1 << 20

_STOPS = byte_set(".,;:!?\n\x0b\f\r")
_SMALL = np.arange(256, dtype=np.uint8) + np.where((np.arange(256) >= 65) & (np.arange(256) < 91), 32, 0).astype(np.uint8)
_WORD_TABLE = np.where(_STOPS | byte_set(" \t"), np.uint64(0), wordhash.BYTE_VALUES[_SMALL])

WORD_COLUMNS = [f"w{i}" for i in range(1, MAX_WORDS + 1)]
KEYS = ", ".join(f"{w} bigint" for w in WORD_COLUMNS)


def mine_collocations(
    docs: DataFrame,
    group_column: str = "lang",
    text_column: str = "text",
    min_count: int = MIN_COUNT,
    most: int = 2000,
    counter_bits: int = COUNTER_BITS,
    group_suffixes: int = GROUP_SUFFIXES,
) -> DataFrame:
    """The ``most`` strongest phrases of each group: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has two to four words without a stop or line end between them and
    occurs ``a >= min_count`` times.  Cut in two, its parts occur ``l`` and
    ``r`` times, and the score is ``2000000 * a / (l + r)``, rounded down, at the
    weakest cut (the first of equal ones).  ``n`` is the number of words of the
    group.  Phrases that mostly occur within a longer one are left out.  Equal
    scores are ordered by ``a``, then by phrase.  Null groups are ``und``; null
    texts have no words; repeated rows count as often as they occur.
    """
    spark = docs.sparkSession
    group = F.coalesce(F.col(f"`{group_column}`").cast("string"), F.lit("und"))
    texts = docs.select(group.alias("lang"), F.xxhash64(group).alias("salt"), F.col(f"`{text_column}`").cast("string").alias("text"))
    frequent = spark.sparkContext.broadcast(_frequent_phrases(texts, min_count, counter_bits))
    found = materialize(texts.mapInArrow(_suffixes(frequent, counter_bits), f"{KEYS}, n bigint, lang string, word string"))
    # Each task has seen the same frequent phrases: added up, few suffixes are left.
    suffixes = materialize(found.where("lang is null").groupBy(*WORD_COLUMNS).agg(F.sum("n").alias("n")))
    groups = _deal_out(spark, suffixes, group_suffixes)
    leaves = groups.groupBy("depth", "group").applyInArrow(_count_phrases(min_count), f"{KEYS}, a bigint")
    phrases = materialize(leaves.groupBy(*WORD_COLUMNS).agg(F.sum("a").alias("a")).where(F.col("a") >= min_count))
    words = found.where("word is not null").groupBy("w1").agg(F.min(F.struct("lang", "word")).alias("word"))
    sizes = found.where("lang is not null and word is null").groupBy("lang").agg(F.sum("n").alias("n"))
    scored = _without_absorbed(_weakest_cuts(phrases), phrases)
    return _strongest(scored, words, most).join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


class Words:
    """The words of some texts: hashes that differ by group, and which ones follow in the same piece."""

    def __init__(self, data: np.ndarray, ends: np.ndarray, salt: np.ndarray):
        hashes, self.rows = wordhash.words(data, ends, _WORD_TABLE)
        self.data, (self.starts, self.stops) = data, wordhash.spans(data, ends, _WORD_TABLE)
        row = np.repeat(np.arange(len(salt)), np.diff(self.rows))
        # Never 0, which stands for no word.
        self.hashes = wordhash.mix(hashes ^ salt[row]) | np.uint64(1)
        stops = np.concatenate([[0], np.cumsum(_STOPS[data])])[self.starts]
        self.piece = stops + row * (len(data) + 1)

    def phrases(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length from 1: the hash of the phrase starting at each word, and whether there is one."""
        total, n = self.hashes, len(self.hashes)
        yield total, np.ones(n, bool)
        for k in range(1, MAX_WORDS):
            there = np.zeros(n, bool)
            there[: max(n - k, 0)] = self.piece[k:] == self.piece[: max(n - k, 0)]
            total = wordhash.mix(wordhash.mix(total) + self.later(k))
            yield total, there

    def later(self, k: int) -> np.ndarray:
        """The k-th word after each one."""
        return np.concatenate([self.hashes[k:], np.zeros(min(k, len(self.hashes)), np.uint64)])

    def text(self, word: int) -> str:
        return _SMALL[self.data[self.starts[word] : self.stops[word]]].tobytes().decode()


def _words_of(batch: pa.RecordBatch) -> Iterator[tuple[Words, np.ndarray]]:
    """Words of a batch, slice by slice, with the text that each row is of."""
    salt = batch.column("salt").to_numpy().view(np.uint64)
    for data, ends, owner in slices(batch.column("text"), _STOPS):
        yield Words(data, ends, salt[owner]), owner


def _frequent_phrases(texts: DataFrame, min_count: int, bits: int) -> np.ndarray:
    """A bit per counter: whether the phrases that share it occur ``min_count`` times in all."""
    block = 1 << min(BLOCK_BITS, bits)
    most = np.uint8(min(min_count, 255))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, np.uint8)
        waiting, size = [], 0

        def add() -> None:
            place, seen = np.unique(np.concatenate(waiting), return_counts=True)
            total[place] = np.minimum(total[place] + np.minimum(seen, most), most)

        for batch in batches:
            for words, _ in _words_of(batch):
                for phrase, there in words.phrases():
                    waiting.append((phrase[there] >> np.uint64(64 - bits)).astype(np.int32))
                    size += len(waiting[-1])
                if size >= BUFFER_WORDS:
                    add()
                    waiting, size = [], 0
        if size:
            add()
        total = total.reshape(-1, block)
        used = np.flatnonzero(total.any(axis=1))
        for first in range(0, len(used), 64):
            part = used[first : first + 64]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), pa.array([x.tobytes() for x in total[part]], pa.binary())], names=["block", "seen"]
            )

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(block, np.uint16)
        for batch in batches:
            number = batch.column("block")[:1]
            for seen in batch.column("seen"):
                total = np.minimum(total + np.frombuffer(seen.as_buffer(), np.uint8), most).astype(np.uint16)
        yield pa.RecordBatch.from_arrays([number, pa.array([np.packbits(total >= most).tobytes()], pa.binary())], names=["block", "bits"])

    found = np.zeros((1 << bits) // 8, np.uint8).reshape(-1, block // 8)
    for row in texts.mapInArrow(count, "block int, seen binary").groupBy("block").applyInArrow(add_up, "block int, bits binary").collect():
        found[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


def _suffixes(frequent, bits: int):
    """Suffixes of frequent phrases with their number, the words in them as text, and all words of each group."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, known, sizes = SuffixBuffer(), np.zeros(0, np.uint64), {}
        for batch in batches:
            names = batch.column("lang")
            for words, owner in _words_of(batch):
                counts = np.diff(words.rows)
                for name, n in zip(names.take(pa.array(owner)).to_pylist(), counts.tolist()):
                    sizes[name] = sizes.get(name, 0) + n
                depth, open_ = np.zeros(len(words.hashes), np.int64), np.ones(len(words.hashes), bool)
                for phrase, there in words.phrases():
                    counter = phrase >> np.uint64(64 - bits)
                    set_ = frequent.value[counter >> np.uint64(3)] >> (7 - (counter & np.uint64(7)).astype(np.uint8)) & 1
                    # A phrase is rare if the one without its first or its last word is.
                    if (depth > 0).any():
                        open_[:-1] &= open_[1:]
                    open_ &= there & (set_ == 1)
                    depth += open_
                buffer.add(np.stack([np.where(depth > k, words.later(k), np.uint64(0)) for k in range(MAX_WORDS)]))
                if buffer.size > BUFFER_WORDS:
                    buffer.merge()
                if buffer.size > BUFFER_WORDS // 2 and len(buffer.parts) == 1:
                    yield from buffer.rows()
                reach = np.zeros(len(depth), bool)
                for k in range(MAX_WORDS):
                    reach[k:] |= (depth > max(k, 1))[: len(depth) - k]
                used = np.flatnonzero(reach)
                hashes, first = np.unique(words.hashes[used], return_index=True)
                new = np.append(known, np.uint64(0))[np.searchsorted(known, hashes)] != hashes
                if new.any():
                    known = np.sort(np.concatenate([known, hashes[new]])) if len(known) < BUFFER_WORDS else hashes
                    place = used[first[new]]
                    row = owner[np.searchsorted(words.rows, place, side="right") - 1]
                    yield _rows(hashes[new][None], None, names.take(pa.array(row)), [words.text(i) for i in place])
        if buffer.parts:
            buffer.merge()
        yield from buffer.rows()
        yield _rows(np.zeros((1, len(sizes)), np.uint64), list(sizes.values()), list(sizes), None)

    return cut


class SuffixBuffer:
    """Suffixes of a task, equal ones added up."""

    def __init__(self):
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, words: np.ndarray) -> None:
        words = words[:, words[0] != 0]
        self.parts.append(_add_up(words, np.ones(words.shape[1], np.int64)))
        self.size += len(self.parts[-1][1])

    def merge(self) -> None:
        words, n = zip(*self.parts)
        self.parts = [_add_up(np.concatenate(words, axis=1), np.concatenate(n))]
        self.size = len(self.parts[0][1])

    def rows(self) -> Iterator[pa.RecordBatch]:
        for words, n in self.parts:
            for first in range(0, len(n), 1 << 16):
                part = slice(first, first + (1 << 16))
                yield _rows(words[:, part], n[part], None, None)
        self.__init__()


def _add_up(words: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    key = words[0]
    for more in words[1:]:
        key = wordhash.mix(wordhash.mix(key) + more)
    _, first, place = np.unique(key, return_index=True, return_inverse=True)
    return words[:, first], np.bincount(place, n, len(first)).astype(np.int64)


def _rows(words: np.ndarray, n, lang, word) -> pa.RecordBatch:
    size = words.shape[1]
    columns = [pa.array(words[k].view(np.int64)) if k < len(words) else pa.nulls(size, pa.int64()) for k in range(MAX_WORDS)]
    for values, kind in ((n, pa.int64()), (lang, pa.string()), (word, pa.string())):
        columns.append(pa.nulls(size, kind) if values is None else values if isinstance(values, pa.Array) else pa.array(values, kind))
    return pa.RecordBatch.from_arrays(columns, names=[*WORD_COLUMNS, "n", "lang", "word"])


def _deal_out(spark: SparkSession, suffixes: DataFrame, limit: int) -> DataFrame:
    """Suffixes with ``depth, group``: all that share their first ``depth`` words are in one group.

    Prefixes are taken in hashed bundles, so their sizes fit the driver however
    many words there are.  Bundles within the limit share groups; the suffixes
    of a larger one are dealt out by one more word.
    """
    dealt = []
    for depth in range(1, MAX_WORDS):
        bundle = F.pmod(F.xxhash64(*WORD_COLUMNS[:depth]), F.lit(PREFIXES)).cast("int")
        suffixes = suffixes.withColumn("bundle", bundle)
        size = np.zeros(PREFIXES, np.int64)
        for row in suffixes.groupBy("bundle").count().collect():
            size[row["bundle"]] = row["count"]
        small = np.where(size <= limit, size, 0)
        group = np.where(size <= limit, np.cumsum(small) // max(limit, 1), -1)
        # One number per bundle.
        place = F.broadcast(spark.createDataFrame(pa.table({"bundle": np.arange(PREFIXES, dtype=np.int32), "group": group})))
        placed = suffixes.join(place, "bundle").drop("bundle")
        dealt.append(placed.where("group >= 0").withColumn("depth", F.lit(depth)))
        left = int((size - small).sum())
        if not left:
            break
        suffixes = placed.where("group < 0").drop("group")
    else:
        parts = 2 * left // limit + 1
        dealt.append(suffixes.select("*", F.pmod(F.xxhash64(*WORD_COLUMNS), F.lit(parts)).alias("group"), F.lit(MAX_WORDS).alias("depth")))
    whole = dealt[0]
    for part in dealt[1:]:
        whole = whole.unionByName(part)
    return whole


def _count_phrases(min_count: int):
    """Counts of all phrases in a group's tree of suffixes.

    Phrases shorter than the group's prefix have more suffixes in other groups:
    their counts are parts of the whole, and go on whatever their size.
    """

    def count(table: pa.Table) -> pa.Table:
        words = np.stack([table[w].to_numpy() for w in WORD_COLUMNS])
        n, depth = table["n"].to_numpy(), table["depth"][0].as_py()
        order = np.lexsort(words[::-1])
        words, n = words[:, order], n[order]
        new = np.zeros(len(n), bool)
        new[0] = True
        found, counts = [], []
        for k in range(MAX_WORDS):
            new[1:] |= words[k, 1:] != words[k, :-1]
            first = np.flatnonzero(new)
            total = np.add.reduceat(n, first)
            keep = (words[k, first] != 0) & ((total >= min_count) | (k + 1 < depth))
            phrase = words[:, first[keep]].copy()
            phrase[k + 1 :] = 0
            found.append(phrase)
            counts.append(total[keep])
        return pa.table({**dict(zip(WORD_COLUMNS, np.concatenate(found, axis=1))), "a": np.concatenate(counts)})

    return count


def _part(first: int, size: int, names: list[str]) -> list[Column]:
    """``size`` words from the ``first`` on, as a phrase of its own."""
    words = [F.col(WORD_COLUMNS[i]) for i in range(first, first + size)]
    return [x.alias(name) for x, name in zip([*words, *[F.lit(0).cast("bigint")] * (MAX_WORDS - size)], names)]


def _weakest_cuts(phrases: DataFrame) -> DataFrame:
    """``w1..w4, a, l, r, score`` of all phrases of two words or more."""
    left, right = [f"l{i}" for i in range(1, MAX_WORDS + 1)], [f"r{i}" for i in range(1, MAX_WORDS + 1)]
    cuts = [
        F.when(
            F.col(WORD_COLUMNS[k]) != 0, F.struct(F.lit(k).alias("k"), *_part(0, k, left), *_part(k, MAX_WORDS - k, right))
        )
        for k in range(1, MAX_WORDS)
    ]
    parts = phrases.where("w2 != 0").select(*WORD_COLUMNS, "a", F.explode(F.array_compact(F.array(*cuts))).alias("cut"))
    parts = parts.select(*WORD_COLUMNS, "a", "cut.*")
    for side, names in (("l", left), ("r", right)):
        parts = parts.join(phrases.toDF(*names, side), names).drop(*names)
    # Decimals: the product may not fit 64 bits.
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    return (
        parts.groupBy(*WORD_COLUMNS, "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select(*WORD_COLUMNS, "a", "cut.l", "cut.r", "cut.score")
    )


def _without_absorbed(scored: DataFrame, phrases: DataFrame) -> DataFrame:
    """The phrases that don't mostly occur within one longer phrase."""
    inner = [
        F.when(
            (F.col(WORD_COLUMNS[first + size - 1]) != 0) & (F.lit(first > 0) | (F.col(WORD_COLUMNS[size]) != 0)),
            F.struct(*_part(first, size, WORD_COLUMNS)),
        )
        for size in range(2, MAX_WORDS)
        for first in range(MAX_WORDS - size + 1)
    ]
    around = (
        phrases.where("w3 != 0").select("a", F.explode(F.array_compact(F.array(*inner))).alias("x"))
        .groupBy(*[F.col(f"x.{w}").alias(w) for w in WORD_COLUMNS]).agg(F.max("a").alias("longer"))
    )
    return scored.join(around, WORD_COLUMNS, "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < ABSORBED_PERCENT * F.col("a"))
    )


def _strongest(scored: DataFrame, words: DataFrame, most: int) -> DataFrame:
    """The first phrases of each group, as text."""
    named = scored.join(words.select("w1", "word.lang", F.col("word.word").alias("t1")), "w1")
    order = [F.desc("score"), F.desc("a")]
    # Only phrases that can still be among the first need their other words.
    named = named.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
    for k in range(2, MAX_WORDS + 1):
        named = named.join(words.select(F.col("w1").alias(f"w{k}"), F.col("word.word").alias(f"t{k}")), f"w{k}", "left")
    phrase = F.concat_ws(" ", *[f"t{k}" for k in range(1, MAX_WORDS + 1)])
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")).cast("bigint")
    return named.withColumn("phrase", phrase).withColumn("rank", place).where(F.col("rank") <= most)
