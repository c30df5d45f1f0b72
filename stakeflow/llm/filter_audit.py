"""How quality filters interact: what each removes, for every order of applying them.

Only one count per combination of failed filters is needed.  These counts form
a tensor with one axis of length 2 (passed, failed) per filter, and every
figure of the report is a contraction of it.
"""

from __future__ import annotations

from itertools import permutations
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.llm import wordhash
from stakeflow.llm.slices import byte_set, slices
from stakeflow.runtime import materialize

FILTERS = "ABCDE"
"""Short, repetitive, loud, with symbols, copied."""

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3

_WHITE = byte_set(" \t\n\x0b\f\r")
_CAPITAL = byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_SYMBOL = byte_set("#$%&*|")
_FOLLOWING = (np.arange(256) & 0xC0) == 0x80
_WORD_TABLE = np.where(_WHITE, np.uint64(0), wordhash.BYTE_VALUES)

PASSED, FAILED, ANY = np.array([1, 0]), np.array([0, 1]), np.array([1, 1])


def failed_text_filters(texts: pa.Array) -> np.ndarray:
    """Bit i is set where a text fails filter i of the first four; null is the empty text."""
    n = len(texts)
    words, distinct, capitals, symbols, chars = np.zeros((5, n), np.int64)
    # Texts that come in several slices: their distinct words are gathered across slices.
    long = np.flatnonzero(np.diff(wordhash.utf8(texts)[1]) > wordhash.CHUNK_BYTES)
    found = {text: np.zeros(0, np.uint64) for text in long.tolist()}
    for data, ends, owner in slices(texts, _WHITE):
        hashes, rows = wordhash.words(data, ends, _WORD_TABLE)
        for total, seen in ((capitals, _CAPITAL[data]), (symbols, _SYMBOL[data]), (chars, ~_FOLLOWING[data])):
            np.add.at(total, owner, np.diff(np.concatenate([[0], np.cumsum(seen)])[ends]))
        np.add.at(words, owner, np.diff(rows))
        row = np.repeat(owner, np.diff(rows))
        # One sort for all texts of the slice: equal words of different texts get different values.
        _, once = np.unique(hashes ^ wordhash.mix(row.astype(np.uint64)), return_index=True)
        np.add.at(distinct, row[once], 1)
        for text in np.intersect1d(owner, long).tolist():
            found[text] = np.union1d(found[text], hashes[row == text])
    for text, seen in found.items():
        distinct[text] = len(seen)
    fails = (
        words < MIN_WORDS,
        100 * distinct < MIN_DISTINCT_PERCENT * words,
        100 * capitals > MAX_CAPITALS_PERCENT * chars,
        symbols > 0,
    )
    return sum(x.astype(np.int32) << i for i, x in enumerate(fails))


def combinations(
    docs: DataFrame,
    labels: DataFrame,
    part_column: str = "lang",
    id_column: str = "doc_id",
    text_column: str = "text",
    good_column: str = "quality",
    toxic_column: str = "toxic",
) -> DataFrame:
    """``part, failed, n, good, toxic``: documents per part and combination of failed filters.

    Bit i of ``failed`` stands for filter i of ``FILTERS``.  A text fails the
    last one if a document with a smaller id has the same text.  Ids are
    unique; of repeated rows of one id, one counts as the first and the others
    as its copies, and a null id comes before all others.  ``good`` and
    ``toxic`` count the documents labelled 1; of several labels of a document
    the largest counts.  A null part is the empty text.
    """

    @F.arrow_udf("int")
    def failed(texts: pa.Array) -> pa.Array:
        return pa.array(failed_text_filters(texts), pa.int32())

    text = F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))
    rows = docs.select(
        F.col(f"`{id_column}`").alias("id"),
        F.coalesce(F.col(f"`{part_column}`").cast("string"), F.lit("")).alias("part"),
        failed(text).alias("failed"),
        # Two 64-bit hashes: different texts never meet.
        F.xxhash64(text).alias("h"),
        F.xxhash64(F.lit(1), text).alias("g"),
    )
    marks = labels.groupBy(F.col(f"`{id_column}`").alias("id")).agg(
        F.max(F.when(F.col(f"`{good_column}`") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col(f"`{toxic_column}`") == 1, 1).otherwise(0)).alias("toxic"),
    )
    rows = materialize(rows.join(marks, "id", "left").fillna(0, ["good", "toxic"]))
    # All documents less the first one of each text are copies: no group of equal texts has to meet.
    kind = ["part", "failed", "good", "toxic"]
    first = rows.groupBy("h", "g").agg(F.min(F.struct("id", *kind)).alias("first")).select("first.*")
    counted = rows.groupBy(*kind).agg(F.count("*").alias("n"), F.lit(0).cast("bigint").alias("firsts")).unionByName(
        first.groupBy(*kind).agg(F.lit(0).cast("bigint").alias("n"), F.count("*").alias("firsts"))
    )
    counted = counted.groupBy(*kind).agg(F.sum("n").alias("n"), F.sum("firsts").alias("firsts"))
    copied = 1 << (len(FILTERS) - 1)
    split = F.explode(
        F.array(
            F.struct(F.col("failed"), F.col("firsts").alias("n")),
            F.struct((F.col("failed") + copied).alias("failed"), (F.col("n") - F.col("firsts")).alias("n")),
        )
    )
    return (
        counted.select("part", "good", "toxic", split.alias("x"))
        .groupBy("part", F.col("x.failed").alias("failed"))
        .agg(
            F.sum("x.n").alias("n"),
            F.sum(F.col("x.n") * F.col("good")).alias("good"),
            F.sum(F.col("x.n") * F.col("toxic")).alias("toxic"),
        )
    )


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Every figure of every order of the filters, from the counts that ``combinations`` gives.

    Per part, order and step: documents ``kept`` after the step, ``removed`` by
    it, ``redundant`` (failing its filter but removed earlier), ``unique_fails``
    (failing no other filter), the good and toxic ones lost in it, and
    ``shapley``: what its filter removes, summed over all orders.
    """
    figures = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    orders = ["".join(x) for x in permutations(filters)]

    def audit(table: pa.Table) -> pa.Table:
        tensor = np.zeros((3, 1 << len(filters)), np.int64)
        for row, name in enumerate(("n", "good", "toxic")):
            tensor[row, table["failed"].to_numpy()] = table[name].to_numpy()
        # Bit 0 is the fastest index, so the axes come in reverse.
        tensor = tensor.reshape(3, *[2] * len(filters)).transpose(0, *range(len(filters), 0, -1))
        found = order_figures(tensor, orders, filters)
        rows = len(orders) * len(filters)
        return pa.table(
            {
                "part": pa.array([table["part"][0].as_py()] * rows, pa.string()),
                "filter_order": [x for x in orders for _ in filters],
                "step": pa.array([i + 1 for _ in orders for i in range(len(filters))], pa.int32()),
                **{name: found[name] for name in figures},
            }
        )

    kinds = "part string, filter_order string, step int, " + ", ".join(f"{x} bigint" for x in figures)
    # One row per combination of failed filters is all that a part sends here.
    return counts.groupBy("part").applyInArrow(audit, kinds)


def order_figures(tensor: np.ndarray, orders: list[str], filters: str) -> dict[str, np.ndarray]:
    """The figures of each order and step; the tensor's first axis holds all, good and toxic documents."""
    size = len(filters)
    axes = ascii_lowercase[:size]
    rule = f"z{axes}," + ",".join(f"y{x}" for x in axes) + "->yz"

    def count(choice: np.ndarray) -> np.ndarray:
        return np.einsum(rule, tensor, *choice.transpose(1, 0, 2))

    place = {x: i for i, x in enumerate(filters)}
    kept, removed, failing, alone = (np.broadcast_to(ANY, (len(orders) * size, size, 2)).copy() for _ in range(4))
    alone[:] = PASSED
    judge = np.array([place[x] for order in orders for x in order])
    for row, filter_ in enumerate(judge):
        before = [place[x] for x in orders[row // size][: row % size]]
        kept[row, before] = removed[row, before] = PASSED
        kept[row, filter_] = PASSED
        removed[row, filter_] = failing[row, filter_] = alone[row, filter_] = FAILED
    lost = count(removed)
    return {
        "kept": count(kept)[:, 0],
        "removed": lost[:, 0],
        "redundant": count(failing)[:, 0] - lost[:, 0],
        "unique_fails": count(alone)[:, 0],
        "good_lost": lost[:, 1],
        "toxic_lost": lost[:, 2],
        "shapley": np.array([lost[judge == x, 0].sum() for x in range(size)])[judge],
    }
