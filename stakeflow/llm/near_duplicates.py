"""Near-duplicate classes of documents.

Two texts are linked when the Jaccard similarity of their sets of five-word
shingles is at least 0.8; a class is everything that links connect.

1. Texts with the same words share a *node*, so exact copies cost nothing more.
2. DartMinHash signatures are cut into bands; nodes sharing a band are
   candidates.  The number of bands makes missing a link less likely than
   1 in 10,000.
3. In each group of candidates every member is compared with one *hub* only
   (the member that meets most others), on the exact sets.
4. Members not linked to their hub are then compared with all others that
   share it.  Tasks do that for one block of sets against another, as a matrix
   product, and only pass on the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.llm import wordhash
from stakeflow.llm.darts import band_keys, bands_for, dart_signatures
from stakeflow.runtime import materialize

SIMILARITY = 0.8
BAND_ROWS = 4
RECALL = 0.9999

BLOCK_SHINGLES = 2_000_000
BLOCK_SETS = 1_000
COLUMNS = 8_192


def near_duplicate_classes(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: float = SIMILARITY,
) -> DataFrame:
    """One row per document: ``doc_id, class_id, class_size, is_first``.

    ``class_id`` is the smallest id in the class; ``is_first`` marks the row
    that carries it.  A null text counts as an empty one; texts without words
    are copies of each other only if their characters are equal.  Repeated
    rows get one output row each.  Null ids are allowed; a class of rows with
    null ids only has a null ``class_id``.
    """
    nodes, classes = _classes(docs, id_column, text_column, similarity)
    return nodes.join(classes, "node").select(
        F.col("id").alias(id_column),
        "class_id",
        "class_size",
        F.col("id").eqNullSafe(F.col("class_id")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: float = SIMILARITY,
) -> DataFrame:
    """The documents without near duplicates: of each class the row with the smallest id stays.

    All columns are kept.  Of repeated rows one stays.
    """
    nodes, classes = _classes(docs, id_column, text_column, similarity)
    first = (
        nodes.join(classes, "node")
        .where(F.col("id").eqNullSafe(F.col("class_id")))
        .groupBy("id", "text_key")
        .agg(F.count("*").alias("n"), F.min("node").alias("node"), F.first("class_node").alias("class_node"))
    )
    # Two texts under one id can meet in a class; then the smaller text key stays.
    one = first.groupBy("class_node").agg(F.min(F.struct("id", "text_key", "n")).alias("x")).select("x.*")
    one, seen = materialize(one, {"most": F.max("n")})
    left, right = docs.alias("d"), one.alias("o")
    kept = left.join(
        right,
        F.col(f"d.`{id_column}`").eqNullSafe(F.col("o.id"))
        & (F.xxhash64(F.col(f"d.`{text_column}`")) == F.col("o.text_key")),
        "left_semi",
    )
    # Removing repeated rows costs a shuffle of the texts, so it runs only if there are any.
    return kept.dropDuplicates([id_column, text_column]) if (seen["most"] or 0) > 1 else kept


def _classes(docs: DataFrame, id_column: str, text_column: str, similarity: float):
    """Nodes ``(id, text_key, node)`` of all rows, and ``(node, class_node, class_id, class_size)``."""
    bands = bands_for(similarity, BAND_ROWS, RECALL)
    text = F.col(f"`{text_column}`").cast("string")
    source = docs.select(F.col(f"`{id_column}`").alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in wordhash.pieces(batch, "text"):
                yield _signed(part, bands)

    signed = materialize(
        source.mapInArrow(sign, f"id {id_type}, text_key bigint, node binary, bands array<bigint>")
    )
    nodes = signed.select("id", "text_key", "node")
    groups = _band_groups(signed)
    one = groups.select("node").distinct()
    where = (
        nodes.join(one, "node", "left_semi").groupBy("node").agg(F.min(F.struct("id", "text_key")).alias("x"))
        .select("node", F.col("x.id").alias("own_id"), F.col("x.text_key").alias("own_key"))
    )
    texts = source.join(
        where, F.col("id").eqNullSafe(F.col("own_id")) & (F.col("text_key") == F.col("own_key"))
    ).select("node", "text")
    sets = materialize(texts.mapInArrow(_shingle_sets, "node binary, n int, shingles binary").dropDuplicates(["node"]))
    links = _links(groups, sets, similarity)
    counted = nodes.groupBy("node").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    joined = materialize(
        counted.join(connected_components(links), "node", "left").withColumn("class_node", F.coalesce("root", "node"))
    )
    sizes = joined.groupBy("class_node").agg(F.min("id").alias("class_id"), F.sum("n").alias("class_size"))
    return nodes, joined.select("node", "class_node").join(sizes, "class_node")


def _signed(part: pa.RecordBatch, bands: int) -> pa.RecordBatch:
    data, ends = wordhash.utf8(part.column("text"))
    hashes, rows = wordhash.words(data, ends)
    shingles, offsets = wordhash.shingles(hashes, rows)
    keys = band_keys(dart_signatures(shingles, offsets, bands * BAND_ROWS), BAND_ROWS)
    # 128 bits of the word sequence; of the bytes where there are no words.
    wordless = np.diff(rows) == 0
    node = _sequence_key(hashes, rows)
    if wordless.any():
        raw = _sequence_key(wordhash.mix(data.astype(np.uint64) + np.uint64(1)), ends)
        node[wordless] = raw[wordless]
    counts = np.where(wordless, 0, bands)
    return pa.RecordBatch.from_arrays(
        [
            part.column("id"),
            part.column("text_key"),
            pa.array([x.tobytes() for x in node], pa.binary()),
            pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)),
                pa.array(keys[~wordless].astype(np.uint64).view(np.int64).ravel()),
            ),
        ],
        names=["id", "text_key", "node", "bands"],
    )


def _sequence_key(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    place = (np.arange(len(hashes)) - np.repeat(rows[:-1], np.diff(rows))).astype(np.uint64)
    out = np.empty((len(rows) - 1, 2), np.uint64)
    for i in range(2):
        total = np.zeros(len(hashes) + 1, np.uint64)
        salt = wordhash.mix(place * np.uint64(2) + np.uint64(i))
        np.cumsum(wordhash.mix(hashes ^ salt), out=total[1:])
        out[:, i] = wordhash.mix(total[rows[1:]] - total[rows[:-1]] + np.diff(rows).astype(np.uint64))
    return out


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in wordhash.pieces(batch, "text"):
            shingles, ends = wordhash.shingles(*wordhash.words(*wordhash.utf8(part.column("text"))))
            sets = [np.unique(shingles[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [part.column("node"), pa.array([len(x) for x in sets], pa.int32()),
                 pa.array([x.tobytes() for x in sets], pa.binary())],
                names=["node", "n", "shingles"],
            )


def _band_groups(signed: DataFrame) -> DataFrame:
    """``(bucket, node)`` of the buckets that hold at least two nodes."""
    one = signed.groupBy("node").agg(F.first("bands").alias("bands"))
    return _shared(materialize(one.select("node", F.explode("bands").alias("bucket"))))


def _shared(rows: DataFrame) -> DataFrame:
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return materialize(rows.join(sizes, "bucket"))


def _links(groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """All links ``(a, b)`` needed to connect linked nodes."""
    compared = materialize(_compare(_hub_pairs(groups), sets, similarity))
    direct = compared.where("linked").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    return direct.unionByName(_links_beside_hubs(compared, sets, similarity))


def _hub_pairs(groups: DataFrame) -> DataFrame:
    """Each node with the hub of each of its groups, without repeats."""
    meets = groups.groupBy("node").agg(F.sum("size").alias("meets"))
    hubs = (
        groups.join(meets, "node").groupBy("bucket")
        .agg(F.max(F.struct("meets", "node")).alias("x")).select("bucket", F.col("x.node").alias("hub"))
    )
    return groups.join(hubs, "bucket").where("node <> hub").select("node", "hub").distinct()


def _compare(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Exact comparison of each node with its hub: ``node, hub, linked``."""
    near = (
        pairs.join(sets, "node")
        .join(sets.select(F.col("node").alias("hub"), F.col("n").alias("hub_n"), F.col("shingles").alias("other")), "hub")
        .select("node", "hub", "shingles", "other")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("shingles"), batch.column("other")):
                a, b = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(_similar(both, len(a) + len(b) - both, similarity))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("hub"), pa.array(linked, pa.bool_())],
                names=["node", "hub", "linked"],
            )

    return near.mapInArrow(compare, "node binary, hub binary, linked boolean")


def _links_beside_hubs(compared: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links of the nodes that aren't linked to their hub with others of that hub."""
    members = compared.join(sets, "node")
    # Blocks bound what a task holds, by shingles and by sets.
    blocks = (
        compared.join(sets.select("node", "n"), "node").groupBy("hub")
        .agg(F.count("*").alias("size"), F.bool_and("linked").alias("whole"), F.sum("n").alias("shingles_"))
        .where("size > 1 and not whole")
        .select("hub", F.greatest(F.ceil(F.col("shingles_") / BLOCK_SHINGLES), F.ceil(F.col("size") / BLOCK_SETS)).cast("int").alias("blocks"))
    )
    members = members.join(blocks, "hub")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    asks = members.where("not linked").select("hub", own.alias("x"), every.alias("y"), F.lit(True).alias("asks"), "node", "shingles")
    rest = members.select("hub", every.alias("x"), own.alias("y"), F.lit(False).alias("asks"), "node", "shingles")

    def compare(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        nodes = table.column("node").to_pylist()
        found = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("shingles")]
        left, right = np.flatnonzero(asks), np.flatnonzero(~asks)
        pairs = similar_pairs([found[i] for i in left], [found[i] for i in right], similarity)
        links = [(nodes[left[i]], nodes[right[j]]) for i, j in pairs if nodes[left[i]] != nodes[right[j]]]
        return pa.table({"a": pa.array([x[0] for x in links], pa.binary()), "b": pa.array([x[1] for x in links], pa.binary())})

    return asks.unionByName(rest).groupBy("hub", "x", "y").applyInArrow(compare, "a binary, b binary")


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray], similarity: float) -> np.ndarray:
    """Pairs ``(i, j)`` of sets with at least this Jaccard similarity, exactly."""
    if not left or not right:
        return np.zeros((0, 2), np.int64)
    flat = [np.concatenate(x) for x in (left, right)]
    row = [np.repeat(np.arange(len(x)), [len(s) for s in x]) for x in (left, right)]
    common = np.intersect1d(*flat)
    both = np.zeros((len(left), len(right)), np.float32)
    spots = []
    for side in (0, 1):
        at = np.minimum(np.searchsorted(common, flat[side]), max(len(common) - 1, 0))
        here = common[at] == flat[side] if len(common) else np.zeros(len(at), bool)
        order = np.argsort(at[here], kind="stable")
        spots.append((at[here][order], row[side][here][order]))
    for first in range(0, len(common), COLUMNS):
        parts = []
        for side, sets in enumerate((left, right)):
            at, owner = spots[side]
            a, b = np.searchsorted(at, [first, first + COLUMNS])
            part = np.zeros((len(sets), min(COLUMNS, len(common) - first)), np.float32)
            part[owner[a:b], at[a:b] - first] = 1
            parts.append(part)
        both += parts[0] @ parts[1].T
    size = [np.array([len(s) for s in x], np.float64) for x in (left, right)]
    return np.argwhere((both > 0) & _similar(both, size[0][:, None] + size[1][None, :] - both, similarity))


def _similar(both, either, similarity: float):
    """Whether the shared part is large enough; rounding doesn't count against it."""
    return both >= similarity * either - 1e-6


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``; the root is the smallest node.

    Alternates two steps that hang the neighbours of each node onto the
    smallest one near it, until nothing moves.  Each step aggregates first
    and joins, so a node with very many neighbours isn't held in one task.
    """
    edges = materialize(_ordered(links))
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = _ordered(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        edges = materialize(edges)
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges, now = materialize(
            _ordered(moved.unionByName(least.select("a", F.col("m").alias("b")))),
            {"n": F.count("*"), "sum": F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))},
        )
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def _ordered(edges: DataFrame) -> DataFrame:
    """Edges from the larger to the smaller end, without loops and repeats."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
