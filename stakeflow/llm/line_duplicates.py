"""Removing lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeflow.runtime import materialize

WHITE = " \t\n\x0b\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

MIN_CHARS = 20
MIN_DOCS = 3


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with small ASCII letters."""
    return F.translate(F.btrim(line, F.lit(WHITE)), CAPITALS, CAPITALS.lower())


def drop_repeated_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
    counts: str | None = None,
) -> DataFrame:
    """The documents without the lines found in at least ``min_docs`` of them.

    Lines are compared by ``line_key``; keys shorter than ``min_chars``
    characters are left alone.  The document with the largest id keeps its
    copies of a line.  What remains is joined in its old order; a document may
    end up empty.  A null text is one empty line and becomes an empty text.
    Rows with the same id count as one document, also those with a null id,
    which never keep a repeated line that another id has.

    ``counts`` names an optional struct column ``(n_lines, n_dropped)``.
    """
    key_id, text = F.col(f"`{id_column}`"), F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    lines = (
        docs.select(key_id.alias("id"), F.xxhash64(text).alias("text_key"), F.posexplode(F.split(text, "\n")).alias("pos", "line"))
        .where(F.length("line") >= min_chars)
        .select("id", "text_key", "pos", line_key(F.col("line")).alias("line"))
        .where(F.length("line") >= min_chars)
        # Two 64-bit hashes: a false match is out of the question for any number of lines.
        .select("id", "text_key", "pos", F.xxhash64("line").alias("h"), F.xxhash64(F.lit(1), "line").alias("g"))
    )
    lines = materialize(lines)
    repeated = (
        lines.groupBy("h", "g", "id").agg(F.lit(1).alias("one"))
        .groupBy("h", "g").agg(F.count("*").alias("n"), F.max("id").alias("keeper"))
        .where(F.col("n") >= min_docs).select("h", "g", "keeper")
    )
    drops = (
        lines.join(repeated, ["h", "g"])
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy("id", "text_key").agg(F.collect_set("pos").alias("drops"))
    )
    joined = docs.alias("d").join(
        drops.alias("x"), key_id.eqNullSafe(F.col("x.id")) & (F.xxhash64(text) == F.col("x.text_key")), "left"
    )
    kept = F.when(F.col("x.drops").isNull(), text).otherwise(_without(text, F.col("x.drops")))
    columns = [
        (kept.alias(c) if c == text_column else F.col(f"d.`{c}`")) for c in docs.columns
    ]
    if counts:
        size = F.length(text) - F.length(F.translate(text, "\n", "")) + 1
        columns.append(
            F.struct(
                size.cast("bigint").alias("n_lines"),
                F.coalesce(F.size("x.drops"), F.lit(0)).cast("bigint").alias("n_dropped"),
            ).alias(counts)
        )
    return joined.select(*columns)


def _without(text: Column, drops: Column) -> Column:
    """The text without the lines at these positions."""
    # The one-element array binds the split lines to a name, so they are split once.
    return F.transform(
        F.array(F.split(text, "\n")),
        lambda lines: F.array_join(
            F.transform(
                F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), drops), lambda i: F.get(lines, i)
            ),
            "\n",
        ),
    )[0]
