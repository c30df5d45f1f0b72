"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables
``labels`` and ``benchmark``, and returns the documents it keeps.  Stages are
written as Parquet in between, so a later one never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeflow.llm import contamination, line_duplicates, mixing, near_duplicates, toxicity
from stakeflow.llm.queries import LANGUAGE_SHARES, held_out, table
from stakeflow.runtime import materialize


def unused(docs: DataFrame, name: str) -> str:
    """The name, or a longer one if the documents have such a column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier doesn't hold to be toxic."""
    learn = ~held_out(F.col("doc_id"))
    model = toxicity.fit_toxicity(docs.where(learn), table(spark, folder, "labels").where(learn))
    return docs.where(toxicity.toxicity_score(model, F.col("text")) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that others share; ``n_chars`` follows the text."""
    kept = line_duplicates.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    found = unused(docs, "found")
    judged = contamination.find_passages(docs, table(spark, folder, "benchmark"), found=found)
    return judged.where(~contamination.is_contaminated(found)).drop(found)


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the number of copies that brings languages to their target shares.

    No document is read less than once: rare languages are repeated instead.
    Columns ``tokens, domain, rate, copies`` are added, with ``_`` behind a name
    that the documents have already.
    """
    model = mixing.fit_domains(docs, domain_column="lang")
    mixed = unused(docs, "mixed")
    rated = mixing.mix_to_targets(docs, model, LANGUAGE_SHARES, min_rate=1.0, mixed=mixed)
    added = [F.col(f"{mixed}.{x}").alias(unused(docs, x)) for x in ("tokens", "domain", "rate", "copies")]
    return rated.select(*[F.col(f"`{c}`") for c in docs.columns], *added)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_languages),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
