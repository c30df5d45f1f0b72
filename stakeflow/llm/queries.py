"""Jobs ``(spark, folder) -> DataFrame`` that apply the text operators to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeflow.llm import (
    collocations,
    contamination,
    filter_audit,
    language,
    licenses,
    line_duplicates,
    line_quality,
    mixing,
    near_duplicates,
    surrogates,
    token_counts,
    toxicity,
    url_rules,
)

LANGUAGE_SHARES = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}
"""Shares of tokens that the training mix should have."""

SURROGATE_KEY = b"replace this key by a secret of your own"

MAX_TOKENS = 512

URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder.

    Texts are long rows: unless the session says otherwise, 1,000 of them go to
    a Python task at once, not 10,000.
    """
    if spark.conf.get(BATCH_ROWS) == "10000":
        spark.conf.set(BATCH_ROWS, "1000")
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """One document in five is kept from learning, to measure on."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def near_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(table(spark, folder, "documents"))


def contamination_query(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = contamination.find_passages(docs, table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter(F.col("found.matches.item"), lambda x: x.isNotNull())))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"),
        F.array_max(F.col("found.matches.length")).alias("longest_match"),
    )


def toxicity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four in five."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    learn = ~held_out(F.col("doc_id"))
    model = toxicity.fit_toxicity(docs.where(learn), labels.where(learn))
    scored = docs.select("doc_id", toxicity.toxicity_score(model, F.col("text")).alias("score"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def mixing_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rate of every document in a mix with fixed shares of languages."""
    docs = table(spark, folder, "documents")
    model = mixing.fit_domains(docs, domain_column="lang")
    mixed = mixing.mix_to_targets(docs.select("doc_id", "text"), model, LANGUAGE_SHARES)
    return mixed.select("doc_id", "mixed.*")


def line_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from every document because others have them, and what is left."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    kept = line_duplicates.drop_repeated_lines(docs, counts="lines")
    return kept.select(
        "doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def surrogates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, SURROGATE_KEY).select("doc_id", "text", "found.*")


def language_query(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four in five."""
    docs = table(spark, folder, "documents")
    model = language.fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", language.identify_language(model, F.col("text")).alias("found"))
    return found.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score"
    )


def licenses_query(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    docs = table(spark, folder, "documents")
    return docs.select("doc_id", licenses.find_licenses(F.col("text")).alias("licenses"))


def url_rules_query(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return url_rules.judge_urls(table(spark, folder, "pages").select("page_id", "url"), URL_RULES).drop("url")


def line_quality_query(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdict for every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return line_quality.clean_lines(docs).select("doc_id", "quality.*")


def token_counts_query(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they are more than a model takes at once.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that the environment
    variable ``TOKENIZER_DIR`` names, unless another file is given.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = table(spark, folder, "documents").select(
        "doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), token_counts.count_tokens(text, file).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def filter_audit_query(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language, in every order of applying them."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    return filter_audit.audit_orders(filter_audit.combinations(docs, labels))


def collocations_query(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of every language."""
    return collocations.mine_collocations(table(spark, folder, "documents"))
