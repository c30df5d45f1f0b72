"""Language identification with string kernels.

Two texts are as similar as the share of character n-grams, of several
lengths, that they have in common; how often one occurs doesn't count
(blended-spectrum presence kernel).  Kernel ridge regression, one language
against the rest, learns on the similarities to some landmark texts (Nyström
approximation).  Multiplied out, that is one weight per n-gram and language,
so a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeflow.llm.wordhash import mix
from stakeflow.llm.wordsets import distinct_counts, sample_groups

GRAMS = (1, 2, 3, 4)
BUCKETS = 1 << 17
MAX_EXAMPLES = 400
"""Texts taken of each language to learn from, about."""

LANDMARKS = 256
BATCH = 32
NO_LANGUAGE = "und"


def gram_buckets(text: str) -> np.ndarray:
    """Which n-gram buckets a text has, in order."""
    code = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    seen = np.zeros(BUCKETS, bool)
    grams = np.zeros(len(code), np.uint64)
    for n in range(1, max(GRAMS) + 1):
        if len(code) < n:
            break
        grams = grams[: len(code) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + code[n - 1 :] + np.uint64(n)
        if n in GRAMS:
            seen[(mix(grams) >> np.uint64(47)).astype(np.int64)] = True
    return np.flatnonzero(seen)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """One row of kernel regression values per text."""
        out = []
        for i in range(0, len(texts), BATCH):
            part = texts[i : i + BATCH]
            present = np.zeros((len(part), BUCKETS), np.float32)
            for row, text in zip(present, part):
                grams = gram_buckets(text)
                row[grams] = 1 / np.sqrt(max(len(grams), 1))
            out.append(present @ self.weights)
        return np.concatenate(out) if out else np.zeros((0, len(self.languages)), np.float32)


def fit_languages(
    labelled: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    max_examples: int = MAX_EXAMPLES,
    landmarks: int = LANDMARKS,
    ridge: float = 1e-2,
) -> LanguageModel:
    """Learn from whole texts with a known language; other rows are ignored."""
    rows = labelled.select(
        F.col(f"`{text_column}`").cast("string").alias("text"), F.col(f"`{lang_column}`").cast("string").alias("lang")
    ).where("lang is not null and text is not null")
    counts = distinct_counts(rows, F.col("text"), "lang")
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    sample = sample_groups(rows, F.col("text"), F.col("lang"), max_examples, counts).distinct()

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [gram_buckets(t).astype(np.int32).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(grams, pa.binary()), batch.column("lang")], names=["grams", "lang"])

    # Texts with the same n-grams count once.
    found = sample.mapInArrow(make, "grams binary, lang string").distinct().collect()
    found.sort()
    sets = [np.frombuffer(r["grams"], np.int32) for r in found]
    truth = np.array([languages.index(r["lang"]) for r in found])
    # Landmarks take turns over the languages.
    place = np.zeros(len(sets), np.int64)
    for k in range(len(languages)):
        place[truth == k] = np.arange((truth == k).sum())
    chosen = np.argsort(place, kind="stable")[:landmarks]
    basis = np.zeros((BUCKETS, len(chosen)), np.float32)
    for j, i in enumerate(chosen):
        basis[sets[i], j] = 1 / np.sqrt(max(len(sets[i]), 1))
    similar = np.stack([basis[s].sum(axis=0) / np.sqrt(max(len(s), 1)) for s in sets]).astype(np.float64)
    value, vector = np.linalg.eigh(similar[chosen])
    value, vector = value[value > 1e-6], vector[:, value > 1e-6]
    whiten = vector / np.sqrt(value)
    z = similar @ whiten
    goal = np.where(truth[:, None] == np.arange(len(languages)), 1.0, -1.0)
    balance = 1 / np.bincount(truth, minlength=len(languages))[truth]
    balance = (balance / balance.mean())[:, None]
    alpha = np.linalg.solve(z.T @ (z * balance) + ridge * len(sets) * np.eye(z.shape[1]) / 10, z.T @ (goal * balance))
    return LanguageModel(languages, (basis @ (whiten @ alpha)).astype(np.float32))


def identify_language(model: LanguageModel, text: Column) -> Column:
    """Struct ``(lang, score)`` of a text.

    ``lang`` is a learned language, or ``und`` with score 0 for a null text or
    one without letters.  The score lies between 0 and 1 and compares the best
    language with the others.  Ties go to the first language in order.
    """

    @F.arrow_udf("struct<lang:string, score:double>")
    def identify(texts: pa.Array) -> pa.Array:
        lang, score = [NO_LANGUAGE] * len(texts), np.zeros(len(texts))
        if model.languages:
            rows = [(i, t) for i, t in enumerate(texts.to_pylist()) if t and any(map(str.isalpha, t))]
            value = model.scores([t for _, t in rows]).astype(np.float64) * 3
            share = np.exp(value - value.max(axis=1, keepdims=True)) if rows else value
            for (i, _), s in zip(rows, share):
                best = int(s.argmax())
                lang[i], score[i] = model.languages[best], s[best] / s.sum()
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)], names=["lang", "score"])

    return identify(text)
