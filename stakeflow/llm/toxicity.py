"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Few toxic documents are ever confirmed, and the rest of a corpus is not
clean just because nobody has labelled it.  The classifier therefore learns
from positives P and unlabelled text U.  With the share ``prior`` of toxic
text, the risk of calling text clean that isn't is taken out of the
unlabelled risk, and that difference is kept from falling below zero
(non-negative positive-unlabelled learning).

Every document is unlabelled text, whatever is known about it: together they
show how often toxic text occurs.  Words are chosen by their frequency in all
of them, and the risk is taken over all of them.  Only the labelled texts, and
the sample from which the weights start, are bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeflow.llm import wordhash
from stakeflow.llm.wordsets import SparseRows, collect_word_sets, sample_groups, sum_arrays
from stakeflow.runtime import materialize

MAX_EXAMPLES = 6_000
"""Labelled texts taken of each kind, about; also the unlabelled ones that the weights start from."""

MAX_PASSES = 25
"""Steps over all documents after the start."""

MAX_FEATURES = 2_000


@dataclass
class ToxicityModel:
    """Words by hash, their weights, and a scale that turns sums into probabilities."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def scores(self, texts: pa.Array) -> np.ndarray:
        found = SparseRows.of_texts(*wordhash.words(*wordhash.utf8(texts)), self.features)
        total = found.dot(self.weights) + self.bias
        return _sigmoid(self.slope * total + self.shift)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Learn from ``docs`` and the labels (1 toxic, 0 clean, null unknown) of some of them.

    All of ``docs`` are the unlabelled text.  Without any toxic
    example the model scores every text 0; with repeated labels of a document
    the largest counts.
    """
    known = (
        labels.where(F.col(f"`{label_column}`").isNotNull())
        .groupBy(F.col(f"`{id_column}`").alias("id")).agg(F.max(f"`{label_column}`").cast("int").alias("label"))
    )
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    # Labels are few columns of one number each: sample ids first, then fetch only their texts.
    rows = texts.select("id").join(known, "id", "left").select("id", F.coalesce("label", F.lit(-1)).alias("label"))
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not counts.get(1):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0, 0.0, -40.0)
    chosen = sample_groups(rows, F.col("id"), F.col("label"), max_examples, counts).distinct()
    # At most about ``max_examples`` ids a label: sent to the texts, which then stay where they are.
    sets, (label,) = collect_word_sets(texts.join(F.broadcast(chosen), "id"), "text", "label")
    label = np.array(label)
    prior = counts[1] / (counts[1] + counts.get(0, 0)) if counts.get(0) else 0.1
    pick = lambda mask: [s for s, m in zip(sets, mask) if m]
    positive = pick(label == 1)
    words, seen = _common_words(positive)
    counts_of = sum_arrays(texts.select("text"), _word_counter(words), len(words) + 1)
    there, size = counts_of[:-1], max(counts_of[-1], 1)
    chosen_words = _telling_words(seen / max(len(positive), 1), there / size, len(positive), size)
    features, common = words[chosen_words], there[chosen_words] / size
    start = pick(label < 0 if (label < 0).any() else label == 0)
    weights, bias = np.zeros(len(features)), float(np.log(prior / (1 - prior)))
    p = SparseRows.of(positive, features)
    weights, bias = descend(p, sample_risk(SparseRows.of(start, features)), prior, common, weights, bias, 400)
    whole = materialize(_feature_sets(texts, features))
    weights, bias = descend(p, corpus_risk(whole, len(features), size), prior, common, weights, bias, MAX_PASSES)
    used = weights != 0
    model = ToxicityModel(features[used], weights[used], bias)
    if (label == 0).any():
        _calibrate(model, pick(label >= 0), label[label >= 0])
    return model


Risk = Callable[[np.ndarray, float], tuple[float, np.ndarray, float]]
"""For weights and bias: the mean risk of calling unlabelled text toxic, and its slopes."""


def descend(
    p: SparseRows, unlabelled: Risk, prior: float, common: np.ndarray, weights: np.ndarray, bias: float, steps: int, sparsity: float = 5e-4
) -> tuple[np.ndarray, float]:
    """Lower the non-negative positive-unlabelled logistic risk, until the weights rest.

    ``common`` is the share of unlabelled texts with each word.  Steps per word
    follow how common it is, so rare insults learn as fast as frequent ones.
    """
    scale = 1 / np.sqrt(prior * np.bincount(p.column, minlength=p.m) / max(p.n, 1) + common + 1e-3)
    for _ in range(steps):
        on_p = _sigmoid(p.dot(weights) + bias)
        risk, slopes, slope = unlabelled(weights, bias)
        toxic_missed, clean_of_p = (on_p - 1) * prior / max(p.n, 1), on_p * prior / max(p.n, 1)
        if risk + prior * np.log1p(-np.minimum(on_p, 1 - 1e-12)).mean() >= 0:
            of_p, sign = toxic_missed - clean_of_p, 1
        else:  # overfitted: take the clean part of the risk back up
            of_p, sign = clean_of_p, -1
        step = 2.0 * scale
        moved = weights - step * (p.transposed_dot(of_p) + sign * slopes)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity, 0)
        rest = np.abs(moved - weights).sum() <= 1e-4 * np.abs(weights).sum()
        weights, bias = moved, bias - 2.0 * (of_p.sum() + sign * slope)
        if rest:
            break
    return weights, bias


def _risk_sums(rows: SparseRows, times: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
    """Slopes by word, slope of the bias, and risk, summed over texts that occur so many times."""
    on = _sigmoid(rows.dot(weights) + bias)
    risk = -np.log1p(-np.minimum(on, 1 - 1e-12))
    return np.concatenate([rows.transposed_dot(on * times), [on @ times, risk @ times]])


def sample_risk(u: SparseRows) -> Risk:
    """The risk over texts at hand."""

    def risk(weights: np.ndarray, bias: float) -> tuple[float, np.ndarray, float]:
        total = _risk_sums(u, np.ones(u.n), weights, bias) / max(u.n, 1)
        return total[-1], total[:-2], total[-2]

    return risk


def corpus_risk(sets: DataFrame, features: int, size: float) -> Risk:
    """The risk over a whole corpus, given as sets of features with their number of texts."""

    def risk(weights: np.ndarray, bias: float) -> tuple[float, np.ndarray, float]:
        def add(batch: pa.RecordBatch) -> np.ndarray:
            data, ends = wordhash.utf8(batch.column("features").cast(pa.binary()))
            rows = SparseRows(np.frombuffer(data.tobytes(), np.int32), ends // 4, np.arange(features, dtype=np.int32))
            return _risk_sums(rows, batch.column("n").to_numpy().astype(float), weights, bias)

        total = sum_arrays(sets, add, features + 2) / size
        return total[-1], total[:-2], total[-2]

    return risk


def _common_words(positive: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Words of at least three toxic texts, and in how many they are."""
    if not positive:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    words, seen = np.unique(np.concatenate(positive), return_counts=True)
    return words[seen >= 3], seen[seen >= 3]


def _word_counter(words: np.ndarray):
    """Counts the texts with each word, and all texts."""

    def count(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros(len(words) + 1)
        for part in wordhash.text_pieces(batch.column("text")):
            found = SparseRows.of_texts(*wordhash.words(*wordhash.utf8(part)), words)
            total[:-1] += np.bincount(found.column, minlength=len(words))
            total[-1] += len(part)
        return total

    return count


def _feature_sets(texts: DataFrame, features: np.ndarray) -> DataFrame:
    """The different sets of features that texts have, with their number of texts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in wordhash.text_pieces(batch.column("text")):
                found = SparseRows.of_texts(*wordhash.words(*wordhash.utf8(part)), features)
                ends = np.searchsorted(found.row, np.arange(found.n + 1))
                columns = found.column.astype(np.int32)
                sets = pa.array([columns[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([sets], names=["features"])

    return texts.select("text").mapInArrow(find, "features binary").groupBy("features").agg(F.count("*").alias("n"))


def _telling_words(toxic: np.ndarray, all_: np.ndarray, n: int, m: float) -> np.ndarray:
    """Places of the words whose share of toxic texts stands out most from that of all texts, against chance."""
    share = (toxic * n + all_ * m + 1) / (n + m + 2)
    z = (toxic - all_) / np.sqrt(share * (1 - share) * (1 / max(n, 1) + 1 / m))
    best = np.argsort(-z, kind="stable")[:MAX_FEATURES]
    return np.sort(best[z[best] > 3])


def _calibrate(model: ToxicityModel, sets: list[np.ndarray], label: np.ndarray) -> None:
    """Fit slope and shift on texts known to be toxic or clean."""
    total = SparseRows.of(sets, model.features).dot(model.weights) + model.bias
    center, spread = total.mean(), total.std() + 1e-9
    x = np.stack([(total - center) / spread, np.ones(len(total))], axis=1)
    beta = np.zeros(2)
    for _ in range(30):
        p = _sigmoid(x @ beta)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta -= np.linalg.solve(hessian, x.T @ (p - label) + 1e-3 * beta)
    if beta[0] > 0:
        model.slope = beta[0] / spread
        model.shift = beta[1] - beta[0] * center / spread


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability that a text is toxic; a null or empty text gets that of a text without telling words."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *map(model.scores, wordhash.text_pieces(texts))]))

    return score(text)
