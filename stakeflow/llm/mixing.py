"""Document rates that bring a corpus to target shares of domains.

Documents belong to domains softly: a classifier learned from labelled rows
gives each text a probability per domain.  The rates are the non-negative
numbers whose expected tokens per domain come closest to the targets in the
least-squares sense.  They are found by projected gradient steps from an even
rate: each step moves a document's rate along its probabilities, and cuts it
off at the lowest rate.  The steps are one number per domain each, so tasks can
repeat them for any document and no state is kept per document.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeflow.llm import wordhash
from stakeflow.llm.wordsets import SparseRows, collect_word_sets, distinct_counts, sample_groups, sum_arrays
from stakeflow.runtime import materialize

MAX_EXAMPLES = 500
"""Labelled rows taken of each domain, about."""

MAX_FEATURES = 5_000
TOLERANCE = 1e-3
MAX_STEPS = 100

log = logging.getLogger(__name__)


@dataclass
class DomainModel:
    """Softmax regression on the share of a text's telling words."""

    domains: list[str]
    features: np.ndarray
    weights: np.ndarray

    def membership(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of words of each text, and its probability per domain."""
        hashes, rows = wordhash.words(*wordhash.utf8(texts))
        found = SparseRows.of_texts(hashes, rows, self.features)
        return np.diff(rows), _softmax(_evidence(found, self.weights)) if self.domains else np.zeros((len(texts), 0))


def fit_domains(
    labelled: DataFrame, text_column: str = "text", domain_column: str = "domain", max_examples: int = MAX_EXAMPLES
) -> DomainModel:
    """Learn the domains of a labelled table; rows with a null domain are ignored.

    A table without labelled rows gives a model without domains.
    """
    rows = labelled.select(
        F.col(f"`{text_column}`").alias("text"), F.col(f"`{domain_column}`").cast("string").alias("domain")
    ).where("domain is not null")
    counts = distinct_counts(rows, F.col("text"), "domain")
    domains = sorted(counts)
    if not domains:
        return DomainModel([], np.zeros(0, np.uint64), np.zeros((1, 0)))
    sample = sample_groups(rows, F.col("text"), F.col("domain"), max_examples, counts).distinct()
    sets, (names,) = collect_word_sets(sample, "text", "domain")
    truth = np.array([domains.index(x) for x in names])
    words, seen = np.unique(np.concatenate(sets), return_counts=True)
    features = np.sort(words[np.argsort(-seen, kind="stable")[:MAX_FEATURES]])
    x = SparseRows.of(sets, features)
    weights = np.zeros((x.m + 1, len(domains)))
    goal = np.eye(len(domains))[truth]
    share = 1 / np.maximum(np.bincount(truth, minlength=len(domains))[truth], 1) / len(domains)
    for _ in range(200):
        off = (_softmax(_evidence(x, weights)) - goal) * share[:, None]
        slope = off / np.sqrt(np.maximum(x.count, 1))[:, None]
        change = np.stack([x.transposed_dot(slope[:, d]) for d in range(len(domains))], axis=1)
        weights[:-1] -= 4.0 * (change + 1e-5 * weights[:-1])
        weights[-1] -= off.sum(axis=0)
    return DomainModel(domains, features, weights)


def _evidence(x: SparseRows, weights: np.ndarray) -> np.ndarray:
    total = np.stack([x.dot(weights[:-1, d]) for d in range(weights.shape[1])], axis=1)
    return total / np.sqrt(np.maximum(x.count, 1))[:, None] + weights[-1]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def membership(model: DomainModel, text: Column) -> Column:
    """Struct of a text's number of words and its probability per domain."""

    @F.arrow_udf("struct<tokens:bigint, domains:array<double>>")
    def member(texts: pa.Array) -> pa.Array:
        parts = [model.membership(x) for x in wordhash.text_pieces(texts)]
        tokens = np.concatenate([np.zeros(0, np.int64), *[x[0] for x in parts]])
        p = np.concatenate([np.zeros((0, len(model.domains))), *[x[1] for x in parts]])
        ends = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * p.shape[1])
        return pa.StructArray.from_arrays(
            [pa.array(tokens, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(p.ravel()))],
            names=["tokens", "domains"],
        )

    return member(text)


def mix_to_targets(
    docs: DataFrame,
    model: DomainModel,
    targets: dict[str, float],
    id_column: str = "doc_id",
    text_column: str = "text",
    total_tokens: float | None = None,
    min_rate: float = 0.0,
    mixed: str = "mixed",
) -> DataFrame:
    """The documents with a struct ``mixed``: ``tokens, domain, rate, copies``.

    ``targets`` are the domains' shares of ``total_tokens``.  Without a total
    the corpus is only ever enlarged: the total is the smallest at which no
    domain has to lose tokens.  ``min_rate`` is the lowest rate a document may
    get.  ``copies`` turns the rate into a whole number of readings, rounding
    up with the probability of the fraction.  Texts without words have rate 1.
    Learned domains that the targets don't name keep the tokens they have, beside
    the total; name them with 0 to drop them.
    Domains that the model doesn't know are left out of the targets; without
    any target, or without any words, all rates are 1.  Targets that no rates
    can meet are logged as a warning with what is missing.
    """
    text = F.col(f"`{text_column}`").cast("string")
    goals = np.array([max(targets.get(d, 0.0), 0.0) for d in model.domains])
    steps = np.ones((1, len(goals)))
    if goals.sum() > 0:
        # Filtered after writing, or the texts would be read once for the filter and once for the result.
        small = materialize(docs.select(membership(model, text).alias("m"))).where("m.tokens > 0")
        shares = np.where([d in targets for d in model.domains], goals / goals.sum(), np.nan)
        steps = _solve(small, model.domains, shares, total_tokens, min_rate)
    member = F.col(f"`{mixed}`")
    with_member = docs.withColumn(mixed, membership(model, text))
    rate = F.when(member["tokens"] > 0, _rate(member["domains"], steps, min_rate)).otherwise(F.lit(1.0))
    domains = F.array(*[F.lit(d) for d in model.domains]) if model.domains else F.array().cast("array<string>")
    best = F.get(domains, F.array_position(member["domains"], F.array_max(member["domains"])).cast("int") - 1)
    chance = F.pmod(F.xxhash64(F.lit("copies"), F.col(f"`{id_column}`"), text), F.lit(1 << 30)) / float(1 << 30)
    rated = with_member.withColumn(
        mixed, F.struct(member["tokens"].alias("tokens"), best.alias("domain"), rate.alias("rate"), chance.alias("chance"))
    )
    return rated.withColumn(
        mixed,
        F.struct(
            member["tokens"].alias("tokens"),
            member["domain"].alias("domain"),
            member["rate"].alias("rate"),
            F.floor(member["rate"] + member["chance"]).cast("int").alias("copies"),
        ),
    )


def rates(p: np.ndarray, steps: np.ndarray, least: float) -> np.ndarray:
    """Rates of documents with the probabilities ``p``: the first of the steps is the start."""
    rate = np.maximum(p @ steps[0], least)
    for step in steps[1:]:
        rate = np.maximum(rate - p @ step, least)
    return rate


def _rate(domains: Column, steps: np.ndarray, least: float) -> Column:
    if not steps.shape[1]:
        return F.greatest(F.lit(float(least)), F.lit(1.0))

    @F.arrow_udf("double")
    def rate(p: pa.Array) -> pa.Array:
        return pa.array(rates(_table(p, steps.shape[1]), steps, least))

    return rate(domains)


def _table(p: pa.Array, n: int) -> np.ndarray:
    return p.flatten().to_numpy(zero_copy_only=False).reshape(-1, n)


def _sums(small: DataFrame, tries: list[np.ndarray], least: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each series of steps: tokens per domain, and cross sums over the documents above the lowest rate."""
    n = tries[0].shape[1]

    def add(batch: pa.RecordBatch) -> np.ndarray:
        tokens = batch.column("tokens").to_numpy(zero_copy_only=False).astype(np.float64)
        p, total = _table(batch.column("domains"), n), []
        for steps in tries:
            rate = rates(p, steps, least)
            free = p * (tokens * (rate > least))[:, None]
            total += [(tokens * rate) @ p, (free.T @ p).ravel()]
        return np.concatenate(total)

    total = sum_arrays(small.select("m.tokens", "m.domains"), add, len(tries) * (n + n * n)).reshape(len(tries), -1)
    return [(x[:n], x[n:].reshape(n, n)) for x in total]


def _solve(small: DataFrame, domains: list[str], shares: np.ndarray, total: float | None, least: float) -> np.ndarray:
    """The steps that lead to the rates; domains without a share (NaN) keep their tokens.

    The cross sums of the domains bound the step that never overshoots.  Each pass
    over the corpus also tries longer steps, and steps scaled by the inverse cross
    sums (of all documents, and of those above the lowest rate), and goes the one
    that comes closest to the targets.
    """
    n = len(shares)
    # At the lowest rate of -1 all documents are above it.
    size, cross = _sums(small, [np.ones((1, n))], -1.0)[0]
    if not size.sum():
        return np.ones((1, n))
    if total is None:
        wanted = shares > 0
        total = float((size[wanted] / shares[wanted]).max())
    named = ~np.isnan(shares)
    goal = np.where(named, shares * total, size)
    scales = [np.eye(n) * x / np.linalg.norm(cross, 2) for x in (1, 4, 16)] + [np.linalg.pinv(cross)]
    steps = np.where(named, total / max(size[named].sum(), 1e-9), 1.0)[None]
    now, free = _sums(small, [steps], least)[0]
    distance = lambda x: ((x - goal) ** 2).sum()
    while np.abs(now - goal).sum() > TOLERANCE / 10 * total and len(steps) <= MAX_STEPS:
        tries = [np.vstack([steps, (x @ (now - goal))[None]]) for x in (*scales, np.linalg.pinv(free))]
        best = min(zip(tries, _sums(small, tries, least)), key=lambda t: distance(t[1][0]))
        if distance(best[1][0]) >= distance(now) * (1 - 1e-6):
            break
        steps, (now, free) = best
    if np.abs(now - goal).sum() > TOLERANCE * total:
        gaps = ", ".join(f"{d} {b - a:+.0f}" for d, a, b in zip(domains, goal, now))
        log.warning("the targets are out of reach; tokens beside them: %s", gaps)
    return steps
