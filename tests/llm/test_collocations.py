"""Phrase counts and scores against counting every phrase, on made-up texts."""

import random
import re
from collections import Counter

import pytest

from stakeflow.llm import collocations, slices


def made_up_texts():
    rng = random.Random(5)
    words = ["in", "the", "The", "of", "Haus", "é", "É", "new", "york", "city", "x#", "-", "\x0be", "\x85"]
    fixed = ["new york city hall", "in the house of the", "as well as", "la la la la la la"]
    texts = [(None, "en"), ("", "en"), (" . \t,", "de"), ("word", None)]
    for k in range(160):
        parts = [rng.choice(fixed) if rng.random() < 0.4 else rng.choice(words) for _ in range(rng.randint(1, 60))]
        texts.append(("".join(x + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for x in parts), [None, "en", "de"][k % 3]))
    return texts + texts[10:30]


def by_hand(texts, most, least):
    total, count = Counter(), Counter()
    for text, lang in texts:
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for i in range(len(words)):
                for k in range(1, 5):
                    if i + k <= len(words):
                        count[lang or "und", tuple(words[i : i + k])] += 1
    frequent = {(g, p): a for (g, p), a in count.items() if a >= least and len(p) > 1}
    absorbed = {
        (g, p[i : i + k])
        for (g, p), a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
        if 100 * a >= 80 * count[g, p[i : i + k]]
    }
    rows = []
    for (g, p), a in frequent.items():
        if (g, p) not in absorbed:
            cuts = [(2_000_000 * a // (count[g, p[:k]] + count[g, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            rows.append((g, -score, -a, " ".join(p).encode(), count[g, p[:k]], count[g, p[k:]]))
    out = []
    for g in total:
        for rank, (_, score, a, p, left, right) in enumerate(sorted(r for r in rows if r[0] == g)[:most], 1):
            out.append((g, rank, p.decode(), -a, left, right, total[g], -score))
    return sorted(out)


# A few counters for all phrases prune nothing; tiny groups split every prefix.
@pytest.mark.parametrize("bits, size", [(20, 10**6), (3, 40)])
def test_phrases_agree_with_counting_all(spark, monkeypatch, bits, size):
    monkeypatch.setattr(slices.slices, "__defaults__", (300,))
    texts = made_up_texts()
    docs = spark.createDataFrame([(*x, 1, 2, "y") for x in texts], "text string, lang string, a int, w1 int, word string")
    got = collocations.mine_collocations(docs.repartition(3), min_count=6, most=25, counter_bits=bits, group_suffixes=size)
    want = by_hand(texts, 25, 6)
    assert len(want) > 40
    assert sorted(map(tuple, got.collect())) == want


def test_nothing_frequent_and_nothing_at_all(spark):
    docs = spark.createDataFrame([("one two three", "en")], "text string, lang string")
    assert collocations.mine_collocations(docs, counter_bits=10).count() == 0
    assert collocations.mine_collocations(docs.limit(0), counter_bits=10).count() == 0
