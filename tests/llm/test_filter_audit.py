"""The filter report against filters applied one after another, on made-up texts."""

import re
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Row

from stakeflow.llm import filter_audit, slices, wordhash

WORDS = "[^\x20\x09-\x0D]+"
LONG = " ".join(f"w{i}" for i in range(200))
TEXTS = [
    (5, LONG, "en"), (2, LONG, "de"), (9, LONG, "en"), (1, None, None), (3, "", "en"), (4, "short # text", "en"),
    (6, "A B C " * 100, "en"), (7, "a b c " * 100, ""), (8, LONG + " 50%", "de"), (10, LONG.upper(), "en"),
    (11, "é É x " * 150, "fr"), (12, " \t\n", "fr"), (13, "short # text", "fr"), (14, LONG + " $", "en"),
]
LABELS = [(5, 1, 0), (2, 1, 1), (9, 1, None), (9, 0, 1), (4, 0, 1), (13, None, 1), (99, 1, 1), (None, 1, 1)]


def fails(number, text, all_texts):
    words = re.findall(WORDS, text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": any(i < number and t == text for i, t in all_texts),
    }


def by_hand():
    texts = [(i, t or "", p or "") for i, t, p in TEXTS]
    bad = {i: fails(i, t, [(j, u) for j, u, _ in texts]) for i, t, _ in texts}
    good = {i for i, q, _ in LABELS if q == 1}
    toxic = {i for i, _, x in LABELS if x == 1}
    rows, shares = {}, {}
    for part in {p for *_, p in texts}:
        for order in permutations("ABCDE"):
            left = {i for i, _, p in texts if p == part}
            everything = set(left)
            for step, name in enumerate(order, 1):
                lost = {i for i in left if bad[i][name]}
                gone = everything - left
                left -= lost
                shares[part, name] = shares.get((part, name), 0) + len(lost)
                rows[part, "".join(order), step] = [
                    len(left), len(lost), sum(bad[i][name] for i in gone),
                    sum(bad[i][name] and sum(bad[i].values()) == 1 for i in everything), len(lost & good), len(lost & toxic),
                ]
    return {key: [*row, shares[key[0], key[1][key[2] - 1]]] for key, row in rows.items()}


def test_every_order_agrees_with_applying_the_filters(spark):
    docs = spark.createDataFrame([(*x, 1, "y") for x in TEXTS], "doc_id bigint, text string, lang string, n int, h string")
    labels = spark.createDataFrame(LABELS, "doc_id bigint, quality int, toxic int")
    report = filter_audit.audit_orders(filter_audit.combinations(docs.repartition(3), labels))
    got = {tuple(r[:3]): list(r[3:]) for r in report.collect()}
    assert got == by_hand()
    assert report.columns[3:] == ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.combinations(docs, labels)).count() == 0
    twice = spark.createDataFrame([Row(doc_id=1, text=LONG, lang="en")] * 2)
    counts = {r["failed"]: r["n"] for r in filter_audit.combinations(twice, labels).collect()}
    assert {k: n for k, n in counts.items() if n} == {0: 1, 16: 1}


def test_a_text_over_the_slice_size_counts_as_one(monkeypatch):
    texts = ["a b c d e " * 60, "x", None, LONG, "q" * 400, "", "e f " * 70]
    want = filter_audit.failed_text_filters(pa.array(texts)).tolist()
    monkeypatch.setattr(wordhash, "CHUNK_BYTES", 100)
    monkeypatch.setattr(slices.slices, "__defaults__", (100,))
    assert filter_audit.failed_text_filters(pa.array(texts)).tolist() == want
    assert [sum(fails(1, t or "", [])[x] << i for i, x in enumerate("ABCD")) for t in texts] == want
