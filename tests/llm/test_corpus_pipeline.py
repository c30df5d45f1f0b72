"""All stages over a small made-up corpus: what each drops, and what comes through unchanged."""

import numpy as np

import corpus_pipeline

WORDS = {"en": "the house of a man was old and his garden very green with tall trees near some water", "de": "das alte haus und der garten waren sehr still am kleinen see im dunklen wald bei nacht"}


def test_stages_drop_what_they_should_and_keep_all_columns(spark, scratch):
    rng = np.random.default_rng(4)
    rows, labels = [], []
    for i in range(300):
        lang = "en" if i % 3 else "de"
        toxic = i % 5 == 0
        words = [*rng.choice(WORDS[lang].split(), 60), *(["zogbrux"] * 2 if toxic else [])]
        rows.append((i, " ".join(rng.permutation(words)), lang, "web", 1, f"f{i}", i, -i))
        if i % 2:
            labels.append((i, 1, int(toxic)))
    passage = " ".join(f"item{k}" for k in range(20))
    shared = "This line stands at the end of many pages."
    rows += [(1000 + k, rows[1][1] + ("" if k else " end"), "en", "web", 1, "copy", 0, 0) for k in range(2)]
    rows += [(2000, passage, "en", "web", 1, "exam", 0, 0), (2001, None, None, None, None, None, None, None)]
    rows += [(3000 + k, f"{' '.join(rng.choice(WORDS['en'].split(), 40))}\n{shared}", "en", "web", 1, "line", 0, 0) for k in range(4)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, found string, mixed int, tokens int"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    out = corpus_pipeline.run(spark, scratch)
    assert out.columns == [*schema.replace(",", "").split()[::2], "tokens_", "domain", "rate", "copies"]
    out.write.parquet(f"{scratch}/out")
    got = {r.doc_id: r for r in spark.read.parquet(f"{scratch}/out").collect()}
    clean = {i for i in range(300) if i % 5}
    assert not got.keys() & {i for i in range(300) if i % 5 == 0}
    assert len(clean - got.keys()) <= 1 and len(got.keys() & {1, 1000, 1001}) == 1
    assert 2000 not in got and 2001 in got
    assert [shared in got[3000 + k].text for k in range(4)] == [False, False, False, True]
    assert all((r.found, r.mixed, r.tokens) == (f"f{i}", i, -i) for i, r in got.items() if i < 300)
    assert all(r.copies >= 1 for r in got.values())
