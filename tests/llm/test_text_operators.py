"""The text operators against brute force, on small made-up rows that include odd ones."""

import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stakeflow.llm import contamination, darts, language, licenses, line_duplicates, line_quality, mixing
from stakeflow.llm import near_duplicates, surrogates, toxicity, url_rules, wordhash, wordsets

SCHEMA = "doc_id bigint, text string, lang string, n_words int, id string, node int, found string"


def make(spark, texts, ids=None, langs=None):
    """Documents with extra columns whose names the operators use themselves."""
    ids = range(len(texts)) if ids is None else ids
    langs = [None] * len(texts) if langs is None else langs
    return spark.createDataFrame([(i, t, x, 7, "x", 8, "y") for i, t, x in zip(ids, texts, langs)], SCHEMA)


def prose(rng, n, words="abcdefghijklmnopqrstuvwxyz"):
    return " ".join("".join(rng.choice(list(words), rng.integers(2, 7))) for _ in range(n))


def shingles(text):
    w = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))}


def test_word_hashes_follow_words_and_rows():
    import pyarrow as pa

    texts = pa.array(["One two", None, "", "two, ONE-two é1", "twoone", "--"])
    hashes, rows = wordhash.words(*wordhash.utf8(texts))
    assert rows.tolist() == [0, 2, 2, 2, 6, 7, 7]
    assert hashes[0] == hashes[3] and hashes[1] == hashes[2] == hashes[4]
    assert len(set(hashes.tolist())) == 4
    sliced, _ = wordhash.words(*wordhash.utf8(texts.slice(3, 2)))
    assert sliced.tolist() == hashes[2:].tolist()


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    elements = rng.integers(0, 2**63, 60, dtype=np.uint64)
    a, b = rng.random(60) * 3, rng.random(60) * 3
    rows = np.array([0, 60, 120])
    got = darts.dart_signatures(np.tile(elements, 2), rows, 4000, np.concatenate([a, b]))
    assert abs((got[0] == got[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03
    assert np.isfinite(got).all()
    assert np.isinf(darts.dart_signatures(elements[:0], np.array([0, 0]), 8)).all()


def near_duplicate_texts():
    rng = np.random.default_rng(2)
    texts = [None, "", "", "***", "###", "short one", "short one"]
    for _ in range(12):
        base = prose(rng, 120).split()
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 3, 4):
            copy = list(base)
            for at in rng.choice(120, edits, replace=False):
                copy[at] = prose(rng, 1)
            texts.append(" ".join(copy))
            texts.append(" ".join(copy[: 120 - 8 * edits]))
    return texts


def test_near_duplicate_classes_equal_all_pairs(spark):
    texts = near_duplicate_texts()
    sets = [shingles(t) or {("raw", t or "")} for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    docs = make(spark, texts)
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert {i: r.class_id for i, r in got.items()} == {i: root(i) for i in range(len(texts))}
    sizes = Counter(root(i) for i in range(len(texts)))
    assert all(r.class_size == sizes[r.class_id] and r.is_first == (i == r.class_id) for i, r in got.items())
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(sizes)


def test_near_duplicates_with_repeated_rows_and_null_ids(spark):
    docs = make(spark, ["a b c d e f"] * 3 + ["g h i j k l"] * 2, [1, 1, None, None, None])
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.text[0]) for r in kept) == [(0, "g"), (1, "a")]
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_similar_pairs_in_blocks(monkeypatch):
    monkeypatch.setattr(near_duplicates, "COLUMNS", 7)
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 30, rng.integers(1, 40)).astype(np.uint64)) for _ in range(40)]
    want = {
        (i, j) for i, a in enumerate(sets[:15]) for j, b in enumerate(sets)
        if len(np.intersect1d(a, b)) >= 0.6 * len(np.union1d(a, b))
    }
    assert {tuple(x) for x in near_duplicates.similar_pairs(sets[:15], sets, 0.6).tolist()} == want


def test_repeated_lines(spark):
    common, other = "This line stands in many documents.", "this one only stands in two of them"
    texts = [
        f"{common}\nfirst", f"  {common.upper()}\t\nsecond\n", f"{common}\n{common}\n{other}", f"{other}\n\n", None, "",
        common, "short\nshort", "short",
    ]
    got = {
        r.doc_id: (r.text, r.lines.n_lines, r.lines.n_dropped)
        for r in line_duplicates.drop_repeated_lines(make(spark, texts), counts="lines").collect()
    }
    assert got == {
        0: ("first", 2, 1), 1: ("second\n", 3, 1), 2: (other, 3, 2), 3: (f"{other}\n\n", 3, 0), 4: ("", 1, 0),
        5: ("", 1, 0), 6: (common, 1, 0), 7: ("short\nshort", 2, 0), 8: ("short", 1, 0),
    }
    repeated = make(spark, [common] * 4, [1, 1, 1, 2])
    assert {r.text for r in line_duplicates.drop_repeated_lines(repeated).collect()} == {common}
    assert line_duplicates.drop_repeated_lines(make(spark, [])).count() == 0


@pytest.mark.parametrize("block_words", [10**6, 40])
def test_passages_equal_brute_force(spark, block_words):
    rng = np.random.default_rng(4)
    few = [prose(rng, 1, "abc") for _ in range(6)]
    items = [" ".join(rng.choice(few, n)) for n in (1, 3, 5, 14, 20, 30)] + ["", None, prose(rng, 25)]
    texts = [" ".join(rng.choice(few, n)) for n in (0, 2, 15, 60, 200)] + [
        None, "...", f"{prose(rng, 40)} {items[5]} {items[8].upper()}. {items[5]}", items[4] + " " + items[4], items[8],
    ]
    split = lambda t: re.findall("[0-9a-z]+", (t or "").lower())
    windows = defaultdict(set)
    for k, item in enumerate(items):
        w = split(item)
        for j in range(max(len(w) - 12, min(len(w), 1))):
            windows[tuple(w[j : j + 13])].add(str(k))
    want = {}
    for d, text in enumerate(texts):
        w, hit, found = split(text), set(), set()
        for size in {len(x) for x in windows}:
            for p in range(len(w) - size + 1):
                if names := windows.get(tuple(w[p : p + size])):
                    found |= names
                    hit.update(range(p, p + size))
        want[d] = (len(w), len(hit), found)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = contamination.find_passages(make(spark, texts), bench, found="passages", block_words=block_words)
    rows = {r.doc_id: r.passages for r in found.collect()}
    assert {d: (p.n_words, p.n_hit, {m.item for m in p.matches}) for d, p in rows.items()} == want
    assert {(m.item, m.length) for m in rows[9].matches if m.length > 13} == {("8", 25)}
    nothing = contamination.find_passages(make(spark, texts), bench.limit(0), found="passages")
    assert nothing.where("passages.n_hit > 0").count() == 0


def test_line_quality_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    menu = "Home | News | Sport | Contact"
    texts = [None, "", " \n\t", "one two", "a b c d e f g h i " * 3 + "\nx y\nx y \nx y", menu + "\n" + prose(rng, 60) + "."]
    texts += [" ".join(rng.choice(list("ab"), n)) for n in (7, 8, 9, 30)] + [prose(rng, 40) + ".", "# a $b < c\n" * 30]
    got = {r.doc_id: r for r in line_quality.clean_lines(make(spark, texts)).collect()}
    for d, text in enumerate(texts):
        w = re.findall("[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        hit = {i + k for i in range(len(w) - 7) if runs[tuple(w[i : i + 8])] > 1 for k in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        q = got[d].quality
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(w), sum(map(len, w)), len(hit)), text
        assert (q.n_symbols, q.n_dup_lines) == (sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)))
        assert q.base_failed == (len(w) < 20 or 100 * len(hit) > 30 * len(w))
    assert got[0].text is None and not got[0].quality.kept
    assert menu not in got[5].text and got[5].quality.kept and got[10].quality.kept
    assert not got[11].quality.kept


def test_url_rules(spark):
    rules = [
        ("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", ""),
        ("allow", "com", "/x"), ("block", "com", "/x"),
    ]
    want = {
        "https://a.EXAMPLE.org/es/1?q#f": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "block"),
        "http://notexample.com/x1": ("notexample.com", "/x1", "com/x", "block"),
        "x://com?a=http://b/c": ("com", "", "com", "allow"),
        "no url": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    pages = spark.createDataFrame([(u,) for u in want], "url string")
    for size in (100, 2):
        got = url_rules.judge_urls(pages, rules, default="block", block_rules=size).collect()
        assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == want
    assert url_rules.judge_urls(pages, []).where("verdict = 'allow' and rule is null").count() == len(want)


def test_language_is_learned(spark):
    rng = np.random.default_rng(6)
    letters = {"aa": "abcdefgh", "bb": "efghijklmn", "cc": "стуфхцчш"}
    rows = [(prose(rng, int(rng.integers(5, 60)), letters[x]), x) for x in letters for _ in range(60)]
    docs = make(spark, [r[0] for r in rows], langs=[r[1] for r in rows])
    model = language.fit_languages(docs.where("doc_id % 3 > 0"), landmarks=40)
    odd = make(spark, [None, "", "12 - 3", "abc"], [1000, 1001, 1002, 1003])
    got = docs.unionByName(odd).withColumn("got", language.identify_language(model, F.col("text"))).collect()
    assert {r.doc_id: tuple(r.got) for r in got if 1000 <= r.doc_id < 1003} == {i: ("und", 0.0) for i in (1000, 1001, 1002)}
    held = [r.got.lang == r.lang for r in got if r.doc_id < 1000 and r.doc_id % 3 == 0]
    assert sum(held) > 0.95 * len(held) and all(0 <= r.got.score <= 1 for r in got)
    none = language.fit_languages(docs.limit(0))
    assert {r[0].lang for r in docs.select(language.identify_language(none, F.col("text"))).collect()} == {"und"}


def test_toxicity_from_positive_and_unlabelled_text(spark):
    rng = np.random.default_rng(7)
    vocabulary = [prose(rng, 1) for _ in range(300)]
    # "zog" and "brux" are made-up insults.
    toxic = [bool(rng.random() < 0.3) for _ in range(900)]
    texts = [" ".join([*rng.choice(vocabulary, 30), *(["zog", "brux"][: rng.integers(1, 3)] if t else [])]) for t in toxic]
    docs = make(spark, texts + [None, ""])
    labels = spark.createDataFrame(
        [(i, int(t)) for i, t in enumerate(toxic) if i % 3 == 0] + [(1, None), (None, 1), (0, None)], "doc_id bigint, toxic int"
    )
    model = toxicity.fit_toxicity(docs, labels)
    got = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity_score(model, F.col("text"))).collect()}
    right = [(got[i] >= 0.5) == t for i, t in enumerate(toxic) if i % 3]
    assert sum(right) > 0.97 * len(right) and got[900] < 0.5 and got[901] < 0.5
    nothing = toxicity.fit_toxicity(docs, labels.limit(0))
    assert docs.where(toxicity.toxicity_score(nothing, F.col("text")) >= 0.5).count() == 0


def test_samples_stay_bounded_beside_many_copies(spark):
    """One text that fills most of a group counts once among the examples."""
    rows = [(i, f"text number {i} of many", "a") for i in range(400)] + [(i, "the same text", "b") for i in range(2000)]
    docs = spark.createDataFrame(rows, "id long, text string, kind string")
    counts = {"a": 400, "b": 2000}
    sample = wordsets.sample_groups(docs, F.col("id"), F.col("kind"), 200, counts)
    seen = {r["kind"]: r["count"] for r in sample.groupBy("kind").count().collect()}
    assert all(140 < seen[k] < 260 for k in counts)
    sets, (kinds,) = wordsets.collect_word_sets(sample, "text", "kind")
    assert kinds.count("b") == 1 and kinds.count("a") == seen["a"] == len(sets) - 1
    assert wordsets.sample_groups(docs, F.col("id"), F.col("kind"), 200, {}).count() == 0


def test_groups_of_copies_are_learned(spark):
    """A group made of copies has examples, and copies don't crowd out its other texts."""
    rng = np.random.default_rng(10)
    same = {x: prose(rng, 30, letters) for x, letters in (("aa", "abcdefgh"), ("bb", "klmnopqr"))}
    docs = make(spark, [t for t in same.values() for _ in range(1000)], langs=[x for x in same for _ in range(1000)])
    model = language.fit_languages(docs, max_examples=5)
    got = docs.select("lang", language.identify_language(model, F.col("text"))["lang"].alias("got")).distinct()
    assert {tuple(r) for r in got.collect()} == {("aa", "aa"), ("bb", "bb")}
    domains = mixing.fit_domains(docs, domain_column="lang", max_examples=5)
    got = docs.select("lang", mixing.membership(domains, F.col("text"))["domains"].alias("p")).distinct().collect()
    assert {r.lang: domains.domains[int(np.argmax(r.p))] for r in got} == {"aa": "aa", "bb": "bb"}
    mostly = spark.createDataFrame([(f"text {i}", "a") for i in range(100)] + [("copy", "a")] * 1900, "text string, kind string")
    counts = wordsets.distinct_counts(mostly, F.col("text"), "kind")
    assert counts == {"a": 101}
    assert 30 < wordsets.sample_groups(mostly, F.col("text"), F.col("kind"), 50, counts).distinct().count() < 70


def test_mixing_reaches_targets(spark):
    rng = np.random.default_rng(8)
    words = {d: [prose(rng, 1) for _ in range(40)] for d in ("news", "code")}
    rows = [(" ".join(rng.choice(words[d], 50)), d) for d in ["news"] * 150 + ["code"] * 50]
    docs = make(spark, [r[0] for r in rows] + [None, ""], langs=[r[1] for r in rows] + [None, None])
    model = mixing.fit_domains(docs, domain_column="lang")
    mixed = mixing.mix_to_targets(docs, model, {"news": 1.0, "code": 1.0, "other": 5.0}, total_tokens=8000.0).collect()
    total = Counter()
    for r in mixed:
        if r.mixed.tokens:
            total[r.mixed.domain] += r.mixed.tokens * r.mixed.rate
            assert r.mixed.domain == r.lang and abs(r.mixed.copies - r.mixed.rate) <= 1
        else:
            assert r.mixed.rate == 1
    assert total["news"] == pytest.approx(4000, rel=0.03) and total["code"] == pytest.approx(4000, rel=0.03)
    grown = mixing.mix_to_targets(docs, model, {"news": 1.0, "code": 1.0}, min_rate=1.0).collect()
    assert min(r.mixed.copies for r in grown) == 1
    unknown = mixing.mix_to_targets(docs, mixing.fit_domains(docs.limit(0), domain_column="lang"), {"a": 1.0})
    assert {r.mixed.rate for r in unknown.collect()} == {1.0}
    assert mixing.mix_to_targets(docs.limit(0), model, {"news": 1.0}).count() == 0


def test_mixing_keeps_domains_without_a_target(spark):
    rng = np.random.default_rng(11)
    words = {d: [prose(rng, 1) for _ in range(40)] for d in ("news", "code", "law")}
    rows = [(" ".join(rng.choice(words[d], 50)), d) for d in ["news"] * 90 + ["code"] * 30 + ["law"] * 40]
    docs = make(spark, [r[0] for r in rows], langs=[r[1] for r in rows])
    model = mixing.fit_domains(docs, domain_column="lang")

    def tokens(targets):
        total = Counter()
        for r in mixing.mix_to_targets(docs, model, targets).collect():
            total[r.lang] += r.mixed.tokens * r.mixed.rate
        return [total[d] for d in words]

    assert tokens({"news": 1.0, "code": 1.0}) == pytest.approx([4500, 4500, 2000], rel=0.03)
    assert tokens({"news": 1.0, "code": 1.0, "law": 0.0}) == pytest.approx([4500, 4500, 0], rel=0.03, abs=60)


def test_mixing_of_overlapping_domains(spark, caplog):
    rows = [(i, (100, [0.6, 0.4] if i % 2 else [0.4, 0.6])) for i in range(200)]
    small = spark.createDataFrame(rows, "id int, m struct<tokens:bigint, domains:array<double>>")

    def shares(want, least=0.0):
        weights = mixing._solve(small, ["a", "b"], np.array(want), 20000.0, least)
        rated = small.select("m.*", mixing._rate(F.col("m.domains"), weights, least).alias("rate")).collect()
        return sum(r.tokens * r.rate * np.array(r.domains) for r in rated) / 20000

    assert shares([0.55, 0.45]) == pytest.approx([0.55, 0.45], abs=1e-3)
    assert shares([0.595, 0.405]) == pytest.approx([0.595, 0.405], abs=1e-3)
    assert not caplog.records
    # No mix of these documents has more than 60 % of one domain.
    got = shares([0.9, 0.1])
    best = min((np.array([0.6, 0.4]) * r for r in np.arange(0, 2, 1e-3)), key=lambda x: ((x - [0.9, 0.1]) ** 2).sum())
    assert got == pytest.approx(best, abs=2e-3) and "out of reach" in caplog.text


def test_surrogates_keep_form_and_identity(spark):
    # All persons, numbers, addresses and secrets here are made up for the test.
    texts = [
        "Write to jo.doe7@mail.example.com or call +1 (202) 555-0143, Mrs. Anna Schmidt.",
        "jo.doe7@mail.example.com paid with 4111 1111 1111 1111 from 192.168.7.250.",
        'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" Mr Peter Петров', None, "", "nothing in 2024",
    ]
    got = [r for r in surrogates.replace_personal_data(make(spark, texts), b"k", found="pii").orderBy("doc_id").collect()]
    mail = [re.search(r"\S+@\S+", r.text)[0] for r in got[:2]]
    assert mail[0] == mail[1] != "jo.doe7@mail.example.com" and re.fullmatch(r"[a-z]{2}\.[a-z]{3}\d@[a-z]{4}\.[a-z]{7}\.com", mail[0])
    assert re.search(r"call \+1 \(\d{3}\) \d{3}-\d{4}, Mrs\. [A-Z][a-z]+ [A-Z][a-z]{6}\.$", got[0].text)
    assert re.search(r"Mrs\. (\w+)", got[0].text)[1] in surrogates.GIVEN_NAMES["female"]
    card = re.search(r"with (4\d{3} \d{4} \d{4} \d{4}) from", got[1].text)[1]
    assert card != "4111 1111 1111 1111" and surrogates._check_digit(card[:-1]) == int(card[-1])
    assert all(int(x) < 256 for x in re.search(r"from ([\d.]+)\.$", got[1].text)[1].split("."))
    assert re.search(r'"[0-9a-f]{40}" Mr \w+ [А-Я][а-я]{5}$', got[2].text)
    assert [r.text for r in got[3:]] == [None, "", "nothing in 2024"]
    assert tuple(got[1].pii) == (0, 1, 1, 0, 1, 0, 0, 0, 0)


def test_personal_data_side_by_side_and_in_capitals():
    # All numbers, addresses and secrets here are made up for the test.
    made = surrogates.Surrogates(b"k")
    phone, address, card = "+1 (202) 555-0143", "190.137.223.204", "4111 1111 1111 1111"
    new = {x: made.text(x)[0] for x in (phone, address, card, "+49 30 123456")}
    for first in (phone, "+49 30 123456"):
        for second in (address, card):
            assert made.text(f"{first} {second}")[0] == f"{new[first]} {new[second]}" != f"{first} {second}"
    assert made.text(f"{phone} 2024")[0] == f"{new[phone]} 2024"
    small = 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"'
    assert made.text(small.upper())[0] == made.text(small)[0].upper() != small.upper()


def test_further_mentions_of_names():
    # All persons here are made up for the test.
    made = surrogates.Surrogates(b"k")
    new, counts = made.text("Frau Anna Weber kam. Anna Weber ging. Frau Weber blieb. WEBER! Annas Hut, Weberei.")
    given, family = re.match(r"Frau (\w+) (\w+) kam", new).groups()
    assert given in surrogates.GIVEN_NAMES["female"] and family != "Weber" and counts["name"] == 5
    assert new == (
        f"Frau {given} {family} kam. {given} {family} ging. Frau {family} blieb. {family.upper()}! {given}s Hut, Weberei."
    )
    assert made.text("Herr Weber")[0] == f"Herr {family}"
    new = made.text("Frau Dr. Maria von Lohse-Berg sprach. Lohse war da.")[0]
    assert re.fullmatch(r"Frau Dr\. \w+ von (\w+)-\w+ sprach\. \1 war da\.", new) and not re.search("Lohse|Berg", new)


def test_phone_numbers_without_country_code():
    # All numbers here are made up for the test.
    made = surrogates.Surrogates(b"k")
    digits = lambda text: re.sub(r"\D", "", made.text(text)[0])
    same = ["(415) 555-1234", "415-555-1234", "415.555.1234", "415 555 1234", "1-415-555-1234", "+1 (415) 555-1234", "+14155551234"]
    assert len({digits(x)[-10:] for x in same}) == 1 and digits(same[0]) != "4155551234"
    same = ["030 12345678", "030/12345678", "(030) 1234-5678", "03012345678", "+49 30 12345678", "+49 (0)30 12345678"]
    assert len({digits(x)[-10:] for x in same}) == 1 and digits(same[0]) != "03012345678"
    same = ["01 23 45 67 89", "01.23.45.67.89", "+33 1 23 45 67 89"]
    assert len({digits(x)[-9:] for x in same}) == 1 and digits(same[0]) != "0123456789"
    for text in ("05/06/2024 12:30", "01-02-2024 10", "2024-01-05 10:00", "1 000 000", "0.123456789", "version 1.415.555"):
        assert made.text(text)[0] == text


def test_surrogates_are_one_to_one(spark):
    made = surrogates.Surrogates(b"key")
    assert {made.permute(i, 1000, "x") for i in range(1000)} == set(range(1000))
    even = [i for i in range(300) if i % 2 == 0]
    assert {made.permute(i, 300, "x", lambda v: v % 2 == 0) for i in even} == set(even)
    # Made-up addresses, close together.
    texts = [f"10.0.{i % 7}.{i} and user{i}@example.com" for i in range(200)]
    assert surrogates.surrogate_collisions(make(spark, texts), b"key").count() == 0


def test_licenses_are_found_anywhere(spark):
    rng = np.random.default_rng(9)
    notices = [(name, notice) for name, several in licenses.TEMPLATES.items() for notice in several]
    texts = [f"{prose(rng, int(rng.integers(0, 90)))}. {notice.upper()}. {prose(rng, 30)}" for _, notice in notices * 4]
    texts += [None, "", prose(rng, 300), "the license"]
    rows = make(spark, texts).select("doc_id", licenses.find_licenses(F.col("text")).alias("found")).collect()
    got = {r.doc_id: {x.license: x.word for x in r.found} for r in rows}
    for i, (name, notice) in enumerate(notices * 4):
        assert got[i].get(name) == len(re.findall("[a-z]+", texts[i].split(".")[0])), (name, notice)
    assert all(not got[i] for i in range(len(notices) * 4, len(texts)))


def test_only_names_are_replaced():
    made = surrogates.Surrogates(b"k")
    for text in ("The Mr president said so.", "Frau in Rot"):
        assert made.text(text)[0] == text
    new = made.text("Mrs May came in May. On 3 May she left; May 2020 was warm. Then May wrote.")[0]
    assert re.fullmatch(r"Mrs (?!May)(\w+) came in May\. On 3 May she left; May 2020 was warm\. Then \1 wrote\.", new)


def test_no_value_stays_as_it_is():
    for key in (b"k", b"replace this key by a secret of your own"):
        made = surrogates.Surrogates(key)
        names = [*sum(surrogates.GIVEN_NAMES.values(), []), "Al", "Ed", "Bo"]
        assert all(made.replace("name", n) != n for n in names)
        assert len({made.replace("name", n) for n in names}) == len(names)
        for size in (2, 3, 10, 300):
            new = [made.permute(v, size, "form") for v in range(size)]
            assert sorted(new) == list(range(size)) and all(a != b for b, a in enumerate(new))


def test_account_and_network_numbers():
    """All numbers are made up for the test or taken from public examples."""
    made = surrogates.Surrogates(b"k")
    text = "Pay DE89 3704 0044 0532 0130 00 or DE89370400440532013000, number 219-09-9999, from 2001:db8::1 or 2001:0DB8:0:0:0:0:0:1. At 12:30:45 std::max ran."
    new, counts = made.text(text)
    m = re.fullmatch(r"Pay (DE[\d ]{25}) or (DE\d{20}), number (\d{3}-\d\d-\d{4}), from ([\da-f:]+) or ([\dA-Fa-f:]+)\. At 12:30:45 std::max ran\.", new)
    assert m and m[1].replace(" ", "") == m[2] != "DE89370400440532013000" and m[3] != "219-09-9999"
    assert surrogates._iban_check("DE", m[2][4:]) == int(m[2][2:4]) and m[4] == m[5].lower()
    assert (counts["iban"], counts["social_security"], counts["address6"], counts["card"]) == (2, 1, 2, 0)


def test_versions_of_a_license_are_told_apart(spark):
    texts = [
        "This work is licensed under the GNU General Public License, version 2.",
        "This work is licensed under the GNU General Public License, version 3.",
        "# SPDX-License-Identifier: LGPL-2.1-or-later",
        "You can use it under the terms of the GNU Affero General Public License.",
    ]
    rows = make(spark, texts).select("doc_id", licenses.find_licenses(F.col("text")).alias("found")).orderBy("doc_id").collect()
    assert [[x.license for x in r.found] for r in rows] == [["GPL-2.0"], ["GPL-3.0"], ["LGPL"], ["AGPL-3.0"]]


def test_lines_of_other_languages_and_lists(spark):
    lines = ["Der Zug kam heute an.", "Alle Rechte vorbehalten.", "Hier steht die Datenschutzerklärung.", "- two eggs and some flour", "Home"]
    row = line_quality.clean_lines(make(spark, ["\n".join(lines)])).first()
    assert row.text.split("\n") == [lines[0], lines[3]]


def test_repeated_words_need_little_memory():
    """An item of equal words against a text of them: one match, not one per pair of places."""
    word = wordhash.words(*wordhash.utf8(pa.array(["la"])))[0]
    passages = contamination.Passages(["a", "b"], [np.repeat(word, 800), np.repeat(word, 5)], 13)
    tracemalloc.start()
    found = passages.matches(np.repeat(word, 200_000), np.array([0, 200_000]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [x.tolist() for x in found] == [[0, 0], [0, 1], [0, 0], [200_000, 200_000]]
    assert peak < 200_000_000
