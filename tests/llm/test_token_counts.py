"""Token counts against encoding every text whole, on made-up texts."""

import os
import random

import pyarrow as pa
import pytest

from stakeflow.llm import token_counts

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR holds no tokenizer")

PARTS = [
    "a", "bc", "I'll", "'s", "'", "'re", "12", "...", "!", ",", "é", "à", "世界", "\U0001f600", " ", " ", " ", "  ",
    "\n", "\t", "\x85", "\x1c", " ", "　", "<|endoftext|>", "<|end", "of", "text|>", "<", "|>",
]


def made_up_texts(n):
    rng = random.Random(3)
    for k in range(n):
        endless = rng.choice(["a", "ab", " ", "é", "!", "1"]) * rng.randint(1, 300) if k % 10 == 0 else ""
        yield endless + "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 80)))


def test_pieces_and_spliced_chunks_agree_with_whole_texts():
    with open(FILE, encoding="utf-8") as file:
        counter = token_counts.TokenCounter(file.read(), chunk=20, overlap=4, huge=10**9)
    texts = list(made_up_texts(1500))
    want = [len(counter.tokenizer.encode(x, add_special_tokens=False)) for x in texts]
    assert counter.count(pa.array(texts)).tolist() == want
    assert [counter.count_huge(x) for x in texts] == want
    counter.huge = 60
    assert counter.count(pa.array([None, *texts, ""])).tolist() == [0, *want, 0]


def test_other_kinds_of_tokenizers_see_whole_texts():
    file = os.path.join(os.path.dirname(FILE), "word_bpe_49k.json")
    with open(file, encoding="utf-8") as text:
        counter = token_counts.TokenCounter(text.read())
    assert not counter.can_cut
    assert counter.count(pa.array(["Two words", None])).tolist() == [2, 0]


def test_counts_as_a_column(spark):
    from tokenizers import Tokenizer

    texts = [None, "", "one two", "one two", "word " * 20_000]
    docs = spark.createDataFrame([(x,) for x in texts], "text string")
    got = docs.select("text", token_counts.count_tokens(docs["text"], FILE).alias("n")).collect()
    whole = Tokenizer.from_file(FILE)
    assert all(n == len(whole.encode(x or "", add_special_tokens=False)) for x, n in got)
    assert len(got) == len(texts)
