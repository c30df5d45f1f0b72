"""Counting the tokens of texts as a tokenizer file gives them.

Most of the time of a tokenizer goes into words it has seen before.  A
byte-level tokenizer starts anew at white space after another character, and at
a punctuation mark after a letter.  Texts are cut there, and each distinct
stretch is encoded once.

A huge text is encoded in overlapping chunks instead.  A chunk that starts in
the middle of a word may begin with tokens that the whole text doesn't have.
As soon as it shares a word boundary with the chunk before it, both go on
alike, and the counts are spliced there.  Chunks without such a boundary, as in
one endless word, get a wider overlap until they have one.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from stakeflow.llm import wordhash
from stakeflow.llm.slices import byte_set

HUGE_BYTES = 1 << 16
CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 1 << 8
MAX_KNOWN = 3_000_000
"""Stretches whose counts a task remembers, 16 bytes each."""

_WHITE = byte_set(" \t\n\x0b\f\r")
_LETTER = byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
_MARKS = ".,;:!?'\"()-/"
_MAYBE_WHITE = _WHITE | byte_set("\x1c\x1d\x1e\x1f")


def count_tokens(text: Column, tokenizer_file: str) -> Column:
    """Number of tokens of a text, without tokens added at its ends; null counts as empty.

    ``tokenizer_file`` is a ``.json`` file for the library ``tokenizers``.  It
    is read here and sent to the tasks.  Special tokens inside a text count as
    the library counts them by default: as one token each.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        settings = json.load(file)
    # Whole texts, and offsets that include the white space before a word.
    definition = json.dumps(settings | {"truncation": None, "padding": None, "post_processor": None})

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(load_counter(definition).count(texts), pa.int64())

    return count(text)


@lru_cache(maxsize=2)
def load_counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


class TokenCounter:
    """One tokenizer with the counts of the stretches it has seen lately."""

    def __init__(self, definition: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS, huge: int = HUGE_BYTES):
        # Spark runs one task per core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.chunk, self.overlap, self.huge = chunk, overlap, huge
        self.known, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        settings = json.loads(definition)
        added = settings.get("added_tokens") or []
        self.can_cut = _restarts_at_words(settings, added)
        self.marks = byte_set("".join(set(_MARKS) - {c for x in added for c in x["content"]}))
        # A word boundary this close to a chunk's end may depend on what follows.
        self.margin = max([len(x["content"]) for x in added], default=0) + 1

    def count(self, texts: pa.Array) -> np.ndarray:
        if not self.can_cut:
            return np.array([len(self._encode(x or "")) for x in texts.to_pylist()], np.int64)
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        huge = np.flatnonzero(sizes > self.huge)
        total = np.zeros(len(texts), np.int64)
        for i in huge:
            total[i] = self.count_huge(texts[int(i)].as_py())
        if len(huge):
            texts = pc.if_else(pa.array(sizes > self.huge), pa.scalar("", texts.type), texts)
        done = 0
        for part in wordhash.text_pieces(texts):
            total[done : done + len(part)] += self._count_stretches(part)
            done += len(part)
        return total

    def _encode(self, text: str):
        return self.tokenizer.encode(text, add_special_tokens=False)

    def _count_stretches(self, texts: pa.Array) -> np.ndarray:
        data, ends = wordhash.utf8(texts)
        if not len(data):
            return np.zeros(len(texts), np.int64)
        bounds = np.sort(np.concatenate([ends, stretch_starts(data, self.marks)]))
        bounds = bounds[np.diff(bounds, prepend=-1) > 0]
        row = np.searchsorted(ends, bounds[:-1], side="right") - 1
        hashes, first, place = np.unique(wordhash.stretches(data, bounds), return_index=True, return_inverse=True)
        spot = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[spot] != hashes)
        if len(self.known) + len(new) > MAX_KNOWN:
            self.known, self.sizes = self.known[:0], self.sizes[:0]
            spot, new = np.zeros(len(hashes), np.int64), np.arange(len(hashes))
        whole = data.tobytes()
        texts_of_new = [whole[a:b].decode() for a, b in zip(bounds[first[new]].tolist(), bounds[first[new] + 1].tolist())]
        found = self.tokenizer.encode_batch_fast(texts_of_new, add_special_tokens=False)
        self.sizes = np.insert(self.sizes, spot[new], np.fromiter(map(len, found), np.int64, len(found)))
        self.known = np.insert(self.known, spot[new], hashes[new])
        size = self.sizes[np.searchsorted(self.known, hashes)]
        return np.bincount(row, size[place], len(texts)).astype(np.int64)

    def count_huge(self, text: str) -> int:
        """Tokens of a text, encoded in overlapping chunks and spliced where they agree."""
        total, overlap = 0, self.overlap
        # Tokens of the chunk from ``first`` on are those of the whole text.
        begin, end, first = 0, min(self.chunk + overlap, len(text)), 0
        encoded = self._encode(text[:end])
        while end < len(text):
            start = end - overlap
            stop = min(start + self.chunk + overlap, len(text))
            following = self._encode(text[start:stop])
            place, token = _word_starts(encoded, begin)
            ready = (place >= start) & (token >= first) & (place + self.margin <= end)
            here, there = _word_starts(following, start)
            common, left, right = np.intersect1d(place[ready], here, return_indices=True)
            if len(common):
                total += int(token[ready][left[0]]) - first
                encoded, begin, end, first, overlap = following, start, stop, int(there[right[0]]), self.overlap
            else:  # widen: encode this chunk again from its first trusted boundary, further than before
                begin = begin + encoded.offsets[first][0] if len(encoded) > first else begin
                overlap *= 2
                end, first = min(end + overlap, len(text)), 0
                encoded = self._encode(text[begin:end])
        return total + len(encoded) - first


def stretch_starts(data: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Word boundaries whatever stands around them: white space after another character, ``marks`` after a letter."""
    white = _WHITE[data]
    before = np.empty_like(white)
    before[:1], before[1:] = True, _MAYBE_WHITE[data[:-1]]
    # The last byte of white space beyond ASCII (and of some other characters, which does no harm).
    wide = np.zeros(len(data) + 1, bool)
    wide[2:] = (data[:-1] == 0xC2) & (data[1:] >= 0x80)
    wide[3:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3) & (data[1:-1] >= 0x80) & (data[2:] >= 0x80)
    starts = white & ~before & ~wide[:-1]
    starts[1:] |= marks[data[1:]] & _LETTER[data[:-1]]
    return np.flatnonzero(starts)


def _word_starts(encoded, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Place in the text, and token, at which each word of a chunk starts."""
    words = np.array([-1 if x is None else x for x in encoded.word_ids], np.int64)
    token = np.flatnonzero(np.diff(words, prepend=-2))
    offsets = encoded.offsets
    return np.array([start + offsets[i][0] for i in token], np.int64), token


def _restarts_at_words(settings: dict, added: list[dict]) -> bool:
    """Whether a text from a word boundary on has the same tokens as within the whole text."""
    split = settings.get("pre_tokenizer") or {}
    return (
        settings["model"]["type"] == "BPE"
        and not settings.get("normalizer")
        and not settings["model"].get("dropout")
        and split.get("type") == "ByteLevel"
        and bool(split.get("use_regex", True))
        and not split.get("add_prefix_space")
        and not any(x["lstrip"] or x["rstrip"] or x["single_word"] or set(x["content"]) & set(" \t\n\x0b\f\r") for x in added)
    )
