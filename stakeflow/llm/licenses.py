"""Finding license notices in documents.

Texts are cut into overlapping windows whose MinHash values retrieve the
templates that might lie in them; the share of a template's shingles found
there decides.  A template fills at least a quarter of its window, and a
window shares a single MinHash value with it with the probability of their
similarity, so enough of them make a miss as unlikely as wanted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stakeflow.llm import wordhash
from stakeflow.llm.darts import bands_for

#: Notices as they commonly stand in texts, by SPDX-like name.
TEMPLATES = {
    "MIT": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "either version 2 of the License, or (at your option) any later version"],
    "GPL-3.0": ["GNU General Public License, version 3", "either version 3 of the License, or (at your option) any later version"],
    "LGPL": ["the GNU Lesser General Public License"],
    "AGPL-3.0": ["the GNU Affero General Public License"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": ["has waived all copyright and related or neighboring rights to this work", "CC0 1.0 Universal Public Domain Dedication"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License", "Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "Licensed under CC BY-NC 4.0."],
}

#: Names that follow "SPDX-License-Identifier:" in source files.  MIT, ISC and Unlicense are missing: with them the
#: line has four words, less than a shingle.
IDENTIFIERS = "Apache-2.0 GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 AGPL-3.0 BSD-2-Clause BSD-3-Clause MPL-2.0 CC0-1.0 CC-BY-4.0 CC-BY-SA-4.0 CC-BY-NC-4.0".split()
for _id in IDENTIFIERS:
    _name = next(name for name in sorted(TEMPLATES, key=len, reverse=True) if _id.startswith(name))
    TEMPLATES[_name].append(f"SPDX-License-Identifier: {_id}")

CONTAINMENT = 0.8
RECALL = 0.999
SMALLEST_WINDOW = 4


@dataclass
class Template:
    name: str
    shingles: np.ndarray
    window: int


class LicenseIndex:
    """MinHash values of the templates, by window size."""

    def __init__(self, templates: dict[str, list[str]], containment: float):
        self.containment = containment
        self.templates = []
        for name, notices in templates.items():
            for notice in notices:
                found, _ = _shingles(pa.array([notice]))
                if len(found):
                    window = SMALLEST_WINDOW
                    while window < 2 * len(found):
                        window *= 2
                    self.templates.append(Template(name, np.unique(found), window))
        # A contained template's share of the window's and its own shingles together.
        least = min((containment * len(t.shingles) / t.window for t in self.templates), default=1.0)
        self.hashes = bands_for(least, 1, RECALL)
        self.windows = sorted({t.window for t in self.templates})
        self.values = {}
        for w in self.windows:
            own = [(i, t) for i, t in enumerate(self.templates) if t.window == w]
            for k in range(self.hashes):
                pairs = sorted((int(_rank(t.shingles, k).min()), i) for i, t in own)
                self.values[w, k] = np.array([p[0] for p in pairs], np.uint64), np.array([p[1] for p in pairs])

    def candidates(self, shingles: np.ndarray) -> set[tuple[int, int]]:
        """``(template, first shingle of a window)`` that share a MinHash value."""
        found = set()
        if not self.windows or not len(shingles):
            return found
        for k in range(self.hashes):
            size = SMALLEST_WINDOW // 2
            padded = np.full(-(-len(shingles) // size) * size, np.iinfo(np.uint64).max, np.uint64)
            padded[: len(shingles)] = _rank(shingles, k)
            blocks = padded.reshape(-1, size).min(axis=1)
            for window in self.windows:
                while size < window // 2:
                    if len(blocks) % 2:
                        blocks = np.append(blocks, np.iinfo(np.uint64).max)
                    blocks, size = np.minimum(blocks[::2], blocks[1::2]), size * 2
                least = np.minimum(blocks, np.append(blocks[1:], np.iinfo(np.uint64).max))
                values, owners = self.values[window, k]
                spot = np.searchsorted(values, least)
                hit = np.flatnonzero(values[np.minimum(spot, len(values) - 1)] == least)
                for block, at in zip(hit.tolist(), spot[hit].tolist()):
                    while at < len(values) and values[at] == least[block]:
                        found.add((int(owners[at]), block * size))
                        at += 1
        return found

    def notices(self, shingles: np.ndarray) -> list[tuple[str, int, float]]:
        """Each license found in a text: name, place of the best match, share of the template."""
        best: dict[str, tuple[float, int]] = {}
        for i, start in sorted(self.candidates(shingles)):
            t = self.templates[i]
            here = np.isin(shingles[start : start + t.window], t.shingles)
            share = len(np.unique(shingles[start : start + t.window][here])) / len(t.shingles)
            if share >= self.containment and share > best.get(t.name, (0, 0))[0]:
                best[t.name] = share, start + int(here.argmax())
        return [(name, at, share) for name, (share, at) in sorted(best.items())]


def _rank(shingles: np.ndarray, k: int) -> np.ndarray:
    """Order number of each shingle under the k-th hash function."""
    salt = wordhash.mix(np.array([k + 1]))[0]
    return (shingles ^ salt) * (salt | np.uint64(1)) ^ (shingles >> np.uint64(29))


def _shingles(texts: pa.Array):
    return wordhash.shingles(*wordhash.words(*wordhash.utf8(texts)))


def find_licenses(
    text: Column, templates: dict[str, list[str]] | None = None, containment: float = CONTAINMENT
) -> Column:
    """Array of ``(license, word, containment)`` for a text, sorted by name.

    ``word`` is the index of the notice's first matching word.  ``templates``
    maps names to notices; the built-in ones hold for None.  A null text has
    none.  Notices shorter than five words match as a whole text only.
    """
    index = LicenseIndex(TEMPLATES if templates is None else templates, containment)

    @F.arrow_udf("array<struct<license:string, word:int, containment:double>>")
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for part in wordhash.pieces(pa.RecordBatch.from_arrays([texts], names=["text"]), "text"):
            shingles, ends = _shingles(part.column(0))
            # All texts of a piece are looked at together; then only those with candidates one by one.
            places = np.array(sorted({at for _, at in index.candidates(shingles)}), np.int64)
            reach = max(index.windows, default=0)
            for a, b in zip(ends, ends[1:]):
                near = np.searchsorted(places, [a - reach, b])
                found = index.notices(shingles[a:b]) if near[1] > near[0] and b > a else []
                rows.append([{"license": n, "word": w, "containment": c} for n, w, c in found])
        kind = pa.list_(pa.struct([("license", pa.string()), ("word", pa.int32()), ("containment", pa.float64())]))
        return pa.array(rows, kind)

    return find(text)
