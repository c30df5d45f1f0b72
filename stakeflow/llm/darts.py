"""Weighted MinHash signatures by throwing darts (DartMinHash).

Every element owns an endless, fixed stream of random darts over its weight
axis and over time.  A set keeps the darts below its elements' weights, and
for each of ``k`` coordinates the earliest one.  Two sets agree in a
coordinate with a probability equal to their weighted Jaccard similarity.
Only about ``k log k`` darts of a set are looked at, however many elements it
has.
"""

from __future__ import annotations

import numpy as np

from stakeflow.llm.wordhash import mix


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from 64-bit hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1.0) * 2.0**-53


def dart_signatures(
    elements: np.ndarray, rows: np.ndarray, k: int, weights: np.ndarray | None = None
) -> np.ndarray:
    """Earliest dart time per set and coordinate, as an (n, k) array.

    ``elements`` are 64-bit hashes, ``rows`` the n + 1 offsets of the sets, and
    ``weights`` non-negative numbers (all 1 if missing; then an element that
    occurs twice counts once).  Sets of no weight get infinity everywhere.
    """
    n = len(rows) - 1
    owner = np.repeat(np.arange(n), np.diff(rows))
    if weights is None:
        region, top = mix(elements), None
        mass = np.bincount(owner, minlength=n).astype(np.float64)
    else:
        # One region per unit of weight; the last one may be covered in part.
        units = np.ceil(weights).astype(np.int64)
        mass = np.bincount(owner, weights, minlength=n)
        cell = np.arange(units.sum()) - np.repeat(np.cumsum(units) - units, units)
        region = mix(np.repeat(mix(elements), units) + mix(cell) * (cell > 0))
        top = np.repeat(weights, units) - cell
        owner = np.repeat(owner, units)
    out = np.full((n, k), np.inf)
    horizon = np.where(mass > 0, k * (np.log(k) + 4) / np.maximum(mass, 1e-300), 0)
    open_sets = mass > 0
    while open_sets.any():
        keep = open_sets[owner] if not open_sets.all() else slice(None)
        _throw(region[keep], owner[keep], None if top is None else top[keep], horizon, k, out)
        # A set with an empty coordinate looks further into the same streams.
        open_sets &= np.isinf(out).any(axis=1)
        horizon = horizon * 2
    return out


def _throw(region, owner, top, horizon, k, out) -> None:
    time = np.zeros(len(region))
    stream = region
    flat = out.reshape(-1)
    while len(region):
        stream = mix(stream + np.uint64(0x632BE59BD9B4E019))
        time = time - np.log(_uniform(stream))
        alive = time < horizon[owner]
        region, owner, time, stream = region[alive], owner[alive], time[alive], stream[alive]
        where = mix(stream ^ np.uint64(0xD1342543DE82EF95))
        spot = owner * k + ((where >> np.uint64(32)) % np.uint64(k)).astype(np.int64)
        if top is None:
            np.minimum.at(flat, spot, time)
        else:
            top = top[alive]
            hit = _uniform(mix(where)) <= top
            np.minimum.at(flat, spot[hit], time[hit])


def bands_for(similarity: float, rows: int, recall: float) -> int:
    """Bands of ``rows`` coordinates that a pair of this similarity shares with at least this probability."""
    return int(np.ceil(np.log1p(-recall) / np.log1p(-(similarity**rows))))


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` coordinates."""
    n, k = signatures.shape
    bits = np.ascontiguousarray(signatures).view(np.uint64).reshape(n, k // rows, rows)
    key = np.broadcast_to(mix(np.arange(k // rows)), (n, k // rows))
    for i in range(rows):
        key = mix(key + bits[:, :, i])
    return key
