"""Word shingles of whole texts as 64-bit hashes, inside Python tasks."""

from __future__ import annotations

import numpy as np
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of `words` words of `text`.

    Words are maximal runs of characters other than ASCII white space, with
    A-Z lower-cased.  A text with fewer words has its whole sequence as its
    one shingle; a text without words has none."""
    if not text:
        return np.empty(0, np.uint64)
    tokens = text.encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    width = min(words, len(ids))
    h = np.full(len(ids) - width + 1, width, np.uint64)
    for k in range(width):
        h = _mix(h * _MULTIPLIER + ids[k:len(ids) - width + 1 + k])
    return np.unique(h)
