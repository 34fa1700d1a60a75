"""64-bit hashes of words and word n-grams, computed for many texts at once.

Words are runs of bytes other than space and tab to carriage return in UTF-8,
with A-Z lower-cased.  A word's hash is a polynomial of its bytes modulo 2^64
with mixed result, taken from running sums, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
STEP = np.uint64(0xD6E8FEB86659FD93)
#: Bytes hashed at once; a longer single word extends it.
WINDOW = 1 << 18

_bytes = np.arange(256, dtype=np.uint8)
SPACE = (_bytes == 0x20) | ((_bytes >= 0x09) & (_bytes <= 0x0D))
_lower = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes)
EXACT = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
VALUE = EXACT[_lower]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(length, b, np.uint64)])) for b in (BASE, INVERSE))
    return up, down


def _window_hashes(raw: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start places of the words of ``raw``."""
    edge = np.diff(np.concatenate([[True], SPACE[raw], [True]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    up, down = _powers(1 << max(WINDOW, len(raw)).bit_length())
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(values[raw] * up[: len(raw)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts]), starts


def place_words(raw: np.ndarray, values: np.ndarray = VALUE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start places of all words of ``raw``, UTF-8 bytes that end with a space or control.

    ``values`` gives each byte's part in the hash; ``EXACT`` tells A-Z from a-z.
    """
    hashes, places, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(raw):
        end = min(len(raw), at + WINDOW)
        while end < len(raw) and not SPACE[raw[end - 1]]:
            gap = np.flatnonzero(SPACE[raw[end:end + WINDOW]])
            end = end + int(gap[0]) + 1 if len(gap) else min(len(raw), end + WINDOW)
        h, s = _window_hashes(raw[at:end], values)
        hashes.append(h)
        places.append(s + at)
        at = end
    return np.concatenate(hashes), np.concatenate(places)


def joined_bytes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes, each followed by a line feed, and where each begins (one more at the end)."""
    parts = [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in texts]
    return np.frombuffer(b"\n".join([*parts, b""]), np.uint8), np.cumsum([0, *(len(p) + 1 for p in parts)])


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and where each text's begin (one more at the end).

    Null texts have no words.
    """
    raw, begins = joined_bytes(texts)
    hashes, places = place_words(raw)
    return hashes, np.searchsorted(places, begins)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``width`` words with the text's number, ascending.

    A text with fewer words has one run, its whole sequence; one without words has none.
    """
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled = mixed(rolled * STEP + words[k:k + len(rolled)])
    whole = owner[: len(rolled)] == owner[width - 1:][: len(rolled)]
    hashes, owners = [rolled[whole]], [owner[: len(rolled)][whole]]
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        h = np.array([counts[i]], np.uint64)
        for w in words[bounds[i]:bounds[i + 1]]:
            h = mixed(h * STEP + w)
        hashes.append(h)
        owners.append(np.array([i]))
    if len(hashes) == 1:
        return hashes[0], owners[0]
    joined = np.concatenate(owners)
    order = np.argsort(joined, kind="stable")
    return np.concatenate(hashes)[order], joined[order]


def distinct_sets(hashes: np.ndarray, owners: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes, ascending, and where each text's begin (one more at the end).

    ``owners`` ascends.
    """
    hashes, bounds = hashes.copy(), np.searchsorted(owners, np.arange(texts + 1))
    for a, b in zip(bounds[:-1], bounds[1:]):
        hashes[a:b].sort()
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[first], np.searchsorted(owners[first], np.arange(texts + 1))
