"""Document fingerprints: a hash tree over sections, paragraphs and short runs of words.

Lines are paragraphs.  A section ends after a paragraph whose own digest says
so, and a run after a word whose own hash does, so an insertion changes only
what surrounds it.  A fingerprint is the root's digest, a colon and the
sections, separated by semicolons: each has its digest, an equals sign and its
paragraphs, separated by commas, with their digests, a full stop and the codes
of their runs.  Equal roots mean equal texts; where roots differ, descending into
the branches whose digests differ finds the edits.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from difflib import SequenceMatcher
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cargolens.llm.common import cut_by_size, share_code
from cargolens.llm.hashing import EXACT, joined_bytes, mixed, place_words

#: Words in a run on average, hexadecimal digits of a run's code, and paragraphs in a section on average.
RUN, CODE, SECTION = 4, 6, 8
#: Bytes of text fingerprinted at once.
BATCH = 1 << 18

_by_place = mixed(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def _digest(data: bytes) -> bytes:
    return blake2b(data, digest_size=16).digest()


def _run_codes(raw: np.ndarray, line_ends: np.ndarray) -> list[str]:
    """The codes of each line's runs of words, joined."""
    words, places = place_words(raw, EXACT)
    lines = np.searchsorted(line_ends, places)
    begins = np.append(True, (words[:-1] % np.uint64(RUN) == 0) | (lines[1:] != lines[:-1]))[: len(words)]
    starts = np.flatnonzero(begins)
    within = np.arange(len(words)) - starts[np.cumsum(begins) - 1] if len(words) else places
    sums = np.add.reduceat(words * _by_place[within % 64], starts) if len(words) else words
    codes = mixed(sums).astype(">u8").view(np.uint8).reshape(-1, 8)[:, : CODE // 2].tobytes().hex()
    bounds = CODE * np.searchsorted(lines[starts], np.arange(len(line_ends) + 1))
    return [codes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


def fingerprints(texts: Sequence[str | None]) -> list[str]:
    """Fingerprint of each text; null counts as empty."""
    raw, begins = joined_bytes(texts)
    data, line_ends = raw.tobytes(), np.flatnonzero(raw == 10)
    codes, firsts, at = _run_codes(raw, line_ends), np.searchsorted(line_ends, begins), 0
    result = []
    for first, last in zip(firsts[:-1], firsts[1:]):
        sections, digests, paragraphs, marks = [], [], [], []
        for line in range(first, last):
            digest = _digest(data[at:line_ends[line]])
            at = int(line_ends[line]) + 1
            paragraphs.append(digest)
            marks.append(f"{digest[:6].hex()}.{codes[line]}")
            if digest[0] % SECTION == 0 or line == last - 1:
                digests.append(_digest(b"".join(paragraphs)))
                sections.append(f"{digests[-1][:6].hex()}={','.join(marks)}")
                paragraphs, marks = [], []
        result.append(f"{_digest(b''.join(digests)).hex()}:{';'.join(sections)}")
    return result


def _sections(mark: str) -> list[tuple[str, list[str]]]:
    """Digest and paragraphs of each section."""
    return [(digest, paragraphs.split(",")) for digest, _, paragraphs in (s.partition("=") for s in mark.partition(":")[2].split(";"))]


def _runs(mark: str) -> list[str]:
    found = [p.partition(".")[2] for _, paragraphs in _sections(mark) for p in paragraphs]
    return [p[i:i + CODE] for p in found for i in range(0, len(p), CODE)]


def likeness(one: str | None, other: str | None) -> float:
    """Share of the runs of two fingerprinted texts that both have, from 0 to 1; 0 if one is null."""
    if one is None or other is None:
        return 0.0
    if one.partition(":")[0] == other.partition(":")[0]:
        return 1.0
    a, b = Counter(_runs(one)), Counter(_runs(other))
    return 2 * sum((a & b).values()) / max(1, a.total() + b.total())


def _unmatched(a: Sequence[str], b: Sequence[str]) -> list[tuple[range, range]]:
    steps = SequenceMatcher(None, a, b, autojunk=False).get_opcodes()
    return [(range(i, j), range(k, n)) for kind, i, j, k, n in steps if kind != "equal"]


def differing_paragraphs(one: str, other: str) -> tuple[list[int], list[int]]:
    """Numbers of the paragraphs of each text that the other lacks at that point.

    Only sections whose digests find no partner are looked into.
    """
    if one.partition(":")[0] == other.partition(":")[0]:
        return [], []
    trees, found = (_sections(one), _sections(other)), ([], [])
    places = [np.cumsum([0, *(len(paragraphs) for _, paragraphs in tree)]) for tree in trees]
    for sections in _unmatched(*([digest for digest, _ in tree] for tree in trees)):
        inside = [[p for s in part for p in tree[s][1]] for part, tree in zip(sections, trees)]
        for paragraphs in _unmatched(*inside):
            for numbers, part, start, place in zip(found, paragraphs, sections, places):
                numbers.extend(int(place[start.start]) + p for p in part)
    return found


def fingerprint_column(spark: SparkSession, text: Column) -> Column:
    """The fingerprint of each row's whole text; null texts get that of the empty text."""
    share_code(spark)

    @F.arrow_udf("string")
    def mark(texts: pa.Array) -> pa.Array:
        return pa.array([m for part in cut_by_size(texts, texts, BATCH) for m in fingerprints(part.to_pylist())], pa.string())

    return mark(F.coalesce(text, F.lit("")))


def likeness_column(spark: SparkSession, one: Column, other: Column) -> Column:
    """Likeness of two fingerprints in each row."""
    share_code(spark)

    @F.pandas_udf("double")
    def like(ones: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series([likeness(a, b) for a, b in zip(ones, others)], dtype=float)

    return like(one, other)
