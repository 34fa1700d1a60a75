"""Phrase mining against counting every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from cargolens.llm import collocations
from cargolens.llm.collocations import mine_phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_phrases(rows, top):
    """All rows of the result, from the counts of every run of one to four words."""
    counts, found = defaultdict(Counter), []
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= 30}
        covered = {p[i:i + k] for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * f[p[i:i + k]]}
        n = sum(a for p, a in f.items() if len(p) == 1)
        scored = []
        for p, a in candidates.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p), f[p[:k]], f[p[k:]]))
        found += [(lang, rank, p, -a, left, right, n, -score) for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return found


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with set phrases, copies and odd ones."""
    pick = random.Random(8)
    words = ["".join(pick.choices("abdeilnorstÜé語", k=pick.randint(1, 5))) for _ in range(60)]
    phrases = [" ".join(pick.choices(words, k=pick.randint(2, 6))) for _ in range(50)]
    made = []
    for _ in range(700):
        text = ""
        for _ in range(pick.randint(0, 40)):
            text += pick.choice(phrases if pick.random() < 0.5 else words) + pick.choice([" ", " ", "  ", "\t", ", ", ".\n", "\r"])
        made.append((pick.choice(["en", "en", "fr", None]), pick.choice([str, str.upper])(text)))
    copied = " ".join(f"only{i}" for i in range(60))
    return [*made, *[("en", copied)] * 40, ("en", None), ("en", ""), ("xx", "too rare here"), ("yy", "again " * 9_000)]


@pytest.mark.parametrize("top, ahead, held", [(2000, 4, 1 << 21), (40, 2, 500), (5, 2, 500)])
def test_phrases_equal_counting_all(spark, rows, top, ahead, held, monkeypatch):
    monkeypatch.setattr(collocations, "TOP", top)
    monkeypatch.setattr(collocations, "AHEAD", ahead)
    monkeypatch.setattr(collocations, "HELD", held)
    documents = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as key", "'x' as phrase", "2 as score").repartition(4)
    assert sorted(map(tuple, mine_phrases(documents).collect())) == sorted(plain_phrases(rows, top))


def test_no_documents(spark, no_documents):
    assert mine_phrases(no_documents).count() == 0
