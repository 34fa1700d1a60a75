"""The source audit against a plain Python version."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cargolens.llm import divergence
from cargolens.llm.divergence import audit_sources, share_of

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_audit(rows):
    """All rows ``(lang, source, part, item, value, rank)``, counted one by one."""
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    found = []
    for lang, source in counts:
        kept = [t for t, n in documents[lang].items() if n >= 30]
        groups = {s: c for (each, s), c in counts.items() if each == lang}
        groups[None] = sum(groups.values(), Counter())
        share = {s: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept} for s, c in groups.items()}
        pairs = [(-sum(abs(share[source][t] - share[other][t]) for t in kept), other) for other in groups if other not in (None, source)]
        terms = [(share[None][t] - share[source][t], t) for t in kept if groups[source][t] and share[source][t] > share[None][t]]
        for part, items in (("pair", pairs), ("term", sorted(terms)[:50])):
            found += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(sorted(items), 1)]
    return found


@pytest.fixture(scope="module")
def rows():
    """Made-up documents of uneven sources, with odd ones."""
    pick = random.Random(6)
    words = ["".join(pick.choices("abdeilnorstÜé語", k=pick.randint(1, 6))) for _ in range(150)]
    made = []
    for _ in range(900):
        lang, source = pick.choice(["en", "fr", None]), pick.choice(["a", "a", "a", "b", "B", "ß", None])
        some = words[: 80 + 30 * len(source or "")] if source == "a" else words
        made.append((lang, source, pick.choice([" ", "1", "\n", "-"]).join(pick.choices(some, k=pick.randint(0, 60))).title()))
    return [*made, *made[:3] * 2, ("en", "empty", None), ("en", "", ""), ("xx", "a", "rare words"), ("xx", "b", "rare words"), ("yy", "alone", None), ("en", "a", "long " * 20_000)]


@pytest.mark.parametrize("held", [divergence.HELD, 10])
def test_audit_equals_plain_version(spark, rows, held, monkeypatch):
    monkeypatch.setattr(divergence, "HELD", held)
    monkeypatch.setattr(divergence, "LOOK_EVERY", 5_000)
    monkeypatch.setattr(divergence, "COMPARED", 100)
    documents = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 as value", "'x' as term", "2 as count").repartition(5)
    assert sorted(map(tuple, audit_sources(documents).collect())) == sorted(plain_audit(rows))


def test_shares_are_exact_beyond_64_bits():
    total = 8_765_432_109_876_543
    count = np.array([0, 5, 1_234_567_890_123_456, total])
    assert share_of(count, np.array([total])).tolist() == [1 + 10**9 * int(c) // total for c in count]


def test_no_documents(spark, no_documents):
    assert audit_sources(no_documents).count() == 0
