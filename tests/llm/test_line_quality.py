"""Line labelling against plain Python versions, exhaustive decoding and labelled texts."""

from __future__ import annotations

import itertools
import re
from collections import Counter

import numpy as np
import pytest

from cargolens.llm.line_quality import LineTagger, content_text, judge_lines, learn_lines, train_tagger

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text: str | None) -> tuple:
    """Words, their characters, symbols, repeated lines and repeated words, counted one by one."""
    text = text or ""
    words = WORD.findall(text)
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up prose, and menus full of symbols."""
    pick = np.random.default_rng(5)
    words = ["".join(pick.choice(list("abdeilmnorst"), pick.integers(2, 8))) for _ in range(500)]
    prose = ["\n".join(" ".join(pick.choice(words, 30)) + "." for _ in range(5)) for _ in range(120)]
    menus = ["\n".join(" | ".join(pick.choice(words, 6)) for _ in range(8)) for _ in range(120)]
    documents = spark.createDataFrame([*enumerate(prose), *enumerate(menus, 1000), (5000, f"{menus[0]}\n{prose[0]}\n{menus[1]}")], "doc_id long, text string")
    return documents, spark.createDataFrame([*((i, 1) for i in range(120)), *((1000 + i, 0) for i in range(120)), (1, None)], "doc_id long, quality int")


def test_counts_equal_plain_counts(spark, documents, texts):
    texts = [*texts, "a b c d e f a b c d e\nA b c d e", "one line\n\none line\n \n \none line ", "x " * 9, "same same same same same same", "# & | <a>"]
    rows = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string").selectExpr("*", "'x' as kept", "'y' as n_words", "'z' as extra")
    found = judge_lines(rows, learn_lines(rows, spark.createDataFrame([], "doc_id long, quality int"))).collect()
    assert len(found) == len(texts) + 1 and found[0].extra == "z"
    for r in found:
        want = counted(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert r.kept == (not r.base_failed) and r.boilerplate == []  # nothing was learnt, so all lines are content


def test_decoding_equals_trying_all_marks():
    pick = np.random.default_rng(2)
    for _ in range(20):
        tagger, lines = LineTagger(pick.normal(size=3), pick.normal(size=(2, 2))), pick.normal(size=(7, 3))

        def score(marks):
            return sum(lines[i] @ tagger.weights for i in range(7) if marks[i]) + sum(tagger.follows[a, b] for a, b in zip(marks, marks[1:]))

        assert tagger.mark(lines) == list(map(bool, max(itertools.product((0, 1), repeat=7), key=score)))
    assert tagger.mark(np.zeros((0, 3))) == []


def test_training_finds_the_likeliest_weights():
    """The learnt field's expected counts, summed over all marks, equal those of the data."""
    pick = np.random.default_rng(4)
    measures, marks = pick.normal(size=(60, 4, 2)), pick.integers(0, 2, (60, 4))
    marks[:, 1:] |= marks[:, :-1] & (pick.random((60, 3)) < 0.5)
    tagger = train_tagger(measures, marks, steps=1500, rate=0.02, shrink=0)
    expected, ways = 0, np.array(list(itertools.product((0, 1), repeat=4)))
    for lines in measures:
        weight = np.exp(ways @ (lines @ tagger.weights) + tagger.follows[ways[:, :-1], ways[:, 1:]].sum(axis=1))
        expected = expected + (weight / weight.sum()) @ ways @ lines
    assert expected == pytest.approx(np.einsum("tl,tlm->m", marks, measures), abs=0.3)


def test_boilerplate_is_told_from_content(labelled):
    documents, labels = labelled
    judged = judge_lines(documents, learn_lines(documents, labels))
    found = {r.doc_id: r for r in judged.select("*", content_text(judged.text, judged.boilerplate).alias("content")).collect()}
    assert all(r.kept == (i < 1000) for i, r in found.items() if i < 5000)
    mixed = found[5000]
    assert mixed.boilerplate == [*range(8), *range(13, 21)] and mixed.content == found[0].text and mixed.kept


def test_empty_tables(spark, no_documents):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert judge_lines(no_documents, learn_lines(no_documents, labels)).count() == 0
