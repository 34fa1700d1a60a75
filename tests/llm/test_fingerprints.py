"""Fingerprints: equality, likeness after edits, and where the edits are."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cargolens.llm.common import cut_by_size
from cargolens.llm.fingerprints import differing_paragraphs, fingerprint_column, fingerprints, likeness, likeness_column


@pytest.fixture(scope="module")
def lines():
    pick = random.Random(9)
    words = ["".join(pick.choices("abdeilnorst", k=pick.randint(2, 8))) for _ in range(2000)]
    return [" ".join(pick.choices(words, k=40)) for _ in range(60)]


def test_texts_are_equal_exactly_if_their_fingerprints_are(texts):
    marks = fingerprints(texts)
    assert marks == [fingerprints([t])[0] for t in texts]  # whatever stands beside them
    odd = ["a b", "a  b", "a b\n", "\na b", "a\nb", "A b", "a b ", "b a", "", None]
    marks, odd = marks + fingerprints(odd), [*texts, *odd]
    for i, one in enumerate(odd):
        for k, other in enumerate(odd):
            assert (marks[i] == marks[k]) == ((one or "") == (other or ""))


def test_an_insertion_changes_only_what_surrounds_it(lines):
    text = "\n".join(lines)
    mark, = fingerprints([text])
    word, = fingerprints([f"inserted {text}"])
    assert likeness(mark, word) > 0.99 and differing_paragraphs(mark, word) == ([0], [0])
    paragraph, = fingerprints(["\n".join([*lines[:7], "quite new here", *lines[7:]])])
    assert likeness(mark, paragraph) > 0.99 and differing_paragraphs(mark, paragraph) == ([], [7])
    several, = fingerprints(["\n".join([*lines[3:20], lines[20] + " more", *lines[21:50], "x", *lines[50:]])])
    assert differing_paragraphs(mark, several) == ([0, 1, 2, 20], [17, 47])
    assert likeness(*fingerprints([" ".join(lines), "start " + " ".join(lines)])) > 0.98  # all in one line


def test_likeness_follows_the_shared_share(lines):
    for shared in (0, 15, 30, 45, 60):
        one, other = fingerprints(["\n".join(lines), "\n".join(lines[:shared] + [f"{n} " * 30 + line[::-1] for n, line in enumerate(lines[shared:])])])
        assert likeness(one, other) == pytest.approx(shared / 60, abs=0.12)
    assert likeness(one, None) == 0 and likeness(*fingerprints(["a", ""])) == 0


def test_columns_equal_single_texts(spark, texts):
    rows = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string").selectExpr("*", "'x' as fingerprint")
    mark = fingerprint_column(spark, F.col("text"))
    found = rows.withColumn("fingerprint", mark).withColumn("same", likeness_column(spark, F.col("fingerprint"), F.col("fingerprint"))).collect()
    assert len(found) == len(texts) + 1 and all(r.same == 1 and r.fingerprint == fingerprints([texts[r.doc_id]])[0] for r in found)


def test_a_batch_is_read_in_small_runs():
    """Only a run at a time becomes Python strings, and no text is lost or cut."""
    texts = [*["ä" * 40] * 30, None, "", "x" * 500, *["short"] * 9]
    column = pa.array(texts, pa.string())
    runs = [part.to_pylist() for part in cut_by_size(column, column, 200)]
    assert [t for run in runs for t in run] == texts
    assert all(sum(len((t or "").encode()) for t in run[1:]) <= 200 for run in runs)
    assert not list(cut_by_size(column[:0], column[:0], 200))
