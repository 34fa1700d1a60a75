"""Operations on documents against plain Python versions of what they return."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cargolens.llm import ngram_join
from cargolens.llm.langid import identify_languages, learn_languages
from cargolens.llm.licenses import scan_licenses, standard_notices
from cargolens.llm.mixing import mix_sources, repeat_copies
from cargolens.llm.ngram_join import join_similar
from cargolens.llm.packing import hilbert_place, pack_documents
from cargolens.llm.scoring import score_texts
from cargolens.llm.toxicity import learn_toxicity, score_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def components(ids, linked) -> dict:
    label = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if a < b and linked(a, b) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if at == high else at for i, at in label.items()}
    return label


@pytest.mark.parametrize("block", [ngram_join.BLOCK, 3])
def test_similar_documents_equal_all_pairs(documents, texts, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    texts = [*texts, *(" ".join([*"abcdefghijklmnopqrstuvwxyz"[:k], *map(str, range(40))]) for k in range(12))]  # a chain of near copies
    documents = documents.select("doc_id", "text").unionByName(
        documents.sparkSession.createDataFrame(list(enumerate(texts))[-12:], "doc_id long, text string"))

    def shingles(text):
        w = words(text)
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for t in texts]
    def linked(a, b):
        return bool(sets[a] & sets[b]) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])

    want = components(range(len(texts)), linked)
    got = {r.doc_id: (r.n_shingles, r.n_links, r.component_id) for r in join_similar(documents).collect()}
    assert got == {i: (len(s), sum(linked(i, j) for j in range(len(sets)) if j != i), want[i]) for i, s in enumerate(sets)}


def test_packing_holds_every_id_once(documents, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(documents, path).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for r in sorted(pieces.pop(i), key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    assert not pieces
    for rows in sequences.values():
        rows.sort(key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in rows])
        assert [r.offset for r in rows] == [0, *ends[:-1]]
        assert ends[-1] <= 1024 and ends[-1].bit_count() == 1


def test_hilbert_curve_visits_neighbours_in_turn():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij")).reshape(3, -1).T
    place = hilbert_place(grid, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_mix_meets_targets(documents, texts):
    mixed = mix_sources(documents)
    rows = mixed.collect()
    total, sizes, taken, targets = 0, Counter(), Counter(), {}
    for r in rows:
        assert r["size"] == len(words(texts[r.doc_id])) and r.taken == r.copies * r["size"] <= 3 * r["size"]
        total += r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target
    # By hand: share all words by weight, hold full sources at three times their size, share the rest again.
    weights, full = dict(zip(["s1", "s2", "s3", None], [5, 2, 1, 5])), set()
    while True:
        share = (total - sum(3 * sizes[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        more = {s for s, w in weights.items() if s not in full and w * share > 3 * sizes[s]}
        if not more:
            break
        full |= more
    for source, weight in weights.items():
        assert targets[source] == pytest.approx(3 * sizes[source] if source in full else weight * share)
        # One document that holds most of a source can only be taken whole or not.
        largest = max(r["size"] for r in rows if r.source == source)
        assert abs(taken[source] - targets[source]) <= max(0.05 * targets[source], largest / 2)
    assert repeat_copies(mixed).count() == sum(r.copies for r in rows)
    assert sorted(mix_sources(documents).collect(), key=str) == sorted(rows, key=str)


def test_scores_follow_the_counts(documents, texts):
    tokens = [[*words(t), ""] for t in texts]
    trained = Counter(w for i, ws in enumerate(tokens) if zlib.crc32(str(i).encode()) % 7 != 2 for w in ws)
    n, v = sum(trained.values()), len(trained)
    for r in score_texts(documents).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in trained for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((trained[w] + 1) / (n + v + 1)) for w in own))
        assert r.score < 0


def test_languages_are_told_apart(spark):
    # Made-up languages with syllables of their own.
    syllables = {"aa": ["ba", "lo", "mi"], "bb": ["tre", "schu", "ing"]}
    rows = [(i, " ".join("".join(np.random.default_rng(i * 50 + k).choice(syllables[lang], 3)) for k in range(12)), lang)
            for i in range(80) for lang in ("aa" if i % 2 else "bb",)]
    documents = spark.createDataFrame([*rows, (900, None, None), (901, "12 -- 3", "aa"), (902, "", "bb")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(documents, learn_languages(documents)).collect()}
    assert all(found[i].lang_pred == lang and 0.5 < found[i].lang_score <= 1 for i, _, lang in rows)
    assert all(found[i].lang_pred == "und" and found[i].lang_score == 0 for i in (900, 901, 902))


def test_toxic_texts_score_higher(spark):
    pick = np.random.default_rng(3)
    common = [f"word{chr(97 + i)}" for i in range(26)]
    rows = []
    for i in range(400):
        toxic = i % 5 == 0  # "vile" and "nasty" stand for insults
        rows.append((i, " ".join([*pick.choice(common, 20), *(pick.choice(["vile", "nasty"], 3) if toxic else [])]), int(toxic)))
    documents = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    model = learn_toxicity(documents, spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int"))
    scores = {r.doc_id: r.toxicity for r in score_toxicity(documents, model).collect()}
    assert all((scores[i] >= 0.3) == bool(toxic) for i, _, toxic in rows)
    assert scores[900] == scores[901] < 0.3


def test_notices_are_found_in_place(spark):
    rows = [(1, "some words before. Released under the MIT License. and after"), (2, None), (3, "no notice here at all"), (4, ""),
            (5, "Licensed under the Apache License, Version 2.0.\n" + "filler text " * 900 + "Licensed under the Apache License, Version 2.0.")]
    found = [(r.doc_id, r.license, r.first_word) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(found) == [(1, "MIT", 3), (5, "Apache-2.0", 0), (5, "Apache-2.0", 1807)]


def test_notices_are_told_apart_whatever_their_punctuation(spark):
    gnu = ("/* This {0} is free software; you can redistribute it and/or modify\n * it under the terms of the GNU {1} Public License as published by\n"
           " * the Free Software Foundation; either version {2} of the License, or\n * (at your option) any later version. */")
    bsd = standard_notices()["BSD-2-Clause"][0]
    notices = {"GPL-2.0": gnu.format("program", "General", "2"), "GPL-3.0": gnu.format("program", "General", "3"),
               "LGPL-2.1": gnu.format("library", "Lesser General", "2.1"), "AGPL-3.0": gnu.format("program", "Affero General", "3"),
               "MIT": "Released under the MIT License, as is", "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0 (see there)", "BSD-2-Clause": bsd,
               "BSD-3-Clause": standard_notices()["BSD-3-Clause"][0], "ISC": standard_notices()["ISC"][0], "CC0-1.0": "SPDX-License-Identifier: CC0-1.0",
               "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"}
    documents = spark.createDataFrame([(i, f"some words - before: {text}") for i, text in enumerate(notices.values())], "doc_id long, text string")
    assert [r.license for r in scan_licenses(documents).orderBy("doc_id").collect()] == list(notices)


def test_empty_tables_give_empty_results(spark, no_documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (join_similar(no_documents), pack_documents(no_documents, path), mix_sources(no_documents), score_texts(no_documents), scan_licenses(no_documents),
                   identify_languages(no_documents, learn_languages(no_documents)), score_toxicity(no_documents, learn_toxicity(no_documents, labels))):
        assert result.count() == 0
