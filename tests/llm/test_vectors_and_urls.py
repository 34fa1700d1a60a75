"""Embedding duplicates against all pairs, and URL verdicts by rule and by reputation."""

from __future__ import annotations

import numpy as np

from cargolens.llm import embeddings
from cargolens.llm.components import connected_components
from cargolens.llm.embeddings import link_embeddings
from cargolens.llm.urls import Rule, judge_urls

VECTORS = "vec_id long, embedding array<float>, label int"


def _all_pairs(rows, least=0.98):
    links, label = {i: 0 for i, *_ in rows}, {i: i for i, *_ in rows}
    for a, x, la in rows:
        for b, y, lb in rows:
            if a < b and la is not None and la == lb and x and y and len(x) == len(y) and all(v is not None and np.isfinite(v) for v in x + y) and any(x) and any(y):
                u, v = np.array(x, np.float32).astype(float), np.array(y, np.float32).astype(float)
                if u @ v / np.sqrt((u @ u) * (v @ v)) >= least:
                    links[a] += 1
                    links[b] += 1
                    low, high = sorted((label[a], label[b]))
                    label = {i: low if at == high else at for i, at in label.items()}
    return {i: (links[i], label[i], label[i] == i) for i in links}


def test_links_equal_all_pairs_also_over_cells_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL", 40)
    monkeypatch.setattr(embeddings, "BLOCK", 16)
    pick = np.random.default_rng(2)
    rows = [(i, [float(v) for v in pick.normal(size=16)], int(i % 2)) for i in range(150)]
    rows += [(200 + i, [v + float(pick.normal()) * 0.04 for v in rows[i % 12][1]], rows[i % 12][2]) for i in range(70)]
    rows += [(400, None, 1), (401, [0.0] * 16, 1), (402, [None] * 16, 1), (403, [float("nan")] * 16, 1), (404, rows[0][1], None), (405, [], 1), (406, [1.0, 2.0], 1)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_embeddings(spark.createDataFrame(rows, VECTORS)).collect()}
    assert got == _all_pairs(rows)
    assert link_embeddings(spark.createDataFrame([], VECTORS)).count() == 0


def test_both_of_a_pair_count_a_link_far_behind_a_border(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL", 1)
    monkeypatch.setattr(embeddings, "fit_centroids", lambda rows, cells: np.eye(2))
    angles = np.radians([36.4, 45.5])  # the border is at 45 degrees, 0.15 from the first vector
    rows = [(i, [float(np.cos(a)), float(np.sin(a))], 1) for i, a in enumerate(angles)]
    assert {r.vec_id: r.n_links for r in link_embeddings(spark.createDataFrame(rows, VECTORS)).collect()} == {0: 1, 1: 1}


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(3, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "node long, other long")).collect()}
    assert found == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(200, 260)}


def test_rules_and_reputation(spark):
    rules = (Rule("block", "bad.org", "/"), Rule("allow", "good.org", "/"), Rule("block", "good.org", "/spam/"))
    urls = ["http://a.bad.org/x", "https://GOOD.org/ok?q#f", "https://www.good.org/spam/1", "https://notgood.org/spam/1", None, "no scheme", "http://bad.org"]
    urls += [f"http://h{i}.bad.org/{i}" for i in range(30)] + [f"http://h{i}.good.org/{i}" for i in range(30)]
    rows = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert [(r.host, r.path, r.rule) for r in map(rows.get, range(7))] == [
        ("a.bad.org", "/x", "bad.org/"), ("good.org", "/ok", "good.org/"), ("www.good.org", "/spam/1", "good.org/spam/"), ("notgood.org", "/spam/1", None),
        ("", "", None), ("", "", None), ("bad.org", "", None)]
    assert [rows[i].verdict for i in range(4)] == ["block", "allow", "block", "allow"]
    assert rows[6].verdict == "block"  # no rule fits the empty path, but the domain's pages are blocked
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
