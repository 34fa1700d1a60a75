"""The bit model against a plain version, and what its scores depend on."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from cargolens.llm import bitmodel as b
from cargolens.llm.scoring import learn_bits, number_words

TRAINING = ["the cat sat on the mat", "The dog sat on the log and the cat ran", "", None, "ein Hund läuft über die Straße", "собака бежит по улице"]


def starts(text: bytes, at: int) -> list[int]:
    """Where each context of a byte begins."""
    words = [0, *(i + 1 for i, c in enumerate(text[:at]) if c == b.SPACE)]
    return [*(max(at - k, 0) for k in b.ORDERS), words[-1], words[-2] if len(words) > 1 else 0]


def bits(trees: b.CodeTrees, text: bytes):
    """Each byte's bits with what is known before them."""
    for at, symbol in enumerate(text):
        step = (text[at - 1] if at else b.END) * 256 + symbol
        for k in range(trees.lengths[step]):
            yield [(c, text[start:at], trees.nodes[k, step]) for c, start in enumerate(starts(text, at))], int(trees.bits[k, step])


@pytest.fixture(scope="module")
def model() -> b.BitModel:
    plain = [b.plain_text(t) for t in TRAINING]
    trees = b.CodeTrees(b.step_counts(plain))
    counts = np.zeros((b.CONTEXTS, 2 << b.SLOTS), np.uint32)
    for text in plain:  # counts of separate tasks add up
        b.count_bits(trees, [text], counts)
    return b.BitModel(trees, np.stack([b.log_odds(c) for c in counts]))


@pytest.mark.parametrize("text", ["the cat sat", "the dog ran on the mat", "über die Straße", "кошка", "", "\x00 \U0001F600"])
def test_scores_equal_a_plain_version(model, text):
    met = Counter(key for t in TRAINING for contexts, bit in bits(model.trees, b.plain_text(t)) for key in ((c, bit) for c in contexts))
    expected = 0.0
    for contexts, bit in bits(model.trees, b.plain_text(text)):
        odds = [round(math.log((met[c, 1] + b.LEAST_SEEN) / (met[c, 0] + b.LEAST_SEEN)) / b.STEP) * b.STEP for c in contexts]
        mixed = math.floor(max(-b.LIMIT, min(b.LIMIT, 0.3 * sum(odds))) * b.FINE + 0.5) / b.FINE
        expected += math.log10(1 / (1 + math.exp(mixed if bit == 0 else -mixed)))
    # Sums that fall between two buckets may be rounded either way.
    assert model.score([b.plain_text(text)])[0] == pytest.approx(expected, rel=0.02)


def test_order_of_words_counts_and_neighbours_do_not(model):
    texts = [b.plain_text(t) for t in ("the cat sat on the mat", "mat the on sat cat the", "", "the cat sat on the mat")]
    together = model.score_whole(texts)
    assert together[0] > together[1] + 0.5
    assert list(together) == [model.score_whole([t])[0] for t in texts]


def test_all_continuations_share_one(model):
    """After any byte, the chances of all 256 next bytes sum to 1."""
    ways = [b"the c" + bytes([c]) for c in range(256)]
    start = model.score([b"the c"])[0]
    assert sum(10 ** (s - start) for s in model.score(ways)) == pytest.approx(1, abs=1e-3)


def test_long_texts_are_read_whole(model):
    text = b.plain_text("the cat sat on the mat " * 100)
    cut = [parts for _, parts in b.pieces([text, b"\n", text], limit=1000)]
    assert b"".join(p for parts in cut for p in parts) == text + b"\n" + text
    assert all(sum(map(len, parts)) <= 1000 for parts in cut)


def test_every_training_text_shapes_the_model(spark):
    """Byte trees and the mix are learnt from all rows, also from more texts than a small sample and from long ones."""
    rows = [(f"{'short words ' * (k % 7)}{k}",) for k in range(900)] + [("Ω" * 30_000,)]  # made-up texts
    learnt = learn_bits(spark.createDataFrame(rows, "text string"))
    plain = [b.plain_text(t) for t, in rows]
    assert (learnt.trees.lengths == b.CodeTrees(b.step_counts(plain)).lengths).all()
    counts = np.zeros((b.CONTEXTS, 2 << b.SLOTS), np.uint32)
    b.count_bits(learnt.trees, plain, counts)
    assert (learnt.odds == np.stack([b.log_odds(c) for c in counts])).all()


def test_the_mix_trusts_what_foretells(model):
    """Bits that the other texts' counts foretell become likelier, whichever tasks learnt from them."""
    texts = [b.plain_text("the cat sat on the mat and the dog sat on the log")] * 40
    fits = [b.MixFit(model.trees) for _ in range(2)]
    for fit in fits:
        fit.read(model.odds, texts)
    learnt = b.BitModel(model.trees, model.odds)
    learnt.learn(fit.told() for fit in fits)
    assert learnt.score(texts[:1])[0] > model.score(texts[:1])[0] + 1


def test_paths_followed_together_equal_those_of_each_byte(model):
    steps = np.random.default_rng(1).integers(1 << 16, size=500)
    owners, turns = model.trees.follow(steps)
    expected = [(i, 2 * int(model.trees.nodes[k, s]) + int(model.trees.bits[k, s])) for i, s in enumerate(steps) for k in range(model.trees.lengths[s])]
    assert list(zip(owners.tolist(), turns.tolist())) == expected


def test_words_are_numbered_as_they_are_met():
    lengths, numbers, words = number_words([b.plain_text(t) for t in ("b  A\tb", None, "", " c a ")])
    assert (lengths.tolist(), numbers.tolist(), words) == ([4, 1, 1, 3], [0, 1, 0, 2, 2, 2, 3, 1, 2], [b"b", b"a", b"", b"c"])
