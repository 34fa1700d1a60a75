"""Cross-parsing against reading each text by itself, over several scripts (all words are made up)."""

from __future__ import annotations

import numpy as np
import pytest

from cargolens.llm.langid import LanguageModels, identify_languages, learn_languages

SCRIPTS = {"ar": (0x627, 28), "el": (0x3B1, 24), "he": (0x5D0, 27), "ja": (0x4E00, 900), "ko": (0xAC00, 400), "ru": (0x430, 32), "en": (0x61, 26)}


def words_of(lang, count, pick):
    first, size = SCRIPTS[lang]
    return ["".join(chr(first + int(c)) for c in pick.integers(0, size, pick.integers(1, 7))) for _ in range(count)]


@pytest.fixture(scope="module")
def samples():
    pick = np.random.default_rng(6)
    return {lang: " ".join(pick.choice(words_of(lang, 150, pick), 600)) for lang in SCRIPTS}


def plain_phrases(text, sample):
    """Reads the text letter by letter, looking for each phrase in the sample."""
    sample, count, phrase = " ".join(sample.lower().split()), 0, ""
    for letter in text.lower() + "\n":
        if (letter == " " or letter.isalpha()) and phrase + letter in sample:
            phrase += letter
        else:
            count += 1
            phrase = letter if (letter == " " or letter.isalpha()) and letter in sample else ""
    return count


def test_phrases_equal_a_plain_parser_whatever_the_neighbours(samples):
    samples = {lang: samples[lang] for lang in ("en", "ru", "ja")}
    models, pick = LanguageModels.learn(samples), np.random.default_rng(7)
    texts = ["", " ", "1, 2", "Abc ÜBER", "a" * 700, *(text[i:i + 900] for text in samples.values() for i in (0, 5, 333)), samples["en"][:3000].upper()]
    texts += [" ".join(pick.permutation(t.split())) for t in texts[-4:]]
    want = np.array([[plain_phrases(t, samples[lang]) for lang in models.languages] for t in texts])
    assert (models.phrases(texts) == want).all()
    order = pick.permutation(len(texts))
    assert (models.phrases([texts[i] for i in order]) == want[order]).all()


def test_every_script_is_recognised(spark, samples):
    pick = np.random.default_rng(8)
    rows = [(i, " ".join(pick.choice(samples[lang].split(), 15)), lang, "x") for i, lang in enumerate(sorted(SCRIPTS) * 30)]
    documents = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, lang string, lang_pred string")
    found = identify_languages(documents, learn_languages(documents)).collect()
    assert len(found) == len(rows) + 3 and all(r.lang_pred == r.lang for r in found)
