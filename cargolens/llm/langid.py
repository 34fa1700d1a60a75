"""Language identification by cross-parsing.

For each language a suffix automaton holds labelled text.  A document is read
through it greedily: a phrase is the longest stretch that occurs in the
labelled text, and the next phrase begins where it ends.  The language that
needs the fewest phrases for the document wins.

A batch is cut into lanes that are read side by side, so the cost per character
is a few array operations.  Lanes begin without knowing the phrase they are in;
afterwards each is read again with the state that the lane before it left, until
both readings agree.  The phrases are those of reading every text by itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.llm.common import by_size, fold, share_code

#: Labelled text for each language: this many characters from at most this many documents.
SAMPLE_CHARS, SAMPLE_DOCUMENTS = 20_000, 60
UNKNOWN = "und"
#: Characters in a lane.
LANE = 256
#: Places tried for a state with several transitions before it goes behind all others.
TRIES = 32


def suffix_automaton(codes: Sequence[int]) -> list[dict[int, int]]:
    """Transitions by letter of each state of the automaton of all substrings; state 0 is the start."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and code not in step[at]:
            step[at][code] = new
            at = link[at]
        if at >= 0:
            to = step[at][code]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                twin = len(step)
                step.append(dict(step[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[new] = twin
                while at >= 0 and step[at].get(code) == to:
                    step[at][code] = twin
                    at = link[at]
        last = new
    return step


@dataclass(frozen=True)
class PhraseTable:
    """An automaton's transitions, laid into each other's gaps.

    That of a state and a letter, if there is one, stands at ``base[state] +
    letter``, where ``owner`` names the state.
    """

    base: np.ndarray
    owner: np.ndarray
    to: np.ndarray
    start: np.ndarray

    @classmethod
    def build(cls, step: list[dict[int, int]], letters: int) -> PhraseTable:
        """``letters`` is one more than the highest letter code."""
        base, taken, free, near = np.zeros(len(step), np.int32), bytearray(3 * letters + TRIES), letters, letters
        for state in sorted(range(len(step)), key=lambda s: -len(step[s])):
            codes = [c - min(step[state]) for c in step[state]]
            if not codes:
                continue
            if len(codes) == 1:  # fits into any gap
                free = at = taken.find(0, free)
            else:  # near the last one, or behind all others
                at = next((k for k in range(near, near + TRIES) if not any(taken[k + c] for c in codes)), len(taken) - letters)
                near = at
            for c in codes:
                taken[at + c] = 1
            base[state] = at - min(step[state])
            if at + 2 * letters + TRIES > len(taken):
                taken.extend(bytes(at + 2 * letters + TRIES - len(taken)))
        owner, to = np.full(len(taken) + letters, -1, np.int32), np.zeros(len(taken) + letters, np.int32)
        for state, moves in enumerate(step):
            for code, target in moves.items():
                owner[base[state] + code], to[base[state] + code] = state, target
        start = np.zeros(letters, np.int32)
        start[list(step[0])] = list(step[0].values())
        return cls(base, owner, to, start)

    def read(self, state: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next state of each lane, and whether its phrase ended before the letter."""
        at = self.base[state] + letters
        goes_on = self.owner[at] == state
        return np.where(goes_on, self.to[at], self.start[letters]), ~goes_on

    def ends(self, lanes: np.ndarray) -> np.ndarray:
        """Where phrases end in a text dealt to ``lanes[character, lane]``; the first one begins anew."""
        states, ended = np.empty(lanes.shape, np.int32), np.empty(lanes.shape, bool)
        state = np.zeros(lanes.shape[1], np.int32)
        for t, letters in enumerate(lanes):
            state, ended[t] = self.read(state, letters)
            states[t] = state
        again = np.arange(1, lanes.shape[1])
        while len(again):
            state = states[-1, again - 1]
            open_lanes = again
            for t in range(len(lanes)):
                state, ended[t, open_lanes] = self.read(state, lanes[t, open_lanes])
                differs = states[t, open_lanes] != state
                if not differs.any():
                    open_lanes = open_lanes[:0]
                    break
                open_lanes, state = open_lanes[differs], state[differs]
                states[t, open_lanes] = state
            again = open_lanes[open_lanes + 1 < lanes.shape[1]] + 1  # they leave another state than before
        return ended


@dataclass(frozen=True)
class LanguageModels:
    """One phrase table per language; code 0 stands for characters that no sample has."""

    languages: tuple[str, ...]
    alphabet: str
    tables: tuple[PhraseTable, ...]

    @classmethod
    def learn(cls, samples: dict[str, str]) -> LanguageModels:
        """Build the automata from labelled text per language."""
        texts = {lang: " ".join(text.lower().split()) for lang, text in sorted(samples.items())}
        alphabet = "".join(sorted(c for c in set("".join(texts.values())) if c == " " or c.isalpha()))
        code = {c: i + 1 for i, c in enumerate(alphabet)}
        tables = []
        for text in texts.values():
            step = suffix_automaton([code.get(c, 0) for c in text])
            for moves in step:
                moves.pop(0, None)
            tables.append(PhraseTable.build(step, len(alphabet) + 1))
        return cls(tuple(texts), alphabet, tuple(tables))

    def phrases(self, texts: Sequence[str]) -> np.ndarray:
        """Phrases that each text needs, ``[text, language]``."""
        lowered = [t.lower() for t in texts]
        points = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.array([len(t) + 1 for t in lowered])
        codes = np.zeros(0x110000, np.int32)
        codes[[ord(c) for c in self.alphabet]] = np.arange(1, len(self.alphabet) + 1)
        lanes = -(-len(points) // LANE)
        dealt = np.zeros(lanes * LANE, np.int32)
        dealt[: len(points)] = codes[points]
        dealt = np.ascontiguousarray(dealt.reshape(lanes, LANE).T)
        begins = np.cumsum(lengths) - lengths
        return np.stack([np.add.reduceat(t.ends(dealt).T.ravel()[: len(points)], begins, dtype=np.int64) for t in self.tables], axis=1)

    def identify(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text.

        The score is how much of the phrases that the runner-up needs are
        spared, as evidence for the winner: near 1 for clear texts, one half or
        less for ties, which go to the language that sorts first.  Texts without
        letters are ``und`` with score 0.
        """
        texts = [t if isinstance(t, str) else "" for t in texts]
        has_letters = np.array([any(map(str.isalpha, t)) for t in texts], bool)
        phrases = self.phrases(texts)
        weights = np.exp(np.maximum(-50.0, phrases.min(axis=1, keepdims=True) - phrases))
        best = phrases.argmin(axis=1)
        score = np.where(has_letters, weights.max(axis=1) / weights.sum(axis=1), 0.0)
        return [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, has_letters)], score


def learn_languages(documents: DataFrame, folds: int = 4, held_out: int = 2) -> LanguageModels:
    """Learn from a bounded sample of each language's labelled documents outside the held-out fold.

    The sample is at most about ``SAMPLE_DOCUMENTS`` documents of a language,
    drawn by hashed id, which share ``SAMPLE_CHARS`` characters: what short ones
    leave goes to the longer ones.
    """
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (fold("doc_id", folds) != held_out)).select("doc_id", "lang", "text")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModels.learn({UNKNOWN: ""})
    share = F.lit(0.0)
    for lang, count in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, SAMPLE_DOCUMENTS / count)).otherwise(share)
    draw = F.pmod(F.xxhash64("doc_id", F.lit(6)), F.lit(1 << 53)) / float(1 << 53)
    drawn: dict[str, list[str]] = {}
    for row in labelled.where(draw < share).select("lang", F.substring("text", 1, SAMPLE_CHARS).alias("text")).collect():
        drawn.setdefault(row["lang"], []).append(row["text"])
    samples = {}
    for lang, texts in drawn.items():
        parts, left = [], SAMPLE_CHARS
        for n, text in enumerate(sorted(texts, key=lambda t: (len(t), t))):
            parts.append(text[: left // (len(texts) - n)])
            left -= len(parts[-1])
        samples[lang] = " ".join(parts)
    return LanguageModels.learn(samples)


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``lang_score``, from whole texts.

    Null texts and texts without letters are ``und`` with score 0.  Existing
    columns of these names are replaced; repeated rows stay repeated.
    """
    spark = documents.sparkSession
    share_code(spark)
    shared = spark.sparkContext.broadcast(models)

    @F.pandas_udf("lang_pred string, lang_score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            langs, scores = [], []
            for part in by_size(iter([texts.to_frame("text")]), "text", 1 << 21):
                lang, score = shared.value.identify(list(part["text"]))
                langs += lang
                scores.append(score)
            yield pd.DataFrame({"lang_pred": langs, "lang_score": np.concatenate(scores) if scores else np.zeros(0)})

    kept = documents.drop("lang_pred", "lang_score")
    return kept.withColumn("_found", identify("text")).select(*kept.columns, "_found.lang_pred", "_found.lang_score")
