"""Quality of texts by their lines: a linear-chain conditional random field marks content and boilerplate.

Each line is measured (length, symbols, capitals, digits, repetition, how it
ends), and the field weighs these measures together with how lines follow each
other.  Viterbi decoding gives the likeliest marks of all lines of a text, and a
text is kept if most of what it says stands in content lines.  The field is
trained on documents labelled good or poor, spliced so that it also meets texts
in which both kinds of line take turns.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.llm.common import by_size, fold, share_code
from cargolens.llm.hashing import EXACT, SPACE, STEP, joined_bytes, mixed, place_words

#: Training sample: at most about this many good and poor documents each, the first lines of each, and the spliced texts made of them.
SAMPLE_DOCUMENTS, SAMPLE_LINES = 1_500, 40
SPLICED_TEXTS, SPLICED_LINES = 3_000, 16
#: Runs of this many words count as repeated if a text has them twice.
RUN = 5
#: Texts with fewer words fail, as do texts with more than this percentage of repeated words.
LEAST_WORDS, MOST_REPEATED = 10, 20
#: Least share of a text's word characters that stands in content lines.
LEAST_CONTENT = 0.5
BATCH = 1 << 21
BLANKS = " \t\n\v\f\r"

_bytes = np.arange(256)
_symbol = np.isin(_bytes, list(b"#*$%&|<>"))
_capital = (_bytes >= 65) & (_bytes <= 90)
_digit = (_bytes >= 48) & (_bytes <= 57)
_visible = (~SPACE & ((_bytes < 0x80) | (_bytes >= 0xC0))).astype(np.uint8)  # one for each character of a word
MEASURES = 11


@dataclass(frozen=True)
class MeasuredTexts:
    """Counts of each text, and place and measures of each line that has a word."""

    counts: dict[str, np.ndarray]
    lines: np.ndarray
    bounds: np.ndarray
    chars: np.ndarray
    measures: np.ndarray


def _repeated(words: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Which words lie in a run of ``RUN`` words that their text has more than once."""
    runs = max(0, len(words) - RUN + 1)
    rolled = mixed(owners[:runs].astype(np.uint64))
    for k in range(RUN):
        rolled = mixed(rolled * STEP + words[k:k + runs])
    whole = np.flatnonzero(owners[:runs] == owners[RUN - 1:][:runs])
    order = whole[np.argsort(rolled[whole])]
    same = rolled[order[1:]] == rolled[order[:-1]]
    again = np.concatenate([order[1:][same], order[:-1][same]])
    found = np.zeros(len(words), bool)
    for k in range(RUN):
        found[again + k] = True
    return found


def _lines_met_before(text: str | None) -> list[bool]:
    """For each line, whether it has a word and equals an earlier line of the text."""
    if not isinstance(text, str) or "\n" not in text:
        return [False]
    seen: set[str] = set()
    found = []
    for line in text.split("\n"):
        found.append(line in seen)
        if line.strip(BLANKS):
            seen.add(line)
    return found


def measure(texts: Sequence[str | None]) -> MeasuredTexts:
    """Measure whole texts; null texts are empty."""
    raw, begins = joined_bytes(texts)
    words, places = place_words(raw, EXACT)
    ends = np.flatnonzero(raw == 10)
    starts = np.append(0, ends[:-1] + 1)[: len(ends)]
    bounds = np.searchsorted(places, begins)
    repeated = _repeated(words, np.repeat(np.arange(len(texts)), np.diff(bounds)))

    def per_line(flags: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(flags[raw])
        return np.diff(np.searchsorted(at, np.append(starts, len(raw))))

    line_words = np.diff(np.searchsorted(places, np.append(starts, len(raw))))
    chars = np.add.reduceat(_visible[raw], starts, dtype=np.int64) if len(starts) else np.zeros(0, np.int64)
    symbols = per_line(_symbol)
    line_bounds = np.searchsorted(starts, begins)
    again = np.array([b for t in texts for b in _lines_met_before(t)], bool)

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[line_bounds])

    doubled = np.append(0, np.cumsum(np.append(False, words[1:] == words[:-1])[: len(words)]))
    sums = np.append(0, np.cumsum(repeated))
    word_bounds = np.searchsorted(places, np.append(starts, len(raw)))
    line_repeated = np.diff(sums[word_bounds])
    # The last visible byte of a line: of the word that ends it.
    filled = np.flatnonzero(line_words > 0)
    visible = np.flatnonzero(~SPACE[raw])
    last = raw[visible[np.searchsorted(visible, ends[filled]) - 1]] if len(filled) else np.zeros(0, np.uint8)
    c, w = chars[filled], line_words[filled]
    repeats = np.maximum(line_repeated, 2 * np.diff(doubled[word_bounds]))[filled]
    plain = np.maximum(0, w - repeats - 2 * symbols[filled])  # words that neither repeat nor stand at symbols, roughly
    measures = np.stack([
        np.ones(len(filled)), np.minimum(np.log1p(w) / 4, 2), np.minimum(np.log1p(plain) / 4, 2), np.minimum(symbols[filled] / c * 5, 1), per_line(_capital)[filled] / c,
        per_line(_digit)[filled] / c, np.minimum(c / w / 10, 2), line_repeated[filled] / w, np.diff(doubled[word_bounds])[filled] / w, again[filled], np.isin(last, list(b".!?\"')"))], axis=1)
    counts = {"n_words": np.diff(bounds), "word_chars": per_text(chars), "n_symbols": per_text(symbols), "n_dup_lines": per_text(again),
              "n_repeat_words": np.diff(sums[bounds])}
    text_of_line = np.repeat(np.arange(len(texts)), np.diff(line_bounds))
    return MeasuredTexts(counts, filled - line_bounds[text_of_line[filled]], np.searchsorted(filled, line_bounds), c, measures)


@dataclass(frozen=True)
class LineTagger:
    """Weights of the measures for content, and of each mark after another (0 boilerplate, 1 content)."""

    weights: np.ndarray
    follows: np.ndarray

    def mark(self, measures: np.ndarray) -> list[bool]:
        """The likeliest marks of a text's lines together, true for content; of equal ones, content."""
        (same0, up), (down, same1) = self.follows.tolist()
        values = (measures @ self.weights).tolist()
        if not values:
            return []
        poor, good, back = 0.0, values[0], []
        for value in values[1:]:
            to_poor, to_good = good + down >= poor + same0, good + same1 >= poor + up
            poor, good = max(good + down, poor + same0), max(good + same1, poor + up) + value
            back.append((to_poor, to_good))
        marks = [good >= poor]
        for step in reversed(back):
            marks.append(step[marks[-1]])
        return marks[::-1]


def _log_sum(scores: np.ndarray) -> np.ndarray:
    return np.logaddexp(scores[..., 0], scores[..., 1])


def train_tagger(measures: np.ndarray, marks: np.ndarray, steps: int = 300, rate: float = 0.1, shrink: float = 1e-3) -> LineTagger:
    """Fit the field to texts of equally many lines, ``measures[text, line, measure]`` and ``marks[text, line]``.

    Climbs the likelihood of the marks by the forward-backward sums.
    """
    texts, lines, _ = measures.shape
    weights, follows = np.zeros(measures.shape[2]), np.zeros((2, 2))
    met = np.stack([[np.mean((marks[:, :-1] == a) & (marks[:, 1:] == b)) for b in (0, 1)] for a in (0, 1)])
    moments = np.zeros((2, len(weights) + 4))
    for step in range(1, steps + 1):
        scores = np.stack([np.zeros((texts, lines)), measures @ weights], axis=2)
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, lines):
            ahead[:, t] = _log_sum((ahead[:, t - 1, :, None] + follows).swapaxes(1, 2)) + scores[:, t]
            behind[:, -t - 1] = _log_sum(follows + (behind[:, -t] + scores[:, -t])[:, None])
        total = _log_sum(ahead[:, -1])
        content = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None])
        pairs = np.exp(ahead[:, :-1, :, None] + follows + (scores + behind)[:, 1:, None] - total[:, None, None, None])
        gradient = np.append(np.einsum("tl,tlm->m", content - marks, measures) / marks.size, (pairs.mean(axis=(0, 1)) - met).ravel())
        gradient += shrink * np.append(weights, follows)
        moments[0] += 0.1 * (gradient - moments[0])
        moments[1] += 0.01 * (gradient**2 - moments[1])
        change = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, follows = weights - change[:-4], follows - change[-4:].reshape(2, 2)
    return LineTagger(weights, follows)


def splice(good: Sequence[np.ndarray], poor: Sequence[np.ndarray], share: float) -> tuple[np.ndarray, np.ndarray]:
    """Texts made of runs of lines from good and poor documents, and their marks; ``share`` of the runs are good."""
    pick = np.random.default_rng(13)
    measures, marks = np.empty((SPLICED_TEXTS, SPLICED_LINES, MEASURES)), np.empty((SPLICED_TEXTS, SPLICED_LINES), np.int64)
    for text in range(SPLICED_TEXTS):
        at = 0
        while at < SPLICED_LINES:
            mark = int(pick.random() < share)
            source = (poor, good)[mark]
            lines = source[pick.integers(len(source))][: min(SPLICED_LINES - at, int(pick.integers(1, SPLICED_LINES + 1)))]
            measures[text, at:at + len(lines)], marks[text, at:at + len(lines)] = lines, mark
            at += len(lines)
    return measures, marks


def learn_lines(documents: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2) -> LineTagger:
    """Train on a bounded sample of the documents that ``labels`` (``doc_id, quality``) call good (1) or poor (0).

    Documents of the held-out fold are left out.  Without both kinds, every
    line passes as content.
    """
    spark = documents.sparkSession
    share_code(spark)
    judged = labels.where((fold("doc_id", folds) != held_out) & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    sizes = {r["quality"]: r["count"] for r in judged.groupBy("quality").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit(13)), F.lit(1 << 53)) / float(1 << 53)
    share = F.when(F.col("quality") == 1, SAMPLE_DOCUMENTS / sizes.get(1, 1)).otherwise(SAMPLE_DOCUMENTS / sizes.get(0, 1))
    chosen = judged.where(draw < share).groupBy("doc_id").agg(F.min("quality").alias("quality"))

    def sample(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in by_size(frames, "text", BATCH):
            found = measure(list(part["text"]))
            lines = [found.measures[a:min(b, a + SAMPLE_LINES)].tobytes() for a, b in zip(found.bounds[:-1], found.bounds[1:])]
            yield pd.DataFrame({"doc_id": part["doc_id"], "quality": part["quality"], "lines": lines})

    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("doc_id").cast("string").alias("doc_id"), "quality", "text")
    rows = texts.mapInPandas(sample, "doc_id string, quality int, lines binary").collect()
    pools: tuple[list[np.ndarray], list[np.ndarray]] = ([], [])
    for row in sorted(rows):
        if row["lines"]:
            pools[row["quality"]].append(np.frombuffer(row["lines"]).reshape(-1, MEASURES))
    if not all(pools):
        return LineTagger(np.eye(MEASURES)[0], np.zeros((2, 2)))
    return train_tagger(*splice(pools[1], pools[0], sizes[1] / (sizes[0] + sizes[1])))


JUDGED = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
          "content_share double, kept boolean, boilerplate array<int>")


def judge_texts(texts: Sequence[str | None], tagger: LineTagger) -> pd.DataFrame:
    """The columns of ``JUDGED`` for each text."""
    found = measure(texts)
    shares, boilerplate = np.zeros(len(texts)), []
    for i, (a, b) in enumerate(zip(found.bounds[:-1], found.bounds[1:])):
        marks = np.array(tagger.mark(found.measures[a:b]), bool)
        shares[i] = found.chars[a:b][marks].sum() / max(1, found.chars[a:b].sum())
        boilerplate.append(found.lines[a:b][~marks].tolist())
    result = pd.DataFrame(found.counts)
    result["base_failed"] = (result["n_words"] < LEAST_WORDS) | (100 * result["n_repeat_words"] > MOST_REPEATED * result["n_words"])
    result["content_share"] = shares
    result["kept"] = ~result["base_failed"] & (shares >= LEAST_CONTENT)
    result["boilerplate"] = boilerplate
    return result


def judge_lines(documents: DataFrame, tagger: LineTagger) -> DataFrame:
    """``documents`` with counts of each whole text, its boilerplate lines (numbered from 0) and whether it is kept.

    A text fails outright if it has fewer than ``LEAST_WORDS`` words or repeats
    itself too much; else the share of content lines decides.  Null and empty
    texts have no words, so they fail.  Existing columns of the added names are
    replaced; repeated rows stay repeated.
    """
    spark = documents.sparkSession
    share_code(spark)
    shared = spark.sparkContext.broadcast(tagger)

    @F.pandas_udf(JUDGED)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [judge_texts(list(part["text"]), shared.value) for part in by_size(iter([texts.to_frame("text")]), "text", BATCH)]
            yield pd.concat(parts, ignore_index=True) if parts else judge_texts([], shared.value)

    added = [c.split()[0] for c in JUDGED.split(", ")]
    kept = documents.drop(*(c for c in added if c != "text"))
    return kept.withColumn("_judged", judge("text")).select(*kept.columns, *(f"_judged.{c}" for c in added))


def content_text(text: Column, boilerplate: Column) -> Column:
    """The text without its boilerplate lines."""
    marks = F.map_from_arrays(boilerplate, F.transform(boilerplate, lambda _: F.lit(True)))
    lines = F.transform(F.split(text, "\n", -1), lambda line, i: F.when(~F.map_contains_key(marks, i), line))
    return F.array_join(lines, "\n")
