"""The strongest phrases of each language, found by best-first growth.

A phrase of two to four words scores high if it is frequent next to the parts
that it can be cut into.  No phrase is more frequent than its first or last
words, so the count of a beginning (or an end) bounds the score of all phrases
that grow from it.  Only runs whose bound reaches the language's limit are grown.
The limit starts at a good two-word phrase and falls until enough phrases that
reach it survive; everything above it is known by then, ties included.

Every growth step is one pass over the texts.  Tasks count runs of words by
64-bit keys, and a bit filter of fixed size tells them which runs may matter.
Where it errs it lets too many through, never too few.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.llm.common import cut_by_size, rows_of, share_code, stored
from cargolens.llm.hashing import STEP, joined_bytes, mixed, place_words, word_hashes

#: Longest phrase, least count, phrases to return for each language.
LONGEST, LEAST, TOP = 4, 30, 2000
#: A phrase is dropped if a longer one has this percentage of its count.
COVERED = 80
SCALE = 2_000_000
#: The first limit is the score of the two-word phrase at this multiple of ``TOP``, which grows as much each time.
AHEAD = 4
#: Bytes of text counted at once, and distinct runs that a task holds before it spills them.
BATCH, HELD = 1 << 19, 1 << 19
#: Rows that a task hands over at once.
HANDED = 1 << 17
#: Bits of a filter, as a power of two.
FILTER_BITS = 27

#: Ends of pieces become line feeds, so that only blanks part the words of a piece.
_pieces = bytes.maketrans(b".,;:!?\r\v\f", b"\n" * 9)
WORDS = "key long, lang string, word string, n long"
RUNS = "key long, head long, tail long, n long"


class Keys:
    """A set of keys as bits, without false negatives."""

    def __init__(self, runs: DataFrame):
        """Of the column ``key``; at most ``2 ** FILTER_BITS / 64`` rows reach the driver."""
        self.bits = np.zeros((1 << FILTER_BITS) // 64, np.int64)
        cell = F.expr(f"cast(shiftright(key & {(1 << FILTER_BITS) - 1}L, 6) as int)")
        found = runs.groupBy(cell.alias("cell")).agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toArrow()
        self.bits[found["cell"].to_numpy()] = found["bits"].to_numpy()

    def has(self, keys: np.ndarray) -> np.ndarray:
        cells = keys.view(np.int64) & ((1 << FILTER_BITS) - 1)
        return (self.bits[cells >> 6] >> (cells & 63) & 1).astype(bool)


@dataclass(frozen=True)
class Growth:
    """What to count next: runs of ``length`` words whose parts of ``width`` words are all frequent,
    and whose beginning or end (all words but one) is worth growing."""

    length: int
    width: int
    frequent: Keys
    beginnings: Keys | None = None
    ends: Keys | None = None


def _words(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Key, text number and place of each word, and the bytes they stand in."""
    raw, begins = joined_bytes(list(part["text"]))
    raw = np.frombuffer(raw.tobytes().translate(_pieces), np.uint8)
    hashes, places = place_words(raw)
    owners = np.searchsorted(begins, places, side="right") - 1
    which, names = pd.factorize(part["lang"])
    marks = word_hashes([f"{name.encode().hex()}." for name in names])[0]
    return mixed(hashes * STEP + marks[which[owners]]), owners, places, raw


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words of ``lang, text`` by language, in parts; the empty word stands for all words."""
    for part in (p.to_pandas() for b in batches for p in cut_by_size(b, b.column("text"), BATCH)):
        keys, owners, places, raw = _words(part)
        found, first, counts = np.unique(keys, return_index=True, return_counts=True)
        ends = np.flatnonzero((raw == 10) | (raw == 32) | (raw == 9))
        ends = ends[np.searchsorted(ends, places[first])]
        data, langs = raw.tobytes().lower(), part["lang"].to_numpy(object)
        yield rows_of(WORDS, found.view(np.int64), langs[owners[first]], [data[a:b].decode() for a, b in zip(places[first], ends)], counts)
        sums = pd.Series(np.bincount(owners, minlength=len(part))).groupby(langs).sum()
        yield rows_of(WORDS, np.zeros(len(sums), np.int64), list(sums.index), [""] * len(sums), sums.to_numpy())


def _combined(parts: list[np.ndarray]) -> np.ndarray:
    """Columns ``key, head, tail, n`` with each key once."""
    rows = np.concatenate(parts, axis=1)
    rows = rows[:, np.argsort(rows[0])]
    if not rows.shape[1]:
        return rows
    first = np.flatnonzero(np.append(True, rows[0, 1:] != rows[0, :-1]))
    return np.concatenate([rows[:3, first], np.add.reduceat(rows[3:], first, axis=1)])


def count_runs(batches: Iterator[pa.RecordBatch], growth: Growth) -> Iterator[pa.RecordBatch]:
    """Counts of the runs of words of ``lang, text`` that ``growth`` asks for, in parts."""
    held = [np.zeros((4, 0), np.uint64)]

    def spill() -> Iterator[pa.RecordBatch]:
        rows = held.pop().view(np.int64)
        for at in range(0, rows.shape[1], HANDED):
            yield rows_of(RUNS, *rows[:, at:at + HANDED])

    for part in (p.to_pandas() for b in batches for p in cut_by_size(b, b.column("text"), BATCH)):
        words, _, places, raw = _words(part)
        starts = max(0, len(words) - growth.length + 1)
        pieces = np.cumsum(raw == 10)[places]
        kept = pieces[:starts] == pieces[len(words) - starts:]
        shorter = words
        for width in range(1, growth.length):
            if width > 1:
                shorter = mixed(shorter[:-1] * STEP + words[width - 1:])
            if width == growth.width:
                frequent = growth.frequent.has(shorter)
                for k in range(growth.length - width + 1):
                    kept &= frequent[k:k + starts]
        kept = np.flatnonzero(kept)
        heads, tails = shorter[kept], shorter[kept + 1]
        if growth.beginnings and growth.ends:
            worth = growth.beginnings.has(heads) | growth.ends.has(tails)
            kept, heads, tails = kept[worth], heads[worth], tails[worth]
        keys = mixed(heads * STEP + words[kept + growth.length - 1])
        held.append(_combined([np.stack([keys, heads, tails, np.ones(len(keys), np.uint64)])]))
        if sum(h.shape[1] for h in held) > HELD:
            held = [_combined(held)]
            if held[0].shape[1] > HELD // 2:
                yield from spill()
    if held:
        held = [_combined(held)]
        yield from spill()


def _grown(texts: DataFrame, shorter: DataFrame, growth: Growth) -> DataFrame:
    """Frequent runs with the counts of all their beginnings and ends, where those are known."""
    shared = texts.sparkSession.sparkContext.broadcast(growth)
    counted = texts.mapInArrow(lambda batches: count_runs(batches, shared.value), RUNS).groupBy("key", "head", "tail").agg(F.sum("n").alias("a")).where(F.col("a") >= LEAST)
    begins = shorter.select(F.col("key").alias("head"), "lang", "phrase", F.concat("heads", F.array("a")).alias("heads"))
    ends = shorter.select(F.col("key").alias("tail"), "last", F.concat("tails", F.array("a")).alias("tails"))
    cuts = F.expr(f"""array_min(transform(sequence(1, size(heads)), k -> named_struct(
        'score', cast(a as decimal(20,0)) * {SCALE} div (element_at(heads, k) + element_at(tails, size(heads) + 1 - k)),
        'k', k, 'l', element_at(heads, k), 'r', element_at(tails, size(heads) + 1 - k))))""")
    joined = counted.join(begins, "head", "left").join(ends, "tail", "left").withColumn("cut", F.when(F.col("heads").isNotNull() & F.col("tails").isNotNull(), cuts))
    return stored(joined.select("key", "head", "tail", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "a", "heads", "tails",
                                "cut.l", "cut.r", "cut.score"), "phrases")


def _worth_growing(runs: DataFrame, limits: DataFrame, sides: str) -> Keys:
    """Runs from which a phrase that reaches its language's limit may grow: the known ``sides`` are ``heads`` or ``tails``."""
    bound = F.expr(f"cast(a as decimal(20,0)) * {SCALE} div (a + element_at({sides}, 1))")
    return Keys(runs.join(F.broadcast(limits), "lang").where(bound >= F.col("limit")).select("key"))


def _survivors(phrases: DataFrame, longer: DataFrame | None) -> DataFrame:
    """Phrases that no phrase with one word more covers."""
    if longer is None:
        return phrases
    cover = longer.select(F.col("head").alias("key"), "a").unionByName(longer.select(F.col("tail").alias("key"), "a")).groupBy("key").agg(F.max("a").alias("cover"))
    return phrases.join(cover, "key", "left").where(F.col("cover").isNull() | (100 * F.col("cover") < COVERED * F.col("a"))).drop("cover")


def _first(found: DataFrame, count: int) -> DataFrame:
    """Each language's first ``count`` phrases, and ties in score and frequency."""
    return found.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a")))).where(F.col("place") <= count)


def mine_phrases(documents: DataFrame) -> DataFrame:
    """Each language's ``TOP`` strongest phrases: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is how often the phrase occurs within pieces between punctuation or
    line ends, ``l`` and ``r`` how often the two sides of its weakest cut do, and
    ``n`` how many words the language has.  The score is ``a`` next to ``l + r``.
    Phrases that mostly occur inside a longer one are left out.  Ties go to the
    more frequent phrase, then by text.

    Null texts are empty and a null language is ``und``.  Repeated rows count as
    often as they stand there, other columns are ignored, and an empty table has
    no phrases.  Limits, one for each language, are broadcast.
    """
    spark = documents.sparkSession
    share_code(spark)
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text").where("text is not null")
    words = stored(texts.mapInArrow(count_words, WORDS).groupBy("key", "lang", "word").agg(F.sum("n").alias("a")).where((F.col("a") >= LEAST) | (F.col("word") == "")), "words")
    totals = words.where("word = ''").select("lang", F.col("a").alias("n"))
    none = F.array().cast("array<bigint>")
    single = words.where("word != ''").select("key", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "a", none.alias("heads"), none.alias("tails"))
    pairs = _grown(texts, single, Growth(2, 1, Keys(single)))
    frequent = Keys(pairs)

    results, ahead, open_langs = [], AHEAD * TOP, None
    while True:
        scored = pairs if open_langs is None else pairs.where(F.col("lang").isin(open_langs))
        order = Window.partitionBy("lang").orderBy(F.desc("score"))
        best = scored.select("lang", "score", F.row_number().over(order).alias("place")).where(F.col("place") <= ahead)
        limit = {r["lang"]: r["least"] if r["count"] == ahead else 0 for r in best.groupBy("lang").agg(F.count("*").alias("count"), F.min("score").alias("least")).collect()}
        limits = spark.createDataFrame(list(limit.items()), "lang string, limit long")
        levels = [scored]
        wanted = texts.join(F.broadcast(limits.select("lang")), "lang")
        for length in range(3, LONGEST + 1):
            growth = Growth(length, 2, frequent, _worth_growing(levels[-1], limits, "heads"), _worth_growing(levels[-1], limits, "tails"))
            levels.append(_grown(wanted, levels[-1], growth))
        columns = ["lang", "phrase", "a", "l", "r", "score"]
        kept = [_survivors(runs, longer).select(*columns) for runs, longer in zip(levels, [*levels[1:], None])]
        found = kept[0]
        for more in kept[1:]:
            found = found.unionByName(more)
        reached = stored(_first(found.join(F.broadcast(limits), "lang").where(F.col("score") >= F.col("limit")).drop("limit"), TOP), "found")
        enough = {r["lang"] for r in reached.groupBy("lang").count().where(F.col("count") >= TOP).collect()}
        settled = [lang for lang, least in limit.items() if lang in enough or least == 0]
        results.append(reached.where(F.col("lang").isin(settled)))
        open_langs = [lang for lang in limit if lang not in settled]
        if not open_langs:
            break
        ahead *= AHEAD
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP).join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
