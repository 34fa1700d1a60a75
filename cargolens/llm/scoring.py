"""Scoring texts with a language model of the corpus: mixed predictions of bits, beside plain word counts.

Each task counts the bits of its own training texts by context; the counts are
summed by ranges of slots and shared as log odds.  How they are mixed is learnt
from all training texts too: each half of them reads the counts of the other
(see ``bitmodel``).  Words are counted exactly over the whole corpus: each batch
of texts asks for its distinct words.
"""

from __future__ import annotations

import math
import pickle
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.llm.bitmodel import CONTEXTS, SLOTS, BitModel, CodeTrees, MixFit, count_bits, log_odds, pieces, plain_text, step_counts
from cargolens.llm.common import by_size, fold, share_code, shuffle_width, stored

#: Characters whose bits one task counts before it passes its counts on, and counts in a message.
TASK_CHARS, SLICE = 1 << 28, 1 << 19
#: A task that learns the mix reads at least so many characters, as it starts anew.
MIX_CHARS = 1 << 23
BATCH = 1 << 23


COUNTS = "half int, slice int, told binary"


def _read(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of each half, many at a time."""
    for frame in frames:
        for half, texts in frame.groupby("half")["text"]:
            for _, parts in pieces([plain_text(t) for t in texts]):
                yield half, parts


def _steps(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each byte followed each byte in a task's texts."""
    total = np.zeros((256, 256), np.int64)
    for _, parts in _read(frames):
        total += step_counts(parts)
    step = np.flatnonzero(total)
    yield pd.DataFrame({"step": step, "n": total.ravel()[step]})


def _count(frames: Iterator[pd.DataFrame], trees: CodeTrees) -> Iterator[pd.DataFrame]:
    """How often each bit followed each context in a task's texts, by slices of the tables."""
    counts: dict[int, np.ndarray] = {}
    for half, parts in _read(frames):
        if half not in counts:
            counts[half] = np.zeros((CONTEXTS, 2 << SLOTS), np.uint32)
        count_bits(trees, parts, counts[half])
    for half, tables in counts.items():
        for number, part in enumerate(tables.reshape(-1, SLICE)):
            if part.any():
                yield pd.DataFrame({"half": [half], "slice": [number], "told": [zlib.compress(part.tobytes(), 1)]})


def _total(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Log odds of each slice after summing all tasks' counts: of either half, and of both as half 2."""
    totals: dict[int, np.ndarray] = {}
    for frame in frames:
        for half, number, told in frame.itertuples(index=False):
            total = totals.setdefault(number, np.zeros((2, SLICE), np.uint64))
            total[half] += np.frombuffer(zlib.decompress(told), np.uint32)
    for number, total in totals.items():
        for half, counts in enumerate((*total, total.sum(axis=0))):
            yield pd.DataFrame({"half": [half], "slice": [number], "told": [log_odds(counts).tobytes()]})


def learn_bits(texts: DataFrame) -> BitModel:
    """A model of the column ``text``: bits are counted on all rows, and so is how well either half's counts foretell the other."""
    spark = texts.sparkSession
    # Equal texts share a half, so that a copy doesn't vouch for itself.
    texts = texts.select("text", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("half"))
    trees = np.zeros(1 << 16)
    found = texts.mapInPandas(_steps, "step int, n long").groupBy("step").agg(F.sum("n").alias("n")).toPandas()
    trees[found["step"]] = found["n"]
    shape = CodeTrees(trees.reshape(256, 256))
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(trees.sum() / TASK_CHARS))
    halves = [texts.where(F.col("half") == half).coalesce(math.ceil(tasks / 2)) for half in (0, 1)]
    slices = halves[0].unionByName(halves[1]).mapInPandas(lambda frames: _count(frames, shape), COUNTS)
    odds = np.zeros((3, (CONTEXTS << SLOTS) * 2 // SLICE, SLICE // 2), np.int8)
    # The tables have a fixed size, whatever the corpus: a byte for each slot.
    for row in slices.repartitionById(shuffle_width(spark), F.col("slice") % shuffle_width(spark)).mapInPandas(_total, COUNTS).collect():
        odds[row["half"], row["slice"]] = np.frombuffer(row["told"], np.int8)
    odds = odds.reshape(3, CONTEXTS, -1)
    shared = spark.sparkContext.broadcast(odds[:2])

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        learnt = MixFit(shape)
        for half, parts in _read(frames):
            learnt.read(shared.value[1 - half], parts)
        yield pd.DataFrame({"told": [zlib.compress(pickle.dumps(learnt.told()), 1)]})

    readers = texts.coalesce(int(max(1, min(trees.sum() // MIX_CHARS, 4 * tasks)))).mapInPandas(fit, "told binary")
    model = BitModel(shape, odds[2])
    model.learn(pickle.loads(zlib.decompress(row["told"])) for row in readers.collect())
    shared.destroy()
    return model


class _Numbers(dict):
    """Numbers words in the order in which they are met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def of(self, words: Sequence[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def number_words(plain: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """How many words each plain text has with its end, their numbers one text after the other, and the words; an end is an empty word."""
    texts = pa.array([t[:-1] + b" " if len(t) > 1 else b"" for t in plain], pa.large_binary())
    split = pc.split_pattern(texts, pattern=" ")
    words = split.flatten().dictionary_encode()
    return pc.list_value_length(split).to_numpy(), words.indices.to_numpy().astype(np.int64), words.dictionary.to_pylist()


MESSAGE = "part int, batch long, words binary, counts binary, note binary"
SUMS = "doc_id long, n_tokens long, n_known long, counted double, modelled double, n_bytes long, train_tokens long, train_words long"


def _ask(batch: int, ids: np.ndarray, texts: list, trained: np.ndarray, parts: int, model: BitModel) -> Iterator[tuple]:
    """A batch's distinct words for each part, with their training counts, and a note for itself with the texts' scores."""
    plain = [plain_text(t) for t in texts]
    lengths, tokens, words = number_words(plain)
    part = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % parts
    order = np.argsort(part, kind="stable")
    place = np.empty(len(words), np.int64)
    place[order] = np.arange(len(words))
    counts = np.bincount(tokens[np.repeat(trained, lengths)], minlength=len(words))[order].astype(np.uint32)
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    for p, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        if b > a:
            yield p, batch, b"\n".join([words[i] for i in order[a:b]]), counts[a:b].tobytes(), None
    # Each text's words in ascending order as steps, byte by byte: most steps are short, so this packs well.
    texts_words = np.sort(place[tokens] + (np.repeat(np.arange(len(plain)), lengths) << 32)) & 0xFFFFFFFF
    steps = np.diff(texts_words, prepend=0)
    starts = np.cumsum(lengths) - lengths
    steps[starts] = texts_words[starts]
    steps = steps.astype(np.uint32)
    packed = zlib.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 4).T).tobytes(), 1)
    yield batch % parts, batch, None, None, pickle.dumps((ids, lengths.astype(np.int64), packed, model.score_whole(plain), [len(t) for t in plain]))


def _answer(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each batch's words' counts in the whole corpus, and the part's totals."""
    numbers, asked, counts = _Numbers(), [], []
    for frame in frames:
        notes = frame["note"].notna()
        if notes.any():
            yield frame[notes]
        for row in frame[~notes].itertuples(index=False):
            asked.append((row.part, row.batch, numbers.of(row.words.split(b"\n")).astype(np.int32)))
            counts.append(np.frombuffer(row.counts, np.uint32))
    if not asked:
        return
    total = np.bincount(np.concatenate([a[2] for a in asked]), np.concatenate(counts), len(numbers)).astype(np.int64)
    columns = [c.split()[0] for c in MESSAGE.split(", ")]
    for part, batch, place in asked:
        yield pd.DataFrame([(part, batch, None, total[place].tobytes(), None)], columns=columns)
    part = asked[0][0]
    yield pd.DataFrame([(part, -1 - part, None, np.array([total.sum(), (total > 0).sum()]).tobytes(), None)], columns=columns)


def _sum(frame: pd.DataFrame) -> pd.DataFrame:
    """Sums over each text's words; a part's totals pass through."""
    columns = [c.split()[0] for c in SUMS.split(", ")]
    if frame["batch"].iloc[0] < 0:
        tokens, words = np.frombuffer(frame["counts"].iloc[0], np.int64)
        return pd.DataFrame([(None, None, None, None, None, None, tokens, words)], columns=columns)
    ids, lengths, packed, modelled, sizes = pickle.loads(frame.loc[frame["note"].notna(), "note"].iloc[0])
    told = frame[frame["note"].isna()].sort_values("part")
    counts = np.concatenate([np.frombuffer(c, np.int64) for c in told["counts"]])
    steps = np.ascontiguousarray(np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1).T).view(np.uint32).ravel().astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    places = np.cumsum(steps)
    places -= np.repeat(places[starts] - steps[starts], lengths)
    return pd.DataFrame({"doc_id": ids, "n_tokens": lengths, "n_known": np.add.reduceat((counts > 0)[places].astype(np.int64), starts),
                         "counted": np.add.reduceat(np.log10(counts + 1.0)[places], starts), "modelled": modelled, "n_bytes": sizes,
                         "train_tokens": None, "train_words": None}, columns=columns)


def score_texts(documents: DataFrame, folds: int = 7, held_out: int = 2) -> DataFrame:
    """Log10 probability of every whole text under a model of the documents outside the held-out fold.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score, bits_per_byte``.  Tokens are the words, A-Z lower-cased, and one end.
    ``base_score`` is that of the word counts alone, each raised by one;
    ``score`` is that of the mixed bit predictions over the words in their
    order, and ``bits_per_byte`` the same in bits for each byte of the words,
    one space between them and the end.  Null texts count as empty: an end
    only.  Repeated rows are scored each, and learnt as often.  In texts of over
    2 MB, contexts begin anew every 2 MB.  Other columns are dropped.
    """
    spark = documents.sparkSession
    share_code(spark)
    parts = shuffle_width(spark)
    rows = documents.select("doc_id", "text", (fold("doc_id", folds) != held_out).alias("trained"))
    model = spark.sparkContext.broadcast(learn_bits(rows.where("trained")))

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        for i, part in enumerate(by_size(frames, "text", BATCH)):
            batch = (TaskContext.get().partitionId() << 32) + i
            yield pd.DataFrame(_ask(batch, part["doc_id"].to_numpy(), list(part["text"]), part["trained"].to_numpy(), parts, model.value),
                               columns=[c.split()[0] for c in MESSAGE.split(", ")])

    asked = rows.mapInPandas(ask, MESSAGE).repartitionById(parts, F.col("part"))
    sums = stored(asked.mapInPandas(_answer, MESSAGE).groupBy("batch").applyInPandas(_sum, SUMS), "text-scores")
    totals = sums.agg(F.coalesce(F.sum("train_tokens"), F.lit(0)).alias("tokens"), F.coalesce(F.sum("train_words"), F.lit(0)).alias("words")).first()
    n, v = totals["tokens"], totals["words"]
    return sums.where("n_tokens is not null").select(
        "doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
        (F.col("counted") - F.col("n_tokens") * F.log10(F.lit(float(n + v + 1)))).alias("base_score"),
        F.col("modelled").alias("score"), (F.col("modelled") * -math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"))
