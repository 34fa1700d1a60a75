"""Packing documents into sequences along a space-filling curve.

Each document's words are hashed into a few dimensions; the place of that
point on a Hilbert curve orders the documents, so that a sequence holds
documents with like words.  Documents are dealt to tasks by ranges of the
curve, tokenised there and laid end to end into sequences.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.llm.common import by_size, share_code, shuffle_width
from cargolens.llm.hashing import mixed, word_hashes

DIMENSIONS, BITS = 4, 9
#: Bits below the curve place that deal documents of one place, such as copies, to several tasks.
TIE_BITS = 16
#: Documents from whose places the ranges of the tasks are taken.
RANGE_SAMPLE = 20_000
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACES = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Stretches that byte-level splitting never joins: white space, or a word with the space before it.
STRETCH = re.compile(f"[{_SPACES}]+(?![^{_SPACES}])| ?[^{_SPACES}]+|[{_SPACES}]")
#: White space after a space; only then may a space belong to the stretch before it.
CROWDED = re.compile(rf" [{_SPACES}]")
#: Words whose ids a task's process keeps.
REMEMBERED = 300_000


class _Words(dict):
    """Ids of words with a space before them; learnt when first met."""

    def __init__(self, coder):
        super().__init__()
        self._coder = coder

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self._coder.encode_ordinary(" " + word)).tobytes()
        if len(self) < REMEMBERED and len(word) < 40:
            self[word] = ids
        return ids


class ByteTokenizer:
    """Encodes texts with a byte-level BPE vocabulary of the ``tokenizers`` JSON format.

    Ids equal those of ``tokenizers`` without special tokens; stretches met
    before are looked up, which is several times faster.
    """

    def __init__(self, vocabulary: str):
        import tiktoken

        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        model = json.loads(vocabulary)
        special = {t["content"] for t in model["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        self._coder = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._words = _Words(self._coder)

    def encode(self, text: str) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit numbers."""
        if CROWDED.search(text):
            return b"".join([self._stretch(s) for s in STRETCH.findall(text)])
        first, *words = text.split(" ")
        return self._stretch(first) + b"".join(map(self._words.__getitem__, words))

    def _stretch(self, stretch: str) -> bytes:
        if stretch.startswith(" "):
            return self._words[stretch[1:]]
        return np.array(self._coder.encode_ordinary(stretch), "<u4").tobytes()


@lru_cache(maxsize=1)
def _tokenizer(name: str) -> ByteTokenizer:
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return ByteTokenizer(file.read())


def hilbert_place(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of unsigned coordinates below ``2**bits``.

    Follows Skilling's transposed form: from the highest bit down, undo the
    turn and reflection of each level, then read the Gray code across the
    coordinates.
    """
    x = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            high = (x[i] & bit) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & below)
            x[0] = np.where(high, x[0] ^ below, x[0] ^ swap)
            if i:
                x[i] = x[i] ^ swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip = np.where(x[-1] & (1 << level), flip ^ ((1 << level) - 1), flip)
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for value in x:
            place = (place << 1) | (((value ^ flip) >> level) & 1)
    return place


def curve_places(texts: pd.Series) -> np.ndarray:
    """Place on the curve of each text's hashed word vector; texts without words share one place.

    Each word adds +1 or -1 to every dimension, by bits of its hash.  Sums are
    divided by the root of the number of words, so length doesn't matter.
    """
    words, bounds = word_hashes(list(texts))
    counts = np.diff(bounds)
    words = mixed(words)
    points = np.empty((len(counts), DIMENSIONS), np.int64)
    for d in range(DIMENSIONS):
        signs = np.concatenate([[0], np.cumsum(((words >> np.uint64(7 * d)) & np.uint64(1)).astype(np.int64) * 2 - 1)])
        spread = (signs[bounds[1:]] - signs[bounds[:-1]]) / np.sqrt(np.maximum(counts, 1))
        points[:, d] = np.clip((spread / 16 + 0.5) * (1 << BITS), 0, (1 << BITS) - 1)
    return hilbert_place(points, BITS)


def _dealing(limits: np.ndarray) -> Column:
    """Each document's ``place``, where ties are spread by its id, and the ``task`` of the range that holds it.

    One step gives both, so a task needs no second Python process.
    """

    @F.pandas_udf("place long, task int")
    def deal(frames: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, ties in frames:
            parts = [curve_places(p["text"]) for p in by_size(iter([texts.to_frame("text")]), "text", 1 << 21)]
            places = (np.concatenate([np.zeros(0, np.int64), *parts]) << TIE_BITS) + ties.to_numpy()
            yield pd.DataFrame({"place": places, "task": np.searchsorted(limits, places, side="left").astype(np.int32)})

    return deal("text", F.pmod(F.xxhash64("doc_id"), F.lit(1 << TIE_BITS)))


def range_limits(sample: pd.DataFrame, tasks: int) -> np.ndarray:
    """Last ``place`` of each range but the last, so that ranges hold about equal ``size``."""
    sample = sample.sort_values("place")
    upto = (sample["size"] + 1).cumsum().to_numpy()
    if not len(upto):
        return np.zeros(0, np.int64)
    at = np.searchsorted(upto, upto[-1] * np.arange(1, tasks) / tasks)
    return np.unique(sample["place"].to_numpy(np.int64)[np.minimum(at, len(upto) - 1)])


def _pieces(rows: list[tuple], length: int, sequence: int) -> Iterator[tuple]:
    at = 0
    for doc, start, ids, total in rows:
        yield doc, start, len(ids) // 4, zlib.crc32(ids), total, sequence, at
        at += len(ids) // 4


def fill_sequences(documents: Iterator[tuple[int, bytes]], length: int, first: int) -> Iterator[tuple]:
    """Lay documents' ids end to end into sequences of ``length``, numbered from ``first``.

    Yields pieces: document, start in it, length, CRC-32 of the ids, the
    document's ids, sequence, offset in the sequence.  What remains at the end
    is cut into sequences whose lengths are powers of two, which need no padding.
    """
    waiting, held, sequence = [], 0, first

    def cut(size: int) -> list[tuple]:
        nonlocal waiting, held, sequence
        taken, rest, room = [], [], size
        for doc, start, ids, total in waiting:
            n = min(room, len(ids) // 4)
            if n:
                taken.append((doc, start, ids[:4 * n], total))
            if n < len(ids) // 4:
                rest.append((doc, start + n, ids[4 * n:], total))
            room -= n
        waiting, held, sequence = rest, held - size, sequence + 1
        return list(_pieces(taken, size, sequence - 1))

    for doc, ids in documents:
        total, start = len(ids) // 4, 0
        while held + total - start >= length:
            n = length - held
            waiting.append((doc, start, ids[4 * start:4 * (start + n)], total))
            yield from _pieces(waiting, length, sequence)
            waiting, held, sequence, start = [], 0, sequence + 1, start + n
        if start < total:
            waiting.append((doc, start, ids[4 * start:], total))
            held += total - start
    while held:
        yield from cut(1 << held.bit_length() - 1)


PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_documents(documents: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` ids; one row for each piece.

    A document is its text's ids and then ``end_id``; a null or empty text is
    that id alone.  Repeated rows are packed as often as they occur.  Sequence
    numbers are unique, not gapless.  Other columns are dropped.
    """
    spark = documents.sparkSession
    share_code(spark)
    spark.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rsplit("/", 1)[-1]
    texts = documents.select("doc_id", "text")

    rows = texts.count()
    sample = texts.sample(min(1.0, RANGE_SAMPLE / max(rows, 1)), seed=1).select(
        _dealing(np.zeros(0, np.int64))["place"].alias("place"), F.coalesce(F.length("text"), F.lit(0)).alias("size"))
    tasks = shuffle_width(spark)
    limits = range_limits(sample.toPandas(), tasks)

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encode = _tokenizer(name).encode
        end = int(end_id).to_bytes(4, "little")

        def encoded() -> Iterator[tuple[int, bytes]]:
            for frame in frames:
                for doc, text in zip(frame["doc_id"], frame["text"]):
                    yield doc, (encode(text) if isinstance(text, str) else b"") + end

        pieces, columns = [], [c.split()[0] for c in PIECE.split(", ")]
        for piece in fill_sequences(encoded(), length, TaskContext.get().partitionId() << 32):
            pieces.append(piece)
            if len(pieces) == 20_000:
                yield pd.DataFrame(pieces, columns=columns)
                pieces = []
        yield pd.DataFrame(pieces, columns=columns)

    dealt = texts.withColumn("dealt", _dealing(limits)).select("doc_id", "text", "dealt.place", "dealt.task").repartitionById(tasks, F.col("task"))
    return dealt.sortWithinPartitions("place", "doc_id").select("doc_id", "text").mapInPandas(pack, PIECE)
