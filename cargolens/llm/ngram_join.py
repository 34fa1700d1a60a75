"""Similarity join of documents on their sets of word n-grams (Jaccard).

Rare-first prefix filtering: in one global order, rarest n-grams first, two
sets as alike as asked for share an n-gram among the first few of each.  N-grams
that a single set holds come first and can't be shared, so most documents drop
out at once.

1. Batches of documents ask the corpus how many sets hold each n-gram.  Hashes
   travel as arrays, an n-gram once for each batch, however many texts have it.
2. Each batch learns its repeated n-grams and orders every set's.
3. Sets that share a prefix n-gram form groups, which hold every possible link.
4. Groups are cut into blocks of bounded size, and each pair of blocks is
   compared in one task.  Length, positional and suffix filters leave few pairs,
   and each of these is verified once.  Links are counted, never stored.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.llm.common import by_size, share_code, shuffle_width, stored
from cargolens.llm.components import connected_components
from cargolens.llm.hashing import distinct_sets, shingle_hashes, word_hashes

WIDTH = 5
LEAST = Fraction(3, 4)
#: Characters in a batch, sets in a block, and cells by which suffixes are compared.
BATCH, BLOCK, CELLS = 1 << 22, 1_024, 16

MESSAGE = "part int, batch long, grams binary, holders binary, note binary"
SETS = "doc_id long, n_shingles long, set binary, grams binary, prefix array<long>, before int"


def _ask(batch: int, ids: np.ndarray, texts: list, parts: int) -> Iterator[tuple]:
    """Messages of a batch: its n-grams for each part of the hash range, and a note for itself."""
    hashes, owners = shingle_hashes(*word_hashes(texts), WIDTH)
    grams, bounds = distinct_sets(hashes, owners, len(texts))
    digests = [blake2b(grams[a:b], digest_size=16).digest() if b > a else None for a, b in zip(bounds[:-1], bounds[1:])]
    first: dict[bytes, int] = {}  # the document with the smallest id stands for its equals
    for i in np.argsort(ids, kind="stable"):
        if digests[i] is not None:
            first.setdefault(digests[i], int(i))
    chosen = np.zeros(len(texts), bool)
    chosen[list(first.values())] = True
    holders = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(bounds))
    grams, holders = grams[chosen[holders]], holders[chosen[holders]]
    keys = ((grams >> np.uint64(32)) % np.uint64(parts) << np.uint64(32)) | (grams & np.uint64(0xFFFFFFFF))
    order = np.argsort(keys, kind="stable")
    keys, holders = keys[order], holders[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(starts, len(keys))).astype(np.int32)
    shared = np.repeat(counts > 1, counts)
    note = ids, np.diff(bounds), digests, chosen, keys[shared], holders[shared]
    single = np.where(counts == 1, holders[starts], -counts).astype(np.int32)
    asked = keys[starts]
    edges = np.searchsorted(asked, np.arange(parts + 1, dtype=np.uint64) << np.uint64(32))
    for part, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        if b > a:
            yield part, batch, asked[a:b].astype(np.uint32).tobytes(), single[a:b].tobytes(), None
    yield batch % parts, batch, None, None, pickle.dumps(note)


def _answer(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Tell each batch which of its n-grams other sets hold too, and how many sets do."""
    asked = []
    for frame in frames:
        notes = frame["note"].notna()
        if notes.any():
            yield frame[notes]
        asked.append(frame[~notes])
    questions = pd.concat(asked) if asked else pd.DataFrame()
    if questions.empty:
        return
    grams = [np.frombuffer(g, np.uint32) for g in questions["grams"]]
    holders = [np.frombuffer(h, np.int32) for h in questions["holders"]]
    joined, counts = np.concatenate(grams), np.concatenate([np.where(h < 0, -h, 1) for h in holders])
    order = np.argsort(joined, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(joined[order]) > 0))
    total = np.empty(len(joined), np.int64)
    total[order] = np.repeat(np.add.reduceat(counts[order], starts), np.diff(np.append(starts, len(joined))))
    at = 0
    for part, batch, gram, holder in zip(questions["part"], questions["batch"], grams, holders):
        held = total[at:at + len(gram)]
        at += len(gram)
        told = held > 1
        if told.any():
            keys = gram[told].astype(np.uint64) | (np.uint64(part) << np.uint64(32))
            yield pd.DataFrame({"part": [part], "batch": [batch], "grams": [keys.tobytes()],
                                "holders": [np.stack([holder[told], np.minimum(held[told], 2**31 - 1)]).astype(np.int32).tobytes()], "note": [None]})


def _order(frame: pd.DataFrame) -> pd.DataFrame:
    """A batch's documents with their sizes; possible partners also with their repeated n-grams, rarest first."""
    ids, sizes, digests, chosen, shared_keys, shared_holders = pickle.loads(frame.loc[frame["note"].notna(), "note"].iloc[0])
    told = frame[frame["note"].isna()]
    keys = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(g, np.uint64) for g in told["grams"])])
    holders, counts = np.concatenate([np.zeros((2, 0), np.int32), *(np.frombuffer(h, np.int32).reshape(2, -1) for h in told["holders"])], axis=1)
    several = holders < 0
    begin, end = (np.searchsorted(shared_keys, keys[several], side) for side in ("left", "right"))
    repeats = end - begin
    places = np.repeat(begin - np.cumsum(repeats) + repeats, repeats) + np.arange(repeats.sum())
    keys = np.concatenate([keys[~several], shared_keys[places]])
    counts = np.concatenate([counts[~several], np.repeat(counts[several], repeats)])
    holders = np.concatenate([holders[~several], shared_holders[places]])
    order = np.lexsort((keys, counts, holders))
    keys, bounds = keys[order], np.searchsorted(holders[order], np.arange(len(ids) + 1))
    rows = []
    for i, size in enumerate(sizes):
        least = -(-LEAST.numerator * int(size) // LEAST.denominator)
        own = keys[bounds[i]:bounds[i + 1]]
        alone = int(size) - len(own)
        if chosen[i] and len(own) >= least:
            rows.append((ids[i], size, digests[i], own.tobytes(), own[: int(size) - least + 1 - alone].astype(np.int64), alone))
        else:
            rows.append((ids[i], size, digests[i], None, None, None))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in SETS.split(", ")])


def _linked(frame: pd.DataFrame) -> pd.DataFrame:
    """Compares the sets of a block with each other, or with those of a second block.

    Returns how many documents have a set that each set links with, and each
    set's group by the smallest id.
    """
    frame = frame.sort_values(["second", "doc_id"]).reset_index(drop=True)
    asking, alone = int((~frame["second"]).sum()), frame["a"].iloc[0] == frame["b"].iloc[0]
    if len(frame) == 1 or asking == 0 or (asking == len(frame) and not alone):  # one of the two blocks may be empty
        return pd.DataFrame({"node": [], "other": [], "links": []})
    sets = [np.frombuffer(g, np.uint64) for g in frame["grams"]]
    lengths = np.array([len(s) for s in sets])
    starts = np.cumsum(lengths) - lengths
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    size, before, copies = (frame[c].to_numpy() for c in ("n_shingles", "before", "copies"))
    prefix = np.array([len(p) for p in frame["prefix"]])
    cells = np.bincount(np.repeat(np.arange(len(sets)), lengths) * CELLS + tokens % CELLS, minlength=len(sets) * CELLS).reshape(-1, CELLS)
    # The sets to compare with: those of the second block, or all of the only one.
    begin = 0 if alone else asking
    others = np.arange(begin, len(sets))
    head_starts = np.cumsum(prefix[begin:]) - prefix[begin:]
    head_place = np.arange(prefix[begin:].sum()) - np.repeat(head_starts, prefix[begin:])
    heads = tokens[np.repeat(starts[begin:], prefix[begin:]) + head_place]
    top, below = LEAST.numerator, LEAST.denominator
    label, links, place = frame["doc_id"].to_numpy().copy(), np.zeros(len(sets), np.int64), np.full(tokens.max() + 1, -1)
    for i in range(asking):
        own = tokens[starts[i]:starts[i] + lengths[i]]
        place[own[: prefix[i]]] = np.arange(prefix[i])
        # Least overlap for the union's share; then filters by length and by the places of the first common n-gram.
        need = -(-top * (size[i] + size[begin:]) // (top + below))
        met = place[heads]
        first = np.minimum.reduceat(np.where(met >= 0, head_place, len(tokens)), head_starts)
        meets = first < len(tokens)
        at = np.where(meets, met[head_starts + np.where(meets, first, 0)], 0)
        possible = np.minimum(size[i] - before[i] - at, size[begin:] - before[begin:] - first)
        place[own[: prefix[i]]] = -1
        alike = np.minimum(size[i], size[begin:]) * below >= np.maximum(size[i], size[begin:]) * top
        near = np.flatnonzero(meets & (possible >= need) & alike & (others > i))
        near = near[np.minimum(cells[i], cells[begin + near]).sum(axis=1) >= need[near]]
        if len(near) == 0:
            continue
        place[own] = 0
        if 4 * len(near) > len(others):
            overlap = np.add.reduceat(place[tokens[starts[begin]:]] == 0, starts[begin:] - starts[begin], dtype=np.int64)[near]
        else:
            overlap = np.array([np.count_nonzero(place[tokens[starts[j]:starts[j] + lengths[j]]] == 0) for j in begin + near])
        place[own] = -1
        linked = begin + near[overlap >= need[near]]
        links[i] += copies[linked].sum()
        links[linked] += copies[i]
        joined = np.unique(np.append(label[linked], label[i]))
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]
    found = pd.DataFrame({"node": frame["doc_id"], "other": label, "links": links})
    return found[links > 0]


def _links(sets: DataFrame) -> DataFrame:
    """Links among sets that may have partners: ``node, other, links``, with several rows for a set of a large group."""
    heads = sets.select("doc_id", F.explode("prefix").alias("gram"))
    least = heads.groupBy("gram").agg(F.min("doc_id").alias("other"), F.count("*").alias("n")).where("n > 1")
    met = heads.join(least, "gram").select(F.col("doc_id").alias("node"), "other")
    groups = connected_components(met)
    groups = stored(groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct()), "ngram-groups")
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    rows = groups.join(blocks, "component").select(F.col("node").alias("doc_id"), F.col("component").alias("group"), "blocks")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    # A block meets itself and every other block of its group once.
    met_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = rows.withColumn("met", met_block).select(
        "doc_id", "group", F.least("block", "met").alias("a"), F.greatest("block", "met").alias("b"), (F.col("block") > F.col("met")).alias("second"))
    return stored(sets.join(pairs, "doc_id").groupBy("group", "a", "b").applyInPandas(_linked, "node long, other long, links long"), "ngram-links")


def join_similar(documents: DataFrame) -> DataFrame:
    """Each document's set size, links and component: ``doc_id, n_shingles, n_links, component_id``.

    Two documents link when their sets of 5-word n-grams have a Jaccard
    similarity of at least 0.75.  ``n_links`` counts the other documents linked
    directly, equal ones too; ``component_id`` is the smallest ``doc_id``
    reachable by links.  A text with fewer words is one n-gram; null texts and
    texts without words have none and link with nothing.  Other columns are dropped.
    """
    spark = documents.sparkSession
    share_code(spark)
    parts = shuffle_width(spark)

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        for i, part in enumerate(by_size(frames, "text", BATCH)):
            batch = (TaskContext.get().partitionId() << 32) + i
            yield pd.DataFrame(_ask(batch, part["doc_id"].to_numpy(), list(part["text"]), parts), columns=[c.split()[0] for c in MESSAGE.split(", ")])

    asked = documents.select("doc_id", "text").mapInPandas(ask, MESSAGE).repartitionById(parts, F.col("part"))
    ordered = asked.mapInPandas(_answer, MESSAGE).groupBy("batch").applyInPandas(_order, SETS)
    found = stored(ordered, "ngram-sets")
    equal = stored(found.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "equal-sets")
    sets = found.where("grams is not null").join(equal.select(F.col("first").alias("doc_id"), "copies"), "doc_id").drop("set")
    links = _links(sets)
    components = connected_components(links.select("node", "other")).withColumnRenamed("node", "first")
    counts = links.groupBy(F.col("node").alias("first")).agg(F.sum("links").alias("links"))
    equal = equal.join(components, "first", "left").join(counts, "first", "left").select(
        "set", F.coalesce("component", "first").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return found.select("doc_id", "n_shingles", "set").join(equal, "set", "left").select(
        "doc_id", "n_shingles", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "doc_id").alias("component_id"))
