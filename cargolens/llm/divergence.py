"""Audit of how the sources of each language differ in their terms.

Each partition folds whole documents into hash stripes: for a term, in how many
documents of each source it stands and how often.  Stripes are spilled to the
shuffle when many are held, and merged by term.  A merged stripe gives the
term's share in every source, so stripes yield the distances between sources and
each source's overused terms directly.

Terms are runs of letters, where every character outside ASCII counts as one;
only A-Z are lower-cased.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.llm.common import rows_of, share_code, stored

TERM = re.compile(rb"[a-z\x80-\xff]+")
#: A term counts if this many documents of the language have it.
LEAST_DOCUMENTS = 30
#: Shares are in billionths, with this count added to every term.
SCALE, ADDED = 1_000_000_000, 5
TOP_TERMS = 50
#: Stripe entries that a task holds before it spills them, and bytes of text between looks at their number.
HELD, LOOK_EVERY = 600_000, 1 << 21
#: Shares held at once when stripes are compared.
COMPARED = 1 << 21

ENTRY = "lang string, term string, source string, documents long, count long"
FOUND = "lang string, source string, part string, item string, value long"


def fold_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries of the stripes of a partition's documents (``lang, source, text`` without nulls)."""
    documents: dict[tuple[str, str], Counter] = defaultdict(Counter)
    counts: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def spill() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            inside = documents[lang, source]
            yield rows_of(ENTRY, [lang] * len(found), [t.decode() for t in found], [source] * len(found), [inside[t] for t in found], list(found.values()))
        documents.clear()
        counts.clear()

    read = 0
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            terms = TERM.findall(text.encode().lower())
            counts[lang, source].update(terms)
            documents[lang, source].update(set(terms))
            read += len(text)
            if read >= LOOK_EVERY:
                read = 0
                if sum(map(len, counts.values())) >= HELD:
                    yield from spill()
    yield from spill()


def share_of(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(SCALE * count / total)``, exact for totals up to 9e15; ``count`` is at most ``total``."""
    result, rest = np.zeros_like(count), count
    for _ in range(3):  # three decimal places each time
        result, rest = result * 1000 + rest * 1000 // total, rest * 1000 % total
    return result + 1


def compare_stripes(stripes: pd.DataFrame, lang: str, sources: list[str], totals: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Distances between the sources over these stripes, and the terms that each source overuses most among them.

    ``totals`` are the smoothed sizes of the sources and, last, of the language.
    """
    number = {source: i for i, source in enumerate(sources)}
    sizes = [len(s) for s in stripes["sources"]]
    row, column = np.repeat(np.arange(len(stripes)), sizes), np.array([number[s] for each in stripes["sources"] for s in each], np.int64)
    count = np.zeros((len(stripes), len(sources) + 1), np.int64)
    count[row, column] = np.concatenate(list(stripes["counts"]))
    count[:, -1] = count.sum(axis=1)
    share = share_of(count + ADDED, totals)
    terms = stripes["term"].to_numpy(object)
    for i, source in enumerate(sources):
        apart = np.abs(share[:, :-1] - share[:, i:i + 1]).sum(axis=0)
        others = [j for j in range(len(sources)) if j != i]
        yield rows_of(FOUND, [lang] * len(others), [source] * len(others), ["pair"] * len(others), [sources[j] for j in others], apart[others])
        over = share[:, i] - share[:, -1]
        used = np.flatnonzero((count[:, i] > 0) & (over > 0))
        if len(used) > TOP_TERMS:
            used = used[over[used] >= np.partition(over[used], -TOP_TERMS)[-TOP_TERMS]]
        best = sorted(used, key=lambda t: (-over[t], terms[t]))[:TOP_TERMS]
        yield rows_of(FOUND, [lang] * len(best), [source] * len(best), ["term"] * len(best), [terms[t] for t in best], over[best])


def audit_sources(documents: DataFrame) -> DataFrame:
    """How far the sources of each language are apart, and the terms that each source overuses.

    Returns ``lang, source, part, item, value, rank``.  Part ``pair`` has a row
    for every other source of the language: the summed difference of their
    terms' shares, in billionths.  Part ``term`` has the ``TOP_TERMS`` terms whose
    share in the source exceeds that in the language most.  Ranks go by value,
    then by item.

    Null texts, languages and sources count as empty strings.  Repeated rows
    count as often as they stand there; other columns are ignored.  A language
    without frequent terms has pairs of distance 0, and an empty table no rows.
    The sources' sizes are broadcast: there are fewer of them than pairs in the
    result.
    """
    spark = documents.sparkSession
    share_code(spark)
    rows = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    merged = rows.mapInArrow(fold_stripes, ENTRY).groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("count").alias("count"))
    stripes = stored(
        merged.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "count")).alias("stripe"))
        .where(F.col("documents") >= LEAST_DOCUMENTS)
        .select("lang", "term", F.col("stripe.source").alias("sources"), F.col("stripe.count").alias("counts")), "stripes")

    groups = rows.select("lang", "source").distinct()
    sizes = stripes.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("s")).groupBy("lang", F.col("s.sources").alias("source")).agg(F.sum("s.counts").alias("size"))
    terms = {r["lang"]: r["count"] for r in stripes.groupBy("lang").count().collect()}
    by_lang: dict[str, dict[str, int]] = defaultdict(dict)
    for r in groups.join(sizes, ["lang", "source"], "left").collect():
        by_lang[r["lang"]][r["source"]] = r["size"] or 0
    known = spark.sparkContext.broadcast({
        lang: (list(found), np.array([*found.values(), sum(found.values())]) + ADDED * terms.get(lang, 0)) for lang, found in by_lang.items()})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, part in batch.to_pandas().groupby("lang"):
                sources, totals = known.value[lang]
                step = max(1, COMPARED // len(totals))
                for at in range(0, len(part), step):
                    yield from compare_stripes(part.iloc[at:at + step], lang, sources, totals)

    names = spark.createDataFrame([(lang, s) for lang, found in by_lang.items() for s in found], "lang string, source string")
    pairs = names.join(names.withColumnRenamed("source", "item"), "lang").where("source != item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    found = stripes.mapInArrow(compare, FOUND).unionByName(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return found.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))
