"""Mixing sources to target weights by repeating or thinning their documents.

Every source gets a share of all words by its weight, at most ``MOST_REPEATS``
times its own size; what it can't take is shared again among the others.  The
ratio of target and size is the source's repetition rate: each document is
taken floor(rate) times, and once more when its hashed number lies below the
fraction.  Each source uses the seed, of a few, whose draws come nearest to its
target, so that it is met also by few documents of very different sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.llm.common import WORD, stored

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
#: Seeds of the draws that are tried for each source.
SEEDS = 32


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def in_order(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Number the rows from 0 by ``column``, nulls last, without gathering them in one task.

    Rows are sorted in ranges; only the ranges' counts are summed in one place.
    """
    order = F.col(column).asc_nulls_last()
    placed = stored(rows.repartitionByRange(order).sortWithinPartitions(order).withColumn("_at", F.monotonically_increasing_id()), "in-order")
    part = F.shiftright("_at", 33)
    counts = placed.groupBy(part.alias("_part")).count()
    before = counts.select("_part", (F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias("_before"))
    return (placed.withColumn("_part", part).join(before, "_part")
            .withColumn(name, F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))).drop("_at", "_part", "_before"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Each source's size, target and repetition rate from rows of ``source`` and ``size``."""
    totals = in_order(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source", "place")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    totals = stored(totals.withColumn("weight", weight), "source-sizes")
    most = F.col("source_size") * MOST_REPEATS
    total = totals.agg(F.sum("source_size")).first()[0] or 0
    share, before = 0.0, -1.0  # words for a weight of 1; it only rises, as full sources drop out
    while share > before:
        full = most <= share * F.col("weight")
        row = totals.agg(F.sum(F.when(full, most).otherwise(0)).alias("given"), F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        before, share = share, (total - row["given"]) / row["weight"] if row["weight"] else share
    target = F.least(most.cast("double"), F.col("weight") * share)
    return totals.select("source", "source_size", target.alias("target"),
                         F.when(F.col("source_size") > 0, F.least(F.lit(float(MOST_REPEATS)), target / F.col("source_size"))).otherwise(0.0).alias("rate"))


def _draw(seed: Column) -> Column:
    """The document's reproducible number in [0, 1) under a seed."""
    return F.pmod(F.xxhash64("doc_id", seed), F.lit(1 << 53)) / float(1 << 53)


def _seeded(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """``targets`` with the seed, of ``SEEDS`` tried, whose draws bring each source nearest to its target."""
    fraction = F.col("rate") - F.floor("rate")
    joined = sizes.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
    seeds = range(seed, seed + SEEDS)
    drawn = joined.groupBy("t.source").agg(*(F.sum(F.when(_draw(F.lit(s)) < fraction, F.col("size")).otherwise(0)).alias(f"words_{s}") for s in seeds))
    missing = F.col("target") - F.floor("rate") * F.col("source_size")
    best = F.array_min(F.array(*(F.struct(F.abs(F.col(f"words_{s}") - missing).alias("off"), F.lit(s).alias("seed")) for s in seeds)))
    return (targets.alias("t").join(drawn.alias("d"), F.col("t.source").eqNullSafe(F.col("d.source")))
            .select("t.*", best["seed"].alias("seed")))


def mix_sources(documents: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 8) -> DataFrame:
    """``documents`` with ``size, source_size, target, taken, copies``.

    ``copies`` says how often the mix takes the document and ``taken`` how many
    words that is.  Sources get ``weights`` in code point order, repeating; the
    null source comes last.  Texts that are null or have no words count 0.
    Repeated rows are taken alike.  A column of ``documents`` with the name of
    a new one is replaced.
    """
    rows = documents.drop("size", "source_size", "target", "taken", "copies", "rate", "seed").withColumn("size", word_count(F.col("text")))
    sizes = stored(rows.select("doc_id", "source", "size"), "document-sizes")
    plan = stored(_seeded(sizes, stored(source_targets(sizes, weights), "source-targets"), seed), "source-plan")
    copies = (F.floor("rate") + (_draw(F.col("seed")) < F.col("rate") - F.floor("rate")).cast("long")).cast("long")
    plan = plan.withColumnRenamed("source", "_source")
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("_source")), "left").withColumn("copies", copies)
            .withColumn("taken", F.col("copies") * F.col("size")).drop("_source", "rate", "seed"))


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """One row for each copy that the mix takes."""
    return mixed.where("copies > 0").withColumn("_copy", F.explode(F.expr("sequence(1L, copies)"))).drop("_copy")
