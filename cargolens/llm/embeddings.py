"""Near-duplicate embeddings: spherical k-means cells, then blocked cosine products within cells.

Vectors of a label are assigned to the cell of the centroid they are most
alike.  A vector near a border also visits the cells across it, so links over
borders are found.  Cells are compared in blocks of bounded size: each pair of
blocks is one matrix product in a task, which returns a count of links and a
group label for each vector, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.llm.common import share_code, stored
from cargolens.llm.components import connected_components

#: Vectors for which a label gets another cell, and the most vectors that centroids are fitted to.
CELL, FIT_SAMPLE = 4_000, 20_000
#: Added for rounding to the distance from a border within which a vector also visits the cell across it.
MARGIN = 1e-6
BLOCK = 4_096


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """The vectors in double precision with length 1."""
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # no overflow or underflow in the squares
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def fit_centroids(rows: np.ndarray, cells: int, rounds: int = 10, seed: int = 5) -> np.ndarray:
    """Spherical k-means: unit centroids by cosine, from rows of length 1."""
    cells = max(1, min(cells, len(rows)))
    centroids = rows[np.random.default_rng(seed).choice(len(rows), cells, replace=False)]
    for _ in range(rounds):
        nearest = (rows @ centroids.T).argmax(axis=1)
        for c in range(cells):
            total = rows[nearest == c].sum(axis=0)
            size = np.linalg.norm(total)
            if size > 0:
                centroids[c] = total / size
    return centroids


def _cells(rows: np.ndarray, centroids: np.ndarray, border: float) -> list[list[int]]:
    """Each row's own cell and then those it visits."""
    alike = rows @ centroids.T
    own = alike.argmax(axis=1)
    gaps = np.linalg.norm(centroids[own][:, None, :] - centroids[None, :, :], axis=2) if len(centroids) > 1 else np.ones_like(alike)
    near = (alike[np.arange(len(rows)), own][:, None] - alike) <= border * np.maximum(gaps, 1e-12)
    return [[int(o), *(int(c) for c in np.flatnonzero(n) if c != o)] for o, n in zip(own, near)]


def _group(own_ids: np.ndarray, ids: np.ndarray, own: np.ndarray, rows: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links of each own row to other rows, and the smallest id that own rows and rows reach among themselves."""
    links = np.zeros(len(own), np.int64)
    own_label, label = own_ids.copy(), ids.copy()
    changed, first = True, True
    while changed:
        changed = False
        for at in range(0, len(own), 512):
            part = slice(at, at + 512)
            linked = own[part] @ rows.T >= least
            if first:
                links[part] = (linked & (own_ids[part][:, None] != ids[None, :])).sum(axis=1)
            i, j = np.nonzero(linked)
            for _ in range(2):
                before = own_label[part].copy(), label.copy()
                np.minimum.at(own_label[part], i, label[j])
                np.minimum.at(label, j, own_label[part][i])
                changed |= bool((before[0] != own_label[part]).any() or (before[1] != label).any())
        first = False
    return links, own_label, label


def _valid(column: str):
    values = F.col(column)
    return values.isNotNull() & F.exists(values, lambda x: x != 0) & F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))


def link_embeddings(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Links among vectors of a label: ``vec_id, n_links, component_id, kept``, a row for each vector.

    Two vectors link when their labels are equal and not null and their cosine
    in double precision is at least ``least``.  ``n_links`` counts the others
    linked directly, ``component_id`` is the smallest id reachable and ``kept``
    marks that vector.  Vectors that are null, zero, empty or hold null or
    non-finite components link with nothing.  Rows with one id count as one
    vector, and vectors of different lengths don't link.
    """
    spark = vectors.sparkSession
    share_code(spark)
    usable = vectors.where(F.col("label").isNotNull() & _valid("embedding")).select(
        "vec_id", F.struct("label", F.size("embedding").alias("width")).alias("set"), "embedding")
    sizes = stored(usable.groupBy("set").count(), "label-sizes")
    total = sizes.agg(F.sum("count")).first()[0] or 0
    drawn = usable.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, FIT_SAMPLE / max(total, 1))))
    fitted = drawn.join(sizes, "set").select(F.col("set.label").alias("label"), F.col("set.width").alias("width"), "count", "embedding").toPandas()
    centroids = {(label, width): fit_centroids(unit_rows(part["embedding"]), -(-int(part["count"].iloc[0]) // CELL))
                 for (label, width), part in fitted.groupby(["label", "width"])}
    shared = spark.sparkContext.broadcast(centroids)
    # Linked vectors are at most so far apart, so each visits the other's cell.
    border = float(np.sqrt(max(0.0, 2 - 2 * least))) + MARGIN

    @F.pandas_udf("array<int>")
    def cells(sets: pd.DataFrame, rows: pd.Series) -> pd.Series:
        found = pd.Series([[0]] * len(rows), dtype=object)
        for key, places in sets.groupby(["label", "width"]).indices.items():
            if key in shared.value and len(shared.value[key]) > 1:
                for i, value in zip(places, _cells(unit_rows(rows.iloc[places]), shared.value[key], border)):
                    found.iat[i] = value
        return found

    placed = stored(usable.withColumn("cells", cells("set", "embedding")), "cells")
    crowd = placed.select("set", F.explode("cells").alias("cell")).groupBy("set", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    rows = placed.select("vec_id", "set", "embedding", F.posexplode("cells").alias("visit", "cell")).join(crowd, ["set", "cell"])
    rows = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    # Own rows of each block meet all blocks of the cell: one group for each pair of blocks.
    as_own = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(F.col("block").alias("a"), b.alias("b"), F.lit(True).alias("own")))
    as_other = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda a: F.struct(a.alias("a"), F.col("block").alias("b"), F.lit(False).alias("own")))
    roles = F.when(F.col("visit") == 0, F.concat(as_own, as_other)).otherwise(as_other)
    dealt = rows.withColumn("role", F.explode(roles)).select("vec_id", "embedding", "set", "cell", "role.*")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        own, other = frame[frame["own"]].drop_duplicates("vec_id"), frame[~frame["own"]].drop_duplicates("vec_id")
        if own.empty or other.empty:
            return pd.DataFrame({"vec_id": [], "links": [], "label": []})
        a, b = own["vec_id"].to_numpy(), other["vec_id"].to_numpy()
        links, own_label, label = _group(a, b, unit_rows(own["embedding"]), unit_rows(other["embedding"]), least)
        told = label != b
        return pd.DataFrame({"vec_id": np.concatenate([a, b[told]]), "links": np.concatenate([links, np.zeros(told.sum(), np.int64)]),
                             "label": np.concatenate([own_label, label[told]])})

    found = stored(dealt.groupBy("set", "cell", "a", "b").applyInPandas(compare, "vec_id long, links long, label long"), "vector-links")
    components = connected_components(found.select(F.col("vec_id").alias("node"), F.col("label").alias("other")))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    component = F.coalesce("component", "vec_id")
    return (vectors.select("vec_id").distinct().join(counts, "vec_id", "left").join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")))
