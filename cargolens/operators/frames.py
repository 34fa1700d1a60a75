"""Small DataFrame combinators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Combine single-row frames (global aggregates) into one row.

    The rows are unioned with the other frames' columns left null and folded
    by one global aggregate taking each column's non-null value, so no join
    is planned.  Every frame must have exactly one row and distinct columns.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    cols = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])
