"""Time-window predicates shared by the operators.

Every window takes its reference instant ``as_of`` as an argument; no
operator reads the clock, so results are reproducible and replayable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargolens.functions.exprs import instant


def trailing_window(ts: str, as_of, hours: float = 24) -> Column:
    """``ts > as_of - hours``: strict lower bound and no upper bound."""
    seconds = int(round(hours * 3600))
    return F.col(ts) > instant(as_of) - F.expr(f"INTERVAL {seconds} SECONDS")


def between_instants(ts: str, start=None, end=None) -> Column:
    """``start <= ts <= end`` (either bound optional); null times never pass."""
    cond = F.col(ts).isNotNull()
    if start is not None:
        cond = cond & (F.col(ts) >= instant(start))
    if end is not None:
        cond = cond & (F.col(ts) <= instant(end))
    return cond
