"""Expression helpers: exact rounding, ratios, bands and ordering keys.

Ratios are computed on integers so that rounding is exact and half away from
zero: for an integer numerator ``n`` and a positive denominator ``d`` the
rounded value in units of ``10**-scale`` is
``sign(n) * ((2 * 10**scale * |n| + d) div (2 * d))``.  Doubles never enter a
rounded output, so 3.125 always becomes 3.13.
"""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal
from typing import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargolens.config import SEVERITY_ORDER, RiskBands


LARGEST_VALUE = 10**15


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a, b) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", _col(a), _col(b))


def exact_ratio(num, den, scale: int = 2, precision: int = 10, unit_scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals.

    ``num`` and ``den`` are integral columns; ``num`` is in units of
    ``10**-unit_scale`` (for example hundredths of a ``decimal(10, 2)`` sum).
    The result is ``decimal(precision, scale)``, null when ``den`` is null or 0
    and when it has too many digits for that type.
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    shift = scale - unit_scale
    big_n = F.abs(n) * F.lit(10 ** max(shift, 0))
    big_d = d * F.lit(10 ** max(-shift, 0))
    magnitude = int_div(big_n * F.lit(2) + big_d, big_d * F.lit(2))
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    unit = F.lit(Decimal(1).scaleb(-scale))
    value = (signed.cast("decimal(38,0)") * unit).try_cast(f"decimal({precision},{scale})")
    return F.when(d.isNull() | (d == 0), F.lit(None).cast(f"decimal({precision},{scale})")).otherwise(value)


def percent(part, whole, precision: int = 5) -> Column:
    """``100 * part / whole`` as ``decimal(precision, 2)``, exact half-away rounding."""
    return exact_ratio(_col(part).cast("long") * F.lit(100), whole, 2, precision)


def rounded_mean(total, count, precision: int = 10) -> Column:
    """Mean of integers from their sum and count, as ``decimal(precision, 2)``."""
    return exact_ratio(total, count, 2, precision)


def rounded_mean_decimal(total_hundredths, count, precision: int = 10) -> Column:
    """Mean of ``decimal(_, 2)`` values from the sum of their hundredths; null where the sum has more than 18 digits."""
    return exact_ratio(_col(total_hundredths).try_cast("decimal(18,0)"), count, 2, precision, unit_scale=2)


def hundredths(c) -> Column:
    """A number in hundredths as a long (for exact sums).

    Exact for ``decimal(_, 2)`` values; a double is rounded to the nearest
    hundredth first, so 642.81 (stored as 642.80999...) counts as 64281.
    Values of a quadrillion or more count as that, so that one absurd value
    makes a mean null instead of stopping the query.
    """
    value = _col(c)
    bounded = F.when(value > LARGEST_VALUE, LARGEST_VALUE).when(value < -LARGEST_VALUE, -LARGEST_VALUE).otherwise(value)
    return F.round(bounded * F.lit(100)).cast("long")


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true; 0 over no rows."""
    return F.count_if(cond)


def format_2dp(c) -> Column:
    """Print a number with exactly two decimals (decimal input rounds half up)."""
    return _col(c).cast("decimal(38,2)").cast("string")


def band(value, rules: Sequence[tuple], otherwise: str | None, inclusive: bool = False) -> Column:
    """Map a number to the first label whose threshold it passes.

    ``rules`` is a list of ``(threshold, label)`` from the highest threshold
    down; a value passes when it is above (or, if ``inclusive``, at least) the
    threshold.  Null values fall through to ``otherwise``.
    """
    v = _col(value)
    expr = None
    for threshold, label in rules:
        cond = v >= F.lit(threshold) if inclusive else v > F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def risk_level(score, bands: RiskBands = RiskBands()) -> Column:
    """Risk level of a score: Critical, High, Medium or Low (null gives Low)."""
    return band(score, [(bands.critical_min, "Critical"), (bands.high_min, "High"),
                        (bands.medium_min, "Medium")], "Low", inclusive=True)


def severity_rank(c, order: Iterable[str] = SEVERITY_ORDER) -> Column:
    """Sort key putting Critical, High, Medium first and everything else after."""
    v = _col(c)
    order = list(order)
    expr = None
    for i, label in enumerate(order):
        expr = F.when(v == F.lit(label), F.lit(i)) if expr is None else expr.when(v == F.lit(label), F.lit(i))
    return expr.otherwise(F.lit(len(order)))


def to_utc(value) -> datetime:
    """Normalise an instant given as a datetime or ISO-8601 text to aware UTC.

    A value without a zone is taken as UTC, so a literal built from it does
    not depend on the time zone of the Python process.
    """
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def instant(value) -> Column:
    """A timestamp literal for an instant (see :func:`to_utc`); a column stays as it is."""
    if isinstance(value, Column):
        return value
    return F.lit(to_utc(value)).cast("timestamp")
