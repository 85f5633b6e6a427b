"""Money as exact decimals and its display text.

Line-item costs have up to six decimals; they are summed as exact
``decimal(38,6)`` and rounded half up to cents once, after summing. Display
strings never use thousands separators: ``$1200.00``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.sources.schemas import EXACT, MONEY, RATIO


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: Column | str) -> Column:
    """A cost as an exact six-decimal value."""
    return _col(c).cast(EXACT)


def cents(c: Column | str) -> Column:
    """Rounded half up to two decimals, as ``decimal(18,2)``."""
    return F.round(_col(c).cast(EXACT), 2).cast(MONEY)


def as_ratio(c: Column | str) -> Column:
    """A stored ratio (0.5 = 50 %) as an exact decimal."""
    return _col(c).cast(RATIO)


def money_text(c: Column | str) -> Column:
    """``$`` and the amount with exactly two decimals: ``$1200.00``."""
    return F.concat(F.lit("$"), cents(c).cast("string"))


def ratio_text(c: Column | str, scale: int = 1) -> Column:
    """A ratio as a percentage rounded half up: 0.5 → ``50.0%``."""
    pct = F.round(as_ratio(c) * F.lit(100), scale)
    return F.concat(pct.cast(f"decimal(20,{scale})").cast("string"), F.lit("%"))


def half_up_quotient(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero, for ``long`` num and positive ``long`` den."""
    return F.signum(num).cast("long") * F.call_function("div", F.abs(num) * 2 + den, den * 2)


def growth_text(cost: Column | str, history: Column | str) -> Column:
    """Signed growth of ``cost`` over ``history``: ``+60.00%``.

    Computed exactly from whole cents and rounded half up to two decimals
    (a rounded decimal quotient rounded again could go wrong on near-ties).
    """
    diff = cents_long(cost) - cents_long(history)
    hundredths = half_up_quotient(F.abs(diff) * 10000, cents_long(history))
    pct = (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(20,2)").cast("string")
    sign = F.when(diff < 0, F.lit("-")).otherwise(F.lit("+"))
    return F.when(cents_long(history) > 0, F.concat(sign, pct, F.lit("%")))


def rule_threshold_text(is_relative: Column, threshold: Column | str,
                        percentage: Column | str) -> Column:
    """A rule's threshold as printed on cards: ``50.0%`` or ``$100.00``."""
    return F.when(is_relative, ratio_text(percentage, 1)).otherwise(money_text(threshold))


def cents_long(c: Column | str) -> Column:
    """A cost in whole cents as a ``long`` (rounded half up), for fast exact sums.

    Long sums stay in fixed-width aggregation buffers; decimal sums above 18
    digits of precision fall back to big-decimal arithmetic.
    """
    return (F.round(_col(c).cast(EXACT), 2) * F.lit(100)).cast("long")


def from_cents(c: Column | str) -> Column:
    """Whole cents back to ``decimal(18,2)``, exactly."""
    return (_col(c).cast("decimal(20,0)") / F.lit(100)).cast(MONEY)
