"""Expressions over alert-rule columns: window lengths and their labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal integer with optional surrounding white space.
_DAY_COUNT = r"^\s*[+-]?[0-9]+\s*$"

# Labels printed on cards for a comparison window: week, month, N days, other.
WINDOW_LABELS = {
    "week": "同比上周",
    "month": "同比上月",
    "days": "环比前 {n} 天",
    "other": "环比",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_day_count(window: Column | str) -> Column:
    """The integer value of a day-count window string, else NULL."""
    w = _col(window)
    return F.when(w.rlike(_DAY_COUNT), F.trim(w).try_cast("int"))


def comparison_days(window: Column | str) -> Column:
    """Days between a day and its history day.

    ``week`` → 7, ``month`` → 30, an integer string → its value, anything
    else (NULL, empty, ``year``, ``Week``) → 7. Case-sensitive.
    """
    w = _col(window)
    return (F.when(w == "week", F.lit(7))
            .when(w == "month", F.lit(30))
            .otherwise(F.coalesce(window_day_count(w), F.lit(7))))


def comparison_label(window: Column | str, labels: dict | None = None) -> Column:
    """Display label of a comparison window, as printed on cards."""
    labels = labels or WINDOW_LABELS
    w = _col(window)
    before, _, after = labels["days"].partition("{n}")
    n = window_day_count(w)
    return (F.when(w == "week", F.lit(labels["week"]))
            .when(w == "month", F.lit(labels["month"]))
            .when(n.isNotNull(), F.concat(F.lit(before), n.cast("string"), F.lit(after)))
            .otherwise(F.lit(labels["other"])))


def is_billing_rule(dimension: Column | str) -> Column:
    """A rule is an account rule only when its dimension is exactly ``billing``."""
    return F.coalesce(_col(dimension) == "billing", F.lit(False))


def is_relative_rule(alert_type: Column | str) -> Column:
    """A rule is a growth rule only when its type is exactly ``relative``."""
    return F.coalesce(_col(alert_type) == "relative", F.lit(False))
