"""Alert rules: form defaults, validation, check windows and table changes.

A rule is an account rule only when ``dimension`` is exactly ``billing`` and a
growth rule only when ``alert_type`` is exactly ``relative``; anything else,
NULL included, is a threshold rule on projects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import as_date, utc_date
from spendlens.functions.money import as_ratio, exact
from spendlens.functions.rules import comparison_days, is_billing_rule, is_relative_rule, window_day_count

# Days that a custom comparison window has when the form gives none.
CUSTOM_DAYS = 3

# Validation checks in the order they are applied; the first failure is reported.
VALIDATION_ERRORS = [
    "dimension", "alert_type", "comparison_window_missing", "comparison_window",
    "threshold_percentage_missing", "threshold_percentage", "threshold",
]


def normalize_rules(rules: DataFrame) -> DataFrame:
    """Apply the rule form's defaults to submitted rules.

    ``threshold_percentage`` arrives as a percent. Only the target list of the
    rule's own dimension is kept, and only when non-empty. Growth rules get
    threshold 0 and percent / 100 (NULL for a NULL or 0 percent); other rules
    lose window and percentage. Where submissions have ``custom_comparison_days``,
    the window ``custom`` becomes that number of days, or 3 when it is NULL or 0.
    """
    rel = F.coalesce(F.col("alert_type") == "relative", F.lit(False))
    pct, window = F.col("threshold_percentage"), F.col("comparison_window")
    if "custom_comparison_days" in rules.columns:
        days = F.coalesce(F.nullif("custom_comparison_days", F.lit(0)), F.lit(CUSTOM_DAYS))
        window = F.when(window == "custom", days.cast("string")).otherwise(window)
    return rules.withColumns({
        "project_ids": F.when((F.col("dimension") == "project") & (F.size("project_ids") > 0),
                              F.col("project_ids")),
        "billing_account_ids": F.when((F.col("dimension") == "billing")
                                      & (F.size("billing_account_ids") > 0),
                                      F.col("billing_account_ids")),
        "threshold": F.when(rel, F.lit(0.0)).otherwise(F.col("threshold")),
        "comparison_window": F.when(rel, window),
        "threshold_percentage": F.when(rel & pct.isNotNull() & (pct != 0), pct / F.lit(100.0)),
    })


def validate_rules(rules: DataFrame, strict: bool = True) -> DataFrame:
    """Adds ``error``, the first failing check (NULL when valid), and ``valid``.

    Checks: dimension is project or billing; type is absolute or relative;
    growth rules need a window, of ``week`` or ``month``, and a ratio > 0;
    threshold rules need a threshold > 0. Comparisons are case-sensitive.
    ``strict=False`` also accepts a day-count window of 1 to 365, which the
    evaluation supports. Rejected rules are kept, with their reason.
    """
    dim, typ = F.col("dimension"), F.col("alert_type")
    win, pct = F.col("comparison_window"), F.col("threshold_percentage")
    rel = F.coalesce(typ == "relative", F.lit(False))
    known_window = win.isin("week", "month")
    if not strict:
        n = window_day_count(win)
        known_window = known_window | F.coalesce(n.between(1, 365), F.lit(False))
    err = (F.when(~F.coalesce(dim.isin("project", "billing"), F.lit(False)), F.lit("dimension"))
           .when(~F.coalesce(typ.isin("absolute", "relative"), F.lit(False)), F.lit("alert_type"))
           .when(rel & (win.isNull() | (win == "")), F.lit("comparison_window_missing"))
           .when(rel & ~known_window, F.lit("comparison_window"))
           .when(rel & pct.isNull(), F.lit("threshold_percentage_missing"))
           .when(rel & ~(pct > 0), F.lit("threshold_percentage"))
           .when(~rel & ~F.coalesce(F.col("threshold") > 0, F.lit(False)), F.lit("threshold")))
    return rules.withColumn("error", err).withColumn("valid", F.col("error").isNull())


def rule_windows(rules: DataFrame, as_of=None, check_dates=None) -> DataFrame:
    """The days each active rule checks and the earliest day it reads.

    For a check on UTC date ``today``: ``n`` = ``time_range_days`` (1 when NULL
    or 0), ``end_date`` = today − 1, ``start_date`` = today − n (after
    ``end_date`` when n is negative: an empty window). Growth rules compare with
    ``lag_days`` earlier and so read from ``scan_start`` = start − lag.

    ``check_dates`` evaluates several check dates in one plan (a backtest);
    every output row carries its ``check_date``.
    """
    dates = [as_date(d) for d in check_dates] if check_dates is not None else [utc_date(as_of)]
    rel = is_relative_rule("alert_type")
    billing = is_billing_rule("dimension")
    n = F.when(F.col("time_range_days").isNull() | (F.col("time_range_days") == 0),
               F.lit(1)).otherwise(F.col("time_range_days"))
    active = rules.where(F.col("is_active") == F.lit(True))
    check = F.explode(F.array(*[F.lit(d) for d in dates])) if len(dates) > 1 else F.lit(dates[0])
    w = active.select("*", check.alias("check_date"))
    lag = F.when(rel, comparison_days("comparison_window"))
    start = F.date_sub(F.col("check_date"), n)
    return w.select(
        F.col("id").alias("alert_config_id"),
        "check_date",
        F.lit(min(dates)).alias("first_check"),
        F.lit(max(dates)).alias("last_check"),
        "alert_name", "dimension", "alert_type", "service_description",
        "threshold", "threshold_percentage", "comparison_window",
        "email", "webhook_url",
        billing.alias("is_billing"),
        rel.alias("is_relative"),
        F.when(billing, F.col("billing_account_ids")).otherwise(F.col("project_ids")).alias("targets"),
        exact("threshold").alias("threshold_dec"),
        as_ratio("threshold_percentage").alias("ratio_dec"),
        start.alias("start_date"),
        F.date_sub(F.col("check_date"), 1).alias("end_date"),
        lag.cast("int").alias("lag_days"),
        F.when(rel, F.date_sub(start, lag)).otherwise(start).alias("scan_start"),
    )


def upsert_rules(rules: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert or fully replace rules, accepting only changes that validate.

    Returns ``(next_rules, rejected)``; rejected changes carry ``error`` and
    leave the stored rule untouched.
    """
    checked = validate_rules(changes)
    accepted = checked.where("valid").select(rules.columns)
    rejected = checked.where(~F.col("valid"))
    kept = rules.join(accepted.select("id"), "id", "left_anti")
    return kept.unionByName(accepted), rejected


def delete_rules(rules: DataFrame, incidents: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete rules by id and, in cascade, every incident they raised.

    ``ids`` has one column ``id``. An id with no rule still removes its
    incidents. Returns ``(next_rules, next_incidents)``.
    """
    ids = ids.select(F.col("id").cast("int").alias("id")).distinct()
    next_rules = rules.join(ids, "id", "left_anti")
    next_incidents = incidents.join(ids.withColumnRenamed("id", "alert_config_id"),
                                    "alert_config_id", "left_anti")
    return next_rules, next_incidents
