"""Backtest: replay the hourly alert check over a period against recorded usage.

Each check sees the incidents opened by earlier checks. Replaying check by
check would run one Spark job per hour; instead the whole period is one plan:

* Rule windows depend only on the UTC date of a check, so candidates (latest
  breaches) are computed once per check date, for all dates together.
* A candidate covers the checks of its day: one run of check times. Incidents
  that existed before the period suppress as time intervals; only the few
  candidates whose run meets such an interval are split into single checks.
* Replayed incidents are never handled, and a pending incident only
  suppresses its own rule and entity, so the remaining dependency between
  checks is a chain per (rule, entity): after a fire at f the next fire is
  the first check later than f + 24 h. Within a run fires are therefore
  evenly spaced, and a fold over the group's runs (at most a few per day,
  evaluated by ``aggregate`` inside the JVM) emits them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.dates import as_timestamp
from spendlens.operators import alerts as A
from spendlens.operators.rules import rule_windows


def replay_alert_history(spark: SparkSession, usage: DataFrame, rules: DataFrame, incidents: DataFrame,
                         first, last, every_hours: int = 1, pending_hours: int = 24,
                         handled_days: int = 3) -> DataFrame:
    """Incidents the hourly check would have opened between ``first`` and ``last``.

    The initial state is the incidents created before ``first``, with a
    handling later than a check treated as still pending at that check.
    """
    first_ts, last_ts = as_timestamp(first), as_timestamp(last)
    n_days = (last_ts.date() - first_ts.date()).days
    dates = [first_ts.date() + dt.timedelta(days=i) for i in range(n_days + 1)]
    windows = rule_windows(rules, check_dates=dates)
    scan = A.plan_rule_scan(windows)
    cand = (A.latest_breach(A.breaches(usage, scan))
            .withColumn("dimension", A.dimension_name(F.col("is_billing")))
            .select(*A.ALERT_KEY, "dimension", "usage_date", "cost"))

    step = int(every_hours) * 3600
    first_s = int(first_ts.replace(tzinfo=dt.timezone.utc).timestamp())
    last_s = int(last_ts.replace(tzinfo=dt.timezone.utc).timestamp())

    def on_grid(seconds, up: bool):
        """The check time at or after (``up``) or at or before a moment, as epoch seconds."""
        k = (seconds - F.lit(first_s)) / F.lit(step)
        k = F.ceil(k) if up else F.floor(k)
        return F.lit(first_s) + k.cast("long") * F.lit(step)

    def ts(seconds):
        return F.timestamp_seconds(seconds).cast("timestamp_ntz")

    def secs(col):
        return F.unix_seconds(col.cast("timestamp"))

    # Each candidate covers the checks of its UTC day: one run of check times.
    day_start = secs(F.col("check_date").cast("timestamp_ntz"))
    runs = cand.select(
        *A.ALERT_KEY, "dimension", "usage_date", "cost",
        F.greatest(on_grid(day_start, True), F.lit(first_s)).alias("_a"),
        F.least(on_grid(day_start + F.lit(86399), False), F.lit(last_s)).alias("_b"),
    ).where(F.col("_a") <= F.col("_b"))

    # Suppression by the incidents that existed before the first check, as intervals
    # of check moments [lo, hi]. A pending incident suppresses its own rule and
    # entity for 24 h while it is pending (a later handling ends that early); a
    # handling suppresses the project, under any rule, for 3 days after it.
    initial = incidents.where(F.col("created_at") < F.lit(first_ts).cast("timestamp_ntz"))
    created, handled_at = secs(F.col("created_at")), secs(F.col("handled_at"))
    pending_hi = F.when(F.col("status") == "pending", created + F.lit(pending_hours * 3600)).when(
        (F.col("status") == "handled") & F.col("handled_at").isNotNull(),
        F.least(created + F.lit(pending_hours * 3600), handled_at - F.lit(1)))
    pend = (A.incident_keys(initial).where(F.col("status").isin("pending", "handled"))
            .select("alert_config_id", "dimension", "entity_id",
                    F.lit(None).cast("long").alias("_lo"), pending_hi.alias("_hi"))
            .where(F.col("_hi").isNotNull()))
    handled = (initial.where((F.col("status") == "handled") & F.col("project_id").isNotNull()
                             & F.col("handled_at").isNotNull())
               .select(F.col("project_id").alias("entity_id"), F.lit("project").alias("dimension"),
                       handled_at.alias("_lo"), (handled_at + F.lit(handled_days * 86400)).alias("_hi")))

    suppressions = ((pend, ["alert_config_id", "dimension", "entity_id"]), (handled, ["dimension", "entity_id"]))

    def meets(left, intervals, keys, lo_col, hi_col):
        """Same keys, and the interval [lo, hi] meets the left side's [lo_col, hi_col]."""
        cond = F.coalesce(intervals["_lo"], F.lit(-(2 ** 62))) <= left[hi_col]
        cond = cond & (intervals["_hi"] >= left[lo_col])
        for k in keys:
            cond = cond & (left[k] == intervals[k])
        return cond

    touched = None
    for intervals, keys in suppressions:
        hit = runs.join(intervals, meets(runs, intervals, keys, "_a", "_b"), "left_semi").select(*A.ALERT_KEY)
        touched = hit if touched is None else touched.unionByName(hit)
    touched = touched.distinct()
    clean = runs.join(touched, A.ALERT_KEY, "left_anti")

    # The few candidates that meet a suppression interval are checked hour by hour;
    # each eligible hour becomes a run of its own.
    hourly = (runs.join(touched, A.ALERT_KEY, "left_semi")
              .select("*", F.explode(F.sequence(F.col("_a"), F.col("_b"), F.lit(step))).alias("_t")))
    for intervals, keys in suppressions:
        hourly = hourly.join(intervals, meets(hourly, intervals, keys, "_t", "_t"), "left_anti")
    hourly = hourly.withColumn("_a", F.col("_t")).withColumn("_b", F.col("_t")).drop("_t")

    every = runs.select(*A.ALERT_KEY, "usage_date", "cost", "_a", "_b")
    all_runs = clean.select(every.columns).unionByName(hourly.select(every.columns))

    # A fire suppresses the same rule and entity while the new incident is at most
    # pending_hours old, so after a fire at f the next can come at the first check
    # strictly later than f + pending_hours: fires within a run are evenly spaced.
    gap = (pending_hours * 3600 // step + 1) * step
    item = F.struct("_a", "_b", "usage_date", "cost")
    grouped = (all_runs.groupBy("alert_config_id", "entity_id")
               .agg(F.array_sort(F.collect_list(item)).alias("_runs")))
    fire_type = "array<struct<t:bigint,usage_date:date,cost:decimal(18,2)>>"
    start = F.struct(F.lit(None).cast("long").alias("last"), F.array().cast(fire_type).alias("fired"))

    def step_fn(acc, run):
        allowed = F.when(acc["last"].isNull(), run["_a"]).otherwise(
            F.greatest(run["_a"], acc["last"] + F.lit(gap)))
        times = F.when(allowed <= run["_b"], F.sequence(allowed, run["_b"], F.lit(gap))).otherwise(
            F.array().cast("array<bigint>"))
        fires = F.transform(times, lambda t: F.struct(t.alias("t"), run["usage_date"].alias("usage_date"),
                                                     run["cost"].alias("cost")))
        return F.struct(F.coalesce(F.try_element_at(times, F.lit(-1)), acc["last"]).alias("last"),
                        F.concat(acc["fired"], fires).alias("fired"))

    fired = grouped.select("alert_config_id", "entity_id",
                           F.explode(F.aggregate("_runs", start, step_fn)["fired"]).alias("f"))
    return fired.select(ts(F.col("f.t")).cast("timestamp").alias("check_time"), "alert_config_id",
                        "entity_id", "f.usage_date", "f.cost")
