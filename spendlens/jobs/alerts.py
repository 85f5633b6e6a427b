"""Alert-check jobs: rule windows, breaches, suppression and enrichment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.dates import as_timestamp, utc_date
from spendlens.jobs.common import SNAPSHOT_AS_OF, Tables
from spendlens.operators import alerts as A
from spendlens.operators import usage as U
from spendlens.operators.rules import normalize_rules, rule_windows as _rule_windows


def _windows(t: Tables, as_of):
    return _rule_windows(t.rules, as_of)


def _evaluation(t: Tables, as_of, suppress: bool = True) -> A.Evaluation:
    return A.evaluate_alerts(t.usage, _windows(t, as_of), t.incidents if suppress else None, as_of)


def rule_windows(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Days each active rule checks, and the earliest day it reads."""
    w = _windows(Tables(spark, data_dir), as_of)
    return w.select(F.col("alert_config_id").alias("id"), "start_date", "end_date", "lag_days", "scan_start")


PAIR_COLUMNS = ["alert_config_id", "id", "project_id", "billing_account_id", "usage_date", "cost"]


def scope_rule_usage(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Each active rule paired with the stored usage rows it reads."""
    t = Tables(spark, data_dir)
    scan = A.plan_rule_scan(_windows(t, as_of))
    return A.scope_usage(t.usage, scan).select(*PAIR_COLUMNS)


def restrict_rule_targets(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """The rule–usage pairs left after applying each rule's target list."""
    t = Tables(spark, data_dir)
    scan = A.plan_rule_scan(_windows(t, as_of))
    return A.restrict_targets(A.scope_usage(t.usage, scan)).select(*PAIR_COLUMNS)


def project_daily_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per project and day, across services, accounts and currencies."""
    return U.project_daily_costs(Tables(spark, data_dir).usage)


def account_daily_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per billing account and day."""
    return U.account_daily_costs(Tables(spark, data_dir).usage)


def account_project_daily_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per billing account, day and project."""
    return U.account_project_daily_costs(Tables(spark, data_dir).usage)


def project_alert_account(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """The account each (project rule, project) is attributed to."""
    t = Tables(spark, data_dir)
    scan = A.plan_rule_scan(_windows(t, as_of).where("not is_billing"))
    usage = A.greatest_accounts(t.usage.where(F.col("usage_date").between(scan.first_day, scan.last_day)))
    restricted = A.restrict_targets(A.scope_usage(usage, scan))
    return A.project_alert_account(restricted, scan).select(
        "alert_config_id", F.col("entity_id").alias("project_id"), "billing_account_id")


def _breaches(t: Tables, as_of):
    scan = A.plan_rule_scan(_windows(t, as_of))
    return A.breaches(t.usage, scan)


def absolute_breaches(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Days on which an entity's cost is above a threshold rule's threshold."""
    b = _breaches(Tables(spark, data_dir), as_of)
    return b.where(~F.col("is_relative")).select("alert_config_id", "entity_id", "usage_date", "cost")


def relative_breaches(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Days on which an entity's cost grew by more than a growth rule's ratio."""
    b = _breaches(Tables(spark, data_dir), as_of)
    return b.where(F.col("is_relative")).select(*A.BREACH_COLUMNS)


def latest_breach(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Most recent breaching day per rule and entity."""
    ev = _evaluation(Tables(spark, data_dir), as_of, suppress=False)
    return ev.candidates.select(*A.BREACH_COLUMNS)


def rule_breach_counts(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Per active rule, how many entities breach before suppression (a dry run)."""
    t = Tables(spark, data_dir)
    ev = _evaluation(t, as_of, suppress=False)
    counts = (ev.candidates.groupBy("alert_config_id")
              .agg(F.count(F.lit(1)).alias("entities"), F.max("usage_date").alias("latest_day")))
    return (ev.scan.windows.select("alert_config_id").join(counts, "alert_config_id", "left")
            .select("alert_config_id",
                    F.coalesce(F.col("entities"), F.lit(0)).cast("bigint").alias("entities"),
                    "latest_day"))


def evaluate_alerts(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Every active rule evaluated in one pass; at most one alert per rule and entity."""
    return A.alert_rows(_evaluation(Tables(spark, data_dir), as_of).alerts)


def suppress_pending(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Latest breaches minus those already pending for the same rule and entity."""
    t = Tables(spark, data_dir)
    ev = _evaluation(t, as_of, suppress=False)
    return (A.suppress_pending(ev.candidates, t.incidents, as_of)
            .select("alert_config_id", "entity_id", "usage_date", "cost"))


def suppress_handled(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Latest breaches minus project alerts of recently handled projects."""
    t = Tables(spark, data_dir)
    ev = _evaluation(t, as_of, suppress=False)
    return (A.suppress_handled(ev.candidates, t.incidents, as_of)
            .select("alert_config_id", "entity_id", "usage_date", "cost"))


def account_top_projects(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """The three costliest projects of each account alert on its breach day."""
    t = Tables(spark, data_dir)
    ev = _evaluation(t, as_of)
    top = A.account_top_projects(ev.alerts, t.usage, ev.scan)
    return top.select("alert_config_id", "billing_account_id", "rank", "project_id", "cost", "share_pct")


def enrich_alerts(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Alerts with attributed account, account name and customer."""
    t = Tables(spark, data_dir)
    ev = _evaluation(t, as_of)
    e = A.enrich_alerts(ev.alerts, ev.attributed, t.accounts, t.projects)
    return e.select("alert_config_id", "entity_id", "billing_account_id", "billing_name", "customer_name")


def replay_alert_history(spark: SparkSession, data_dir: str, first="2025-12-01 00:00:00",
                         last="2025-12-31 23:00:00") -> DataFrame:
    """Backtest: every incident the hourly check would have opened over the period."""
    from spendlens.plans.backtest import replay_alert_history as replay
    t = Tables(spark, data_dir)
    return replay(spark, t.usage, t.rules, t.incidents, first, last)


def rule_breach_history(spark: SparkSession, data_dir: str, first="2025-12-01", last="2025-12-31") -> DataFrame:
    """Per active rule and daily check over a period, how many entities breach before suppression.

    A dry run over time for tuning thresholds: every check date is evaluated
    in the same plan, and only rules with breaches on a date give a row.
    """
    from spendlens.functions.dates import as_date
    from spendlens.operators.rules import rule_windows as windows_for

    t = Tables(spark, data_dir)
    first_day, last_day = as_date(first), as_date(last)
    dates = [first_day + dt.timedelta(days=i) for i in range((last_day - first_day).days + 1)]
    scan = A.plan_rule_scan(windows_for(t.rules, check_dates=dates))
    latest = A.latest_breach(A.breaches(t.usage, scan))
    return (latest.groupBy("check_date", "alert_config_id")
            .agg(F.count(F.lit(1)).alias("entities"), F.max("usage_date").alias("latest_day")))


def explain_alert_check(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """For each breach of a check, whether it was notified or what kept it quiet."""
    t = Tables(spark, data_dir)
    return A.explain_alerts(_evaluation(t, as_of, suppress=False), t.incidents, as_of)


DRY_RUN_CHECKS = ("2025-11-01 12:00:00", "2025-12-01 12:00:00", "2025-12-15 12:00:00", "2026-01-01 12:00:00")


def rule_dry_run_at(spark: SparkSession, data_dir: str, checks=DRY_RUN_CHECKS) -> DataFrame:
    """How many entities each drafted rule would catch at several check times; incidents suppress nothing."""
    t = Tables(spark, data_dir)
    unset = {c: F.lit(None).cast("string") for c in ("email", "webhook_url")}
    drafts = normalize_rules(t.raw("rule_drafts")).withColumns(unset | {"is_active": F.lit(True)})
    times = spark.createDataFrame([(as_timestamp(c), utc_date(c)) for c in checks], "_time timestamp_ntz, check_date date")
    scan = A.plan_rule_scan(_rule_windows(drafts, check_dates=sorted({utc_date(c) for c in checks})))
    found = (A.latest_breach(A.breaches(t.usage, scan)).groupBy("alert_config_id", "check_date")
             .agg(F.count("*").alias("entities"), F.max("usage_date").alias("latest_day")))
    return (scan.windows.select("alert_config_id", "check_date").join(F.broadcast(times), "check_date")
            .join(found, ["alert_config_id", "check_date"], "left")
            .select(F.col("alert_config_id").cast("long").alias("draft_id"), F.col("_time").cast("timestamp").alias("check_time"),
                    F.coalesce("entities", F.lit(0)).cast("long").alias("entities"), "latest_day"))
