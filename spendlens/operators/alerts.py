"""The alert engine: every active rule, both dimensions and both types, in one plan.

Rules are a small table joined to usage, not a loop. Rules that share a
dimension, a service filter and a comparison lag see the same cost of an
entity on a day, so usage is first aggregated once per such rule class:

1. Each class's scanned days are exploded into (class, day) rows; that table
   is broadcast and equi-joined to usage on the day and the service, so the big
   side is not shuffled for the join and no range join is planned.
2. One aggregation gives the cost per (class, entity, day); in the same pass a
   growth class lines up its history by emitting each day again at
   ``day + lag``, which replaces a self-join. This shuffle does not grow with
   the number of rules.
3. The aggregated entity-days are tested against the rules of their class (a
   join on the class and day). Whether a day breaches does not depend on the
   check, so each is tested once, and only breaching days are handed to the
   checks whose window holds them. The latest breach per (rule, check, entity)
   is a hash aggregate over those.

Every grouping carries ``check_date``, so a backtest over many check dates is
the same plan with more rule windows. Row-level (rule, usage row) pairs are
still available for inspecting a rule's scope.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.dates import as_timestamp
from spendlens.functions.money import cents_long, from_cents, half_up_quotient
from spendlens.sources.readers import dedupe_project_info

RULE_KEY = ["alert_config_id", "check_date"]
ALERT_KEY = RULE_KEY + ["entity_id"]

# Rule-days above this many rows and targets are joined with a salted shuffle instead of broadcast.
MAX_BROADCAST_RULE_DAYS = 2_000_000
# Upper bound on the salts of that shuffle (each salt repeats the rule side once).
MAX_SALTS = 64

BREACH_COLUMNS = ["alert_config_id", "entity_id", "usage_date", "cost",
                  "history_date", "history_cost", "change_ratio"]

RULE_ATTRS = ["alert_config_id", "service_description", "is_billing", "is_relative", "lag_days",
              "threshold_dec", "ratio_dec"]
# Rules in one class see the same entity-day costs: dimension, service filter, comparison lag.
CLASS_KEY = ["is_billing", "service_description", "lag"]


@dataclass
class RuleScan:
    """Rule windows, the days each rule reads, and their size checked once on the driver.

    ``windows`` has one row per (rule, check date); ``rules`` one row per rule
    with the union of its scans over all check dates; ``rule_days`` one row per
    rule and scanned day (for inspecting a rule's scope); ``class_days`` one row
    per rule class and scanned day. A rule's cost of an entity on a day is the
    same whichever check reads it, and the same for every rule of its class,
    so usage is aggregated per class and day, never per check.
    """

    windows: DataFrame
    rules: DataFrame
    rule_days: DataFrame
    class_days: DataFrame
    first_day: dt.date | None
    last_day: dt.date | None
    n_rule_days: int
    check_dates: list[dt.date]

    @property
    def empty(self) -> bool:
        return self.first_day is None

    @property
    def broadcastable(self) -> bool:
        return self.n_rule_days <= MAX_BROADCAST_RULE_DAYS

    def small(self, df: DataFrame) -> DataFrame:
        """The rule side of a join, broadcast when its checked size allows."""
        return F.broadcast(df) if self.broadcastable else df

    def salts(self, spark) -> int:
        """Salts for the shuffled rule join: enough to give every task a share of each day."""
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        days = max(1, (self.last_day - self.first_day).days + 1) if not self.empty else 1
        return max(1, min(MAX_SALTS, -(-partitions // days)))


def plan_rule_scan(windows: DataFrame) -> RuleScan:
    """Each rule's scanned days and their bounds and count.

    This is the one driver-side read of an evaluation: a few numbers over the
    rule table, and its check dates. The bounds become literal date filters on
    usage, which prune its partitions; the counts decide whether the rule side
    is broadcast.
    """
    # Every check shifts a rule's window by whole days, so the union of its scans
    # runs from the first check's scan start to the last check's end: read it
    # off the first check's row instead of aggregating over checks.
    first = windows.where((F.col("check_date") == F.col("first_check"))
                          & (F.col("scan_start") <= F.col("end_date")))
    rules = first.select(*RULE_ATTRS, "targets", F.col("scan_start").alias("first_day"),
                         F.date_add(F.col("end_date"), F.datediff("last_check", "first_check")).alias("last_day"))
    days = rules.select(*RULE_ATTRS, "targets", "last_day",
                        F.explode(F.sequence("first_day", "last_day")).alias("_day"))
    classes = (rules.withColumn("lag", F.when(F.col("is_relative"), F.col("lag_days")))
               .groupBy(*CLASS_KEY).agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")))
    class_days = classes.select(*CLASS_KEY, "last_day", F.explode(F.sequence("first_day", "last_day")).alias("_day"))
    # One pass over the windows: the scanned date range, the rule-days with the
    # targets that each repeats, and the same for the windows. Every rule-side
    # table is no larger than one of these.
    live = F.least("scan_start", "start_date") <= F.col("end_date")
    span = F.datediff("last_check", "first_check")
    first_row = live & (F.col("check_date") == F.col("first_check"))
    width = F.greatest(F.coalesce(F.size("targets"), F.lit(0)), F.lit(0)).cast("long") + 1
    n_days = F.datediff("end_date", F.least("scan_start", "start_date")) + span + 1
    row = windows.agg(
        F.min(F.when(F.col("scan_start") <= F.col("end_date"), F.col("scan_start"))),
        F.max(F.when(F.col("scan_start") <= F.col("end_date"), F.col("end_date"))),
        F.coalesce(F.sum(F.when(first_row, n_days * width)), F.lit(0)),
        F.coalesce(F.sum(width), F.lit(0)),
        F.sort_array(F.collect_set("check_date"))).first()
    return RuleScan(windows, rules, days, class_days, row[0], row[1], max(int(row[2]), int(row[3])), row[4])


def _join_on_day(u: DataFrame, r: DataFrame, scan: RuleScan) -> tuple[DataFrame, DataFrame, F.Column]:
    """Usage and a rule-side table with ``_day``, ready to join on the day.

    Broadcast when the checked size allows. Otherwise both sides shuffle,
    keyed by day and a salt: each rule-side row is repeated once per salt and
    each usage row takes one salt from a hash of its values (stable when a
    task is retried), so one busy day is spread over many tasks.
    """
    if scan.broadcastable:
        r = F.broadcast(r)
        return u, r, u["usage_date"] == r["_day"]
    salts = scan.salts(u.sparkSession)
    r = r.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    u = u.withColumn("_salt", F.pmod(F.xxhash64(*u.columns), F.lit(salts)).cast("int"))
    return u, r, (u["usage_date"] == r["_day"]) & (u["_salt"] == r["_salt"])


def _bounded(usage: DataFrame, scan: RuleScan) -> DataFrame:
    return usage.where(F.col("usage_date").between(F.lit(scan.first_day), F.lit(scan.last_day))
                       if not scan.empty else F.lit(False))


def _by_service(usage: DataFrame) -> DataFrame:
    """Usage rows with ``_for``: once for rules that name no service (NULL), and once for those that name the row's own.

    So the service is a join key, and a row meets only the rules that read it, however many services rules name.
    """
    service = F.col("service_description")
    return usage.withColumn("_for", F.explode(F.when(service.isNull(), F.array(service)).otherwise(F.array(F.lit(None), service))))


def class_costs(usage: DataFrame, scan: RuleScan) -> DataFrame:
    """Cost per (rule class, entity, day) in whole cents, with the class's history lined up.

    A class is (dimension, service filter, lag). Account classes drop rows
    without an account. Each usage row adds its cost to its own day and, for a
    growth class, to ``history_cents`` of ``day + lag``; ``cost_cents`` is NULL
    on a day that only has history. One aggregation, partial sums first.
    """
    u = _bounded(usage, scan).select("project_id", "billing_account_id", "service_description",
                                     "usage_date", "cost")
    r = scan.class_days.withColumnRenamed("service_description", "_svc")
    u, r, cond = _join_on_day(_by_service(u), r, scan)
    cond = cond & u["_for"].eqNullSafe(r["_svc"])
    j = u.join(r, cond, "inner")
    entity = F.when(F.col("is_billing"), F.col("billing_account_id")).otherwise(F.col("project_id"))
    j = j.withColumn("entity_id", entity).where(
        ~F.col("is_billing") | (F.col("entity_id").isNotNull() & (F.col("entity_id") != "")))
    c = cents_long("cost")
    own = F.struct(F.col("usage_date").alias("day"), c.alias("cur"), F.lit(None).cast("long").alias("hist"))
    shifted_day = F.date_add(F.col("usage_date"), F.col("lag"))
    shifted = F.when(F.col("lag").isNotNull() & (shifted_day <= F.col("last_day")),
                     F.struct(shifted_day.alias("day"), F.lit(None).cast("long").alias("cur"), c.alias("hist")))
    rows = (j.select("is_billing", "_svc", "lag", "entity_id", F.explode(F.array(own, shifted)).alias("e"))
            .where(F.col("e").isNotNull()))
    return (rows.groupBy("is_billing", "_svc", "lag", "entity_id", F.col("e.day").alias("usage_date"))
            .agg(F.sum("e.cur").alias("cost_cents"), F.sum("e.hist").alias("history_cents")))


def scope_usage(usage: DataFrame, scan: RuleScan) -> DataFrame:
    """Pairs of (rule, usage row) the rule must read.

    A usage row pairs with a rule when its day is in one of the rule's scans
    (``[scan_start, end_date]`` of a check) and, if the rule names a service,
    its service equals it exactly. Target lists are not applied here. Output
    keeps the usage columns plus the rule columns the later steps need.
    """
    u = _bounded(usage, scan)
    r = scan.rule_days.withColumnRenamed("service_description", "_rule_service")
    u, r, cond = _join_on_day(_by_service(u), r, scan)
    cond = cond & u["_for"].eqNullSafe(r["_rule_service"])
    out = u.join(r, cond, "inner").drop("_day", "_for")
    return out.drop("_salt") if not scan.broadcastable else out


def restrict_targets(pairs: DataFrame) -> DataFrame:
    """Keeps pairs of entities a rule targets, and names the entity.

    Only the list of the rule's own dimension applies; a NULL or empty list
    means every entity. ``entity_id`` is the account for account rules and the
    project otherwise.
    """
    entity = F.when(F.col("is_billing"), F.col("billing_account_id")).otherwise(F.col("project_id"))
    t = F.col("targets")
    keep = t.isNull() | (F.size(t) == 0) | F.coalesce(F.array_contains(t, entity), F.lit(False))
    return pairs.where(keep).withColumn("entity_id", entity)


def _in_windows(days: DataFrame, scan: RuleScan, lo: str, hi: str, cols: list[str]) -> DataFrame:
    """Entity-days placed in each check whose ``[lo, hi]`` holds the day."""
    w = scan.small(scan.windows.select(F.col("alert_config_id").alias("_rid"), "check_date", *cols))
    return (days.join(w, (days["alert_config_id"] == w["_rid"])
                      & days["usage_date"].between(w[lo], w[hi]), "inner").drop("_rid"))


def breaches(usage: DataFrame, scan: RuleScan) -> DataFrame:
    """Breaching (rule, check date, entity, day) rows of both rule types.

    Threshold rules: the day's cost is strictly above the threshold, each day
    alone. Growth rules: history > 0 and ``cost − history > ratio × history``
    exactly (a missing day costs 0; a NULL ratio never fires). Only the target
    list of the rule's own dimension counts; a NULL or empty one means every
    entity.
    """
    costs = class_costs(usage, scan)
    # One row per rule and day that any of its checks looks at.
    days = scan.windows.where((F.col("check_date") == F.col("first_check")) & (F.col("start_date") <= F.col("end_date"))).select(
        "alert_config_id", "is_relative", "lag_days", "threshold_dec", "ratio_dec", "targets",
        F.col("is_billing").alias("_b"), F.col("service_description").alias("_ws"),
        F.when(F.col("is_relative"), F.col("lag_days")).alias("_wl"),
        F.datediff("first_check", "start_date").alias("_look_back"),
        F.explode(F.sequence("start_date", F.date_add("end_date", F.datediff("last_check", "first_check")))).alias("_day"))
    costs, days, cond = _join_on_day(costs, days, scan)
    cond = (cond & (costs["is_billing"] == days["_b"]) & costs["_svc"].eqNullSafe(days["_ws"])
            & costs["lag"].eqNullSafe(days["_wl"]))

    rel, hist, day = F.col("is_relative"), F.col("history_cents"), F.col("usage_date")
    cost = F.when(rel, F.coalesce("cost_cents", F.lit(0).cast("long"))).otherwise(F.col("cost_cents"))
    hit = F.when(rel, (hist > 0) & (cost - hist > F.col("ratio_dec") * hist)).otherwise(cost > F.col("threshold_dec") * 100)
    t = F.col("targets")
    targeted = t.isNull() | (F.size(t) == 0) | F.array_contains(t, F.col("entity_id"))
    found = costs.join(days, cond, "inner").where(hit).where(targeted)

    # A comparison with later days (a negative lag) must find both days in what the check reads.
    ahead = F.when(rel, F.greatest(-F.col("lag_days"), F.lit(0))).otherwise(0)
    age = lambda check: F.datediff(check, day)
    checks = F.filter(F.array(*map(F.lit, scan.check_dates)).cast("array<date>"),
                      lambda check: age(check).between(1 + ahead, F.col("_look_back") - ahead))
    return found.select(
        "alert_config_id", F.explode(checks).alias("check_date"), "entity_id", "is_billing", "is_relative", "usage_date",
        from_cents(cost).alias("cost"), F.when(rel, F.date_sub(day, F.col("lag_days"))).alias("history_date"),
        from_cents(F.when(rel, hist)).alias("history_cost"),
        F.when(rel, F.try_divide(cost - hist, hist).cast("double")).alias("change_ratio"))


def latest_breach(found: DataFrame) -> DataFrame:
    """The most recent breaching day per (rule, check date, entity), not the costliest."""
    # One row per day and group, so every max_by picks the same row. Fixed-width
    # buffers keep this a hash aggregate (a struct buffer would force a sort).
    day = F.col("usage_date")
    return (found.groupBy(*ALERT_KEY)
            .agg(F.max(day).alias("usage_date"),
                 F.max_by("cost", day).alias("cost"),
                 F.max_by("history_date", day).alias("history_date"),
                 F.max_by("history_cost", day).alias("history_cost"),
                 F.max_by("change_ratio", day).alias("change_ratio"),
                 F.max("is_billing").alias("is_billing"),
                 F.max("is_relative").alias("is_relative")))


def greatest_accounts(usage: DataFrame) -> DataFrame:
    """One row per project, service and day with its greatest non-empty account, for attribution."""
    account = F.when(F.col("billing_account_id") != "", F.col("billing_account_id"))
    return (usage.groupBy("project_id", "service_description", "usage_date")
            .agg(F.max(account).alias("billing_account_id")))


def project_alert_account(restricted: DataFrame, scan: RuleScan) -> DataFrame:
    """The account each (project rule, check, project) is attributed to.

    Over every usage row the rule read for that check, history days included:
    the greatest (day, account) among non-empty accounts; NULL when there is
    none. One row per (rule, check, project) with usage in the scan. It is
    enough to pair rules with ``greatest_accounts`` of usage.
    """
    p = restricted.where(~F.col("is_billing")).select("alert_config_id", "entity_id", "usage_date",
                                                        "billing_account_id")
    d = _in_windows(p, scan, "scan_start", "end_date", ["scan_start", "end_date"])
    acct = F.col("billing_account_id")
    return (d.groupBy(*ALERT_KEY)
            .agg(F.max(F.when(acct.isNotNull() & (acct != ""), F.struct(F.col("usage_date"), acct))).alias("a"))
            .select(*ALERT_KEY, F.col("a.billing_account_id").alias("billing_account_id")))


def alert_accounts(alerts: DataFrame, usage: DataFrame, scan: RuleScan) -> DataFrame:
    """``project_alert_account`` for alerting projects only.

    The alerts are few, so they are joined to the pruned usage on the project;
    only the alerted projects' rows are aggregated.
    """
    a = (alerts.where(F.col("dimension") == "project")
         .join(scan.small(scan.windows.select(*RULE_KEY, "scan_start", "end_date",
                                              F.col("service_description").alias("_svc"))), RULE_KEY)
         .select(*ALERT_KEY, "scan_start", "end_date", "_svc"))
    u = (usage.where(F.col("usage_date").between(F.lit(scan.first_day), F.lit(scan.last_day))
                     if not scan.empty else F.lit(False))
         .where(F.col("billing_account_id").isNotNull() & (F.col("billing_account_id") != ""))
         .select("project_id", "billing_account_id", "service_description", "usage_date"))
    cond = ((u["project_id"] == a["entity_id"]) & u["usage_date"].between(a["scan_start"], a["end_date"])
            & (a["_svc"].isNull() | (u["service_description"] == a["_svc"])))
    found = (u.join(a, cond, "inner").groupBy(*ALERT_KEY)
             .agg(F.max(F.struct("usage_date", "billing_account_id")).alias("a"))
             .select(*ALERT_KEY, F.col("a.billing_account_id").alias("billing_account_id")))
    return a.select(*ALERT_KEY).join(found, ALERT_KEY, "left")


def dimension_name(is_billing) -> F.Column:
    return F.when(is_billing, F.lit("billing")).otherwise(F.lit("project"))


def incident_keys(incidents: DataFrame) -> DataFrame:
    """Each incident keyed both ways: (rule, project) and (rule, account)."""
    base = incidents.select("id", "alert_config_id", "project_id", "billing_account_id",
                            "status", "created_at", "handled_at")
    proj = base.select("*", F.lit("project").alias("dimension"), F.col("project_id").alias("entity_id"))
    acct = base.select("*", F.lit("billing").alias("dimension"),
                       F.col("billing_account_id").alias("entity_id"))
    return proj.unionByName(acct).where(F.col("entity_id").isNotNull())


def suppress_pending(alerts: DataFrame, incidents: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Drops alerts with a pending incident of the same rule and entity.

    The incident must have status exactly ``pending`` and ``created_at`` at most
    ``hours`` before ``as_of`` (exactly 24 h still suppresses). Its usage date
    is ignored. ``alerts`` needs ``alert_config_id``, ``entity_id`` and a
    ``dimension`` of ``project`` or ``billing``.
    """
    since = as_timestamp(as_of) - dt.timedelta(hours=hours)
    keys = (incident_keys(incidents)
            .where((F.col("status") == "pending")
                   & (F.col("created_at") >= F.lit(since).cast("timestamp_ntz")))
            .select("alert_config_id", "dimension", "entity_id"))
    return alerts.join(keys, ["alert_config_id", "dimension", "entity_id"], "left_anti")


def suppress_handled(alerts: DataFrame, incidents: DataFrame, as_of, days: int = 3) -> DataFrame:
    """Drops project alerts for projects handled, under any rule, in the last ``days``.

    Account alerts are never dropped here. A NULL ``handled_at`` never matches.
    """
    since = as_timestamp(as_of) - dt.timedelta(days=days)
    handled = (incidents
               .where((F.col("status") == "handled") & F.col("project_id").isNotNull()
                      & (F.col("handled_at") >= F.lit(since).cast("timestamp_ntz")))
               .select(F.col("project_id").alias("entity_id"))
               .withColumn("dimension", F.lit("project")))
    return alerts.join(handled, ["dimension", "entity_id"], "left_anti")


def account_top_projects(alerts: DataFrame, usage: DataFrame, scan: RuleScan, k: int = 3) -> DataFrame:
    """The ``k`` costliest projects of each account alert on its breach day.

    Counts only usage in the rule's service when it names one; target lists do
    not restrict projects. ``share_pct`` = 100 × project cost / the alert's
    cost (the whole account-day), 0 when that is not positive. Ranked by cost
    descending, then project id.
    """
    a = (alerts.where(F.col("dimension") == "billing")
         .join(scan.small(scan.windows.select(*RULE_KEY, "service_description")), RULE_KEY)
         .select(*RULE_KEY, F.col("entity_id").alias("_acct"), F.col("usage_date").alias("_day"),
                 F.col("cost").alias("_alert_cost"), F.col("service_description").alias("_svc")))
    u = usage.where(F.col("usage_date").between(F.lit(scan.first_day), F.lit(scan.last_day))
                    if not scan.empty else F.lit(False))
    cond = ((u["billing_account_id"] == a["_acct"]) & (u["usage_date"] == a["_day"])
            & (a["_svc"].isNull() | (u["service_description"] == a["_svc"])))
    j = u.join(a, cond, "inner")
    per_project = (j.groupBy(*RULE_KEY, "_acct", "_alert_cost", "project_id")
                   .agg(F.sum(F.col("cost").cast("decimal(18,2)")).alias("pcost")))
    w = Window.partitionBy(*RULE_KEY, "_acct").orderBy(F.desc("pcost"), F.asc("project_id"))
    ranked = per_project.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    positive = F.coalesce(F.col("_alert_cost") > 0, F.lit(False))
    # From whole cents, so both operands are exact and the quotient is correctly rounded.
    share = (cents_long("pcost") * 100).cast("double") / cents_long("_alert_cost").cast("double")
    # Tenths of a percent, rounded half away from zero exactly on whole cents.
    num = cents_long("pcost") * 1000
    den = cents_long("_alert_cost")
    tenths = half_up_quotient(num, den)
    return ranked.select(
        *RULE_KEY, F.col("_acct").alias("billing_account_id"), F.col("rank").cast("int").alias("rank"),
        "project_id", F.col("pcost").cast("decimal(18,2)").alias("cost"),
        F.when(positive, share).otherwise(F.lit(0.0)).alias("share_pct"),
        F.when(positive, tenths).otherwise(F.lit(0).cast("long")).alias("_share_tenths"))


# Labels for alerts whose account, account name or customer is unknown.
UNKNOWN_LABELS = {
    "account_name": "未知",
    "billing_account_name": "未知 Billing 账号",
    "customer": "未知客户",
}


def enrich_alerts(alerts: DataFrame, attributed: DataFrame, accounts: DataFrame,
                  projects: DataFrame, labels: dict | None = None) -> DataFrame:
    """Attaches account, account name and customer for notification cards.

    Project alerts: the attributed account, its display name (an unknown-name
    label when no accounts row has it, NULL when there is no account), and the
    project's customer (an unknown-customer label when the project has no row
    or a NULL customer). Account alerts: the account itself, its name or an
    unknown-account label, and no customer. Empty names stay empty.
    """
    labels = {**UNKNOWN_LABELS, **(labels or {})}
    acc = accounts.select(F.col("billing_account_id").alias("_acc_id"),
                          F.col("display_name").alias("_acc_name"))
    proj = dedupe_project_info(projects).select(F.col("project_id").alias("_proj"),
                                                F.col("customer_name").alias("_cust"))
    a = alerts.join(attributed.withColumnRenamed("billing_account_id", "_attr"),
                    ALERT_KEY, "left")
    is_billing = F.col("dimension") == "billing"
    a = a.withColumn("billing_account_id",
                     F.when(is_billing, F.col("entity_id")).otherwise(F.col("_attr"))).drop("_attr")
    a = a.join(acc, a["billing_account_id"] == acc["_acc_id"], "left")
    a = a.join(proj, (~is_billing) & (a["entity_id"] == proj["_proj"]), "left")
    name = (F.when(is_billing, F.coalesce(F.col("_acc_name"), F.lit(labels["billing_account_name"])))
            .when(F.col("billing_account_id").isNull(), F.lit(None).cast("string"))
            .otherwise(F.coalesce(F.col("_acc_name"), F.lit(labels["account_name"]))))
    cust = F.when(is_billing, F.lit(None).cast("string")).otherwise(
        F.coalesce(F.col("_cust"), F.lit(labels["customer"])))
    return (a.withColumn("billing_name", name).withColumn("customer_name", cust)
            .drop("_acc_id", "_acc_name", "_proj", "_cust"))


@dataclass
class Evaluation:
    """Everything one evaluation derives, sharing one rule scan."""

    scan: RuleScan
    candidates: DataFrame
    alerts: DataFrame
    usage: DataFrame

    @property
    def attributed(self) -> DataFrame:
        """Attributed accounts of the project alerts (see ``alert_accounts``)."""
        return alert_accounts(self.alerts, self.usage, self.scan)

    def attributed_for(self, alerts: DataFrame) -> DataFrame:
        """Attributed accounts for an already computed alert table."""
        return alert_accounts(alerts, self.usage, self.scan)


def evaluate_alerts(usage: DataFrame, windows: DataFrame, incidents: DataFrame | None,
                    as_of=None) -> Evaluation:
    """Evaluates every active rule at once; at most one alert per rule and entity.

    ``candidates`` are the latest breaches before suppression; ``alerts`` drop
    those suppressed by a recent pending incident of the same rule and entity
    or, for project rules, by a recent handling of the project under any rule.
    """
    scan = plan_rule_scan(windows)
    cand = latest_breach(breaches(usage, scan)).withColumn("dimension", dimension_name(F.col("is_billing")))
    alerts = cand
    if incidents is not None:
        alerts = suppress_handled(suppress_pending(cand, incidents, as_of), incidents, as_of)
    return Evaluation(scan, cand, alerts, usage)


def explain_alerts(evaluation: Evaluation, incidents: DataFrame, as_of, pending_hours: int = 24,
                   handled_days: int = 3) -> DataFrame:
    """What became of each latest breach: ``handled``, ``pending``, ``no_channel`` or ``notified``.

    The first two name the latest incident that kept the breach quiet, by the rules of ``suppress_handled`` and
    ``suppress_pending``.
    """
    def recent(column: str, **back) -> F.Column:
        return F.col(column) >= F.lit(as_timestamp(as_of) - dt.timedelta(**back)).cast("timestamp_ntz")

    handled = (incidents.where((F.col("status") == "handled") & recent("handled_at", days=handled_days))
               .groupBy(F.col("project_id").alias("entity_id"), F.lit("project").alias("dimension"))
               .agg(F.max(F.struct("handled_at", "id")).alias("_handled")))
    pending = (incident_keys(incidents).where((F.col("status") == "pending") & recent("created_at", hours=pending_hours))
               .groupBy("alert_config_id", "dimension", "entity_id").agg(F.max(F.struct("created_at", "id")).alias("_pending")))
    reachable = (F.coalesce(F.col("webhook_url"), F.lit("")) != "") | (F.coalesce(F.col("email"), F.lit("")) != "")
    channels = evaluation.scan.windows.select("alert_config_id", reachable.alias("_reachable"))
    outcome = (F.when(F.col("_handled").isNotNull(), "handled").when(F.col("_pending").isNotNull(), "pending")
               .when(~F.col("_reachable"), "no_channel").otherwise("notified"))
    return (evaluation.candidates.join(handled, ["entity_id", "dimension"], "left")
            .join(pending, ["alert_config_id", "dimension", "entity_id"], "left").join(channels, "alert_config_id")
            .select("alert_config_id", "entity_id", "usage_date", "cost", outcome.alias("outcome"),
                    F.coalesce("_handled.id", "_pending.id").alias("incident_id")))


ALERT_OUTPUT = ["alert_config_id", "dimension", "entity_id", "usage_date", "cost",
                "history_date", "history_cost", "change_ratio"]


def alert_rows(df: DataFrame) -> DataFrame:
    """The published columns of an alert."""
    return df.select(*ALERT_OUTPUT)

