"""The alert check: evaluate every rule, render cards, queue messages, open incidents.

Alerts are computed once and checkpointed before anything is written, so the
incidents appended by this check cannot suppress its own alerts through a
lazy recomputation. The outbox is written before the incidents: if a run stops
between the two, a rerun at the same ``as_of`` finds no new incidents, computes
the same alerts and rewrites the same messages (ids are stable), so nothing is
lost; once the incidents are in, a rerun appends nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import as_timestamp
from spendlens.operators import alerts as A
from spendlens.operators import notify as N
from spendlens.operators.incidents import INCIDENT_COLUMNS, open_incidents
from spendlens.operators.rules import rule_windows
from spendlens.session import materialize

RULE_ATTRS = ["alert_name", "service_description", "threshold", "threshold_percentage",
              "email", "webhook_url", "start_date", "end_date"]


def render_alerts(ev: A.Evaluation, usage: DataFrame, accounts: DataFrame, projects: DataFrame,
                  labels: dict | None = None) -> DataFrame:
    """Alerts with their rule, enrichment, display values and card."""
    w = ev.scan.small(ev.scan.windows.select(*A.RULE_KEY, *RULE_ATTRS))
    # The alert table is small (at most one row per rule and entity) and feeds
    # the cards, the top projects and the enrichment: compute it once.
    plain = materialize(ev.alerts)
    attributed = materialize(ev.attributed_for(plain))
    a = plain.join(w, A.RULE_KEY)
    a = A.enrich_alerts(a, attributed, accounts, projects)
    a = N.alert_values(a)
    lines = N.top_project_lines(A.account_top_projects(plain, usage, ev.scan))
    a = a.join(lines, A.ALERT_KEY, "left")
    a = N.project_card(a, labels).withColumnRenamed("card", "_project_card")
    a = N.account_card(a, labels)
    return a.withColumn("card", F.when(F.col("dimension") == "billing", F.col("card"))
                        .otherwise(F.col("_project_card"))).drop("_project_card")


@dataclass
class CheckResult:
    alerts: DataFrame
    new_incidents: DataFrame
    outbox: DataFrame


def evaluate_and_render(usage, rules, incidents, accounts, projects, as_of,
                        labels: dict | None = None) -> tuple[A.Evaluation, DataFrame]:
    ev = A.evaluate_alerts(usage, rule_windows(rules, as_of), incidents, as_of)
    return ev, render_alerts(ev, usage, accounts, projects, labels)


def run_alert_check(usage: DataFrame, rules: DataFrame, incidents: DataFrame, accounts: DataFrame,
                    projects: DataFrame, as_of, incidents_path: str, outbox_path: str,
                    labels: dict | None = None) -> CheckResult:
    """Runs one check at ``as_of`` and writes its outbox and new incidents.

    ``incidents`` is the current table (stored rows plus those appended under
    ``incidents_path``); new incidents are appended under ``incidents_path``
    and messages overwrite this check's partition of ``outbox_path``.
    """
    _, rendered = evaluate_and_render(usage, rules, incidents, accounts, projects, as_of, labels)
    return publish_alerts(rendered, incidents, as_of, incidents_path, outbox_path)


def publish_alerts(rendered: DataFrame, incidents: DataFrame, as_of, incidents_path: str, outbox_path: str) -> CheckResult:
    """Writes the outbox and the new incidents of a check's rendered alerts."""
    rendered = materialize(rendered)
    check_time = as_timestamp(as_of).strftime("%Y-%m-%dT%H:%M:%S")
    outbox = N.build_outbox(rendered, check_time).withColumn("check_time", F.lit(check_time))
    (outbox.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("check_time").parquet(outbox_path))
    new = open_incidents(rendered, as_of)
    fresh = new.join(incidents.select("id"), "id", "left_anti").select(INCIDENT_COLUMNS)
    fresh = materialize(fresh)
    fresh.withColumn("cost", F.col("cost").cast("double")).write.mode("append").parquet(incidents_path)
    return CheckResult(rendered, fresh, outbox)
