"""Triage of the incident list: which pending incidents still deserve a look."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.rules import is_billing_rule
from spendlens.operators import alerts as A
from spendlens.operators.rules import rule_windows
from spendlens.sources.readers import load_incidents


def triage_incidents(usage: DataFrame, rules: DataFrame, incidents: DataFrame) -> DataFrame:
    """Each pending incident with the first ``outcome`` that applies.

    - ``rule_gone``: its rule was deleted.
    - ``repeated``: a later pending incident has the same rule, project, account and day.
    - ``cleared``: at today's costs and settings its entity doesn't breach on that day, whether the rule is active or not.
    - ``open``: none of these.

    All days are tested in one plan: rules look back from the latest incident to the earliest.
    """
    later = (Window.partitionBy("alert_config_id", "project_id", "billing_account_id", "usage_date")
             .orderBy(F.desc_nulls_last("created_at"), F.desc("id")))
    pending = incidents.where(F.col("status") == "pending").withColumn("_repeated", F.row_number().over(later) > 1)
    pending = load_incidents(pending)
    own = rules.select(F.col("id").alias("alert_config_id"), is_billing_rule("dimension").alias("_billing"))
    listed = pending.join(own, "alert_config_id", "left")
    first, last = pending.join(own, "alert_config_id", "left_semi").agg(F.min("usage_date"), F.max("usage_date")).first()
    entity = F.when(F.col("_billing"), F.col("billing_account_id")).otherwise(F.col("project_id"))
    listed = listed.withColumn("entity_id", F.when(entity != "", entity))
    breached = F.lit(False)
    if first is not None:
        always = rules.withColumns({"is_active": F.lit(True), "time_range_days": F.lit((last - first).days + 1)})
        scan = A.plan_rule_scan(rule_windows(always, check_dates=[last + dt.timedelta(days=1)]))
        breaches = A.breaches(usage, scan).select("alert_config_id", "entity_id", "usage_date").distinct().withColumn("_breached", F.lit(True))
        listed = listed.join(breaches, ["alert_config_id", "entity_id", "usage_date"], "left")
        breached = F.coalesce("_breached", F.lit(False))
    outcome = (F.when(F.col("_billing").isNull(), "rule_gone").when(F.col("_repeated"), "repeated").when(~breached, "cleared").otherwise("open"))
    return listed.select("id", "alert_config_id", outcome.alias("outcome"))
