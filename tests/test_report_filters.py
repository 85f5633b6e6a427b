"""Dashboard figures under filters, and jobs that explain or try out the alert check."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from spendlens.jobs import alerts, reports
from spendlens.operators import alerts as A
from spendlens.operators import ingest as I
from spendlens.operators.rules import normalize_rules, rule_windows
from tests.helpers import incidents, rules, usage


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_all_figures_agree_under_one_filter(spark, small):
    busiest = (spark.read.parquet(f"{small}/daily_usage.parquet").where("billing_account_id > '' and service_description > ''")
               .groupBy("billing_account_id", "service_description").count().orderBy(F.desc("count"), "billing_account_id").first())
    where = {"billing_account_id": busiest.billing_account_id, "service_description": busiest.service_description}
    span = {"start": "2025-10-01", "end": "2025-12-31"}
    rows = reports.dashboard_report(spark, small, **span, min_cost=0, **where).where("source = 'stored'").collect()
    of = lambda section: [r for r in rows if r.section == section]
    kpis = reports.usage_kpis(spark, small, **span, min_cost=0, **where).first()
    assert kpis.project_count > 0
    assert (of("total")[0].amount, of("projects")[0].amount) == (kpis.total_cost, kpis.project_count)
    assert sum(r.amount for r in of("sheet")) == kpis.total_cost
    top = reports.top_projects(spark, small, **span, **where).collect()
    assert {(r.item, r.amount) for r in of("top")} == {(r.project_id, r.total_cost) for r in top}
    chart = reports.trend_top_n_other(spark, small, **span, **where).collect()
    assert {(r.usage_date, r.item, r.amount) for r in of("chart")} == {(r.usage_date, r.series, r.cost) for r in chart}
    sheet = reports.usage_sheet(spark, small, **span, **where).agg(F.sum("cost")).first()[0]
    assert sheet == kpis.total_cost


def test_no_match_still_gives_totals(spark, small):
    rows = reports.dashboard_report(spark, small, project_id="no such project").collect()
    assert sorted((r.source, r.section, int(r.amount)) for r in rows) == [
        (source, section, 0) for source in ("export", "stored") for section in ("projects", "total")]


def test_custom_comparison_window(spark):
    growth = {"alert_type": "relative", "threshold_percentage": 50.0}
    drafts = rules(spark, *[dict(growth, comparison_window=w) for w in ("custom", "custom", "custom", "week")])
    days = F.when(F.col("id") == 1, 5).when(F.col("id") == 2, 0)
    saved = normalize_rules(drafts.withColumn("custom_comparison_days", days)).orderBy("id").collect()
    assert [r.comparison_window for r in saved] == ["5", "3", "3", "week"]


def test_dry_run_at_many_times_equals_one_at_a_time(spark, small):
    checks = ("2025-12-01 12:00:00", "2026-01-01 12:00:00")
    together = sorted(map(tuple, alerts.rule_dry_run_at(spark, small, checks).collect()), key=str)
    alone = [tuple(r) for check in checks for r in alerts.rule_dry_run_at(spark, small, (check,)).collect()]
    assert together == sorted(alone, key=str) and any(entities for _, _, entities, _ in together)


def test_each_breach_is_explained(spark):
    day, at = "2024-01-30", dt.datetime(2024, 1, 31, 6)
    u = usage(spark, [(p, "A", "s", day, 150) for p in ("p1", "p2", "p3")])
    r = rules(spark, dict(threshold=100.0), dict(threshold=100.0, webhook_url="", project_ids=["p3"]))
    seen = incidents(spark, dict(alert_config_id=9, project_id="p1", status="handled", handled_at=at),
                     dict(project_id="p2", created_at=at), dict(project_id="p2", created_at=at), dict(project_id="p3"))
    as_of = "2024-01-31 12:00:00"
    found = A.explain_alerts(A.evaluate_alerts(u, rule_windows(r, as_of), None), seen, as_of).collect()
    assert sorted((x.alert_config_id, x.entity_id, x.outcome, x.incident_id) for x in found) == [
        (1, "p1", "handled", 1), (1, "p2", "pending", 3), (1, "p3", "notified", None), (2, "p3", "no_channel", None)]


def test_explained_alerts_are_those_of_the_check(spark, small):
    explained = alerts.explain_alert_check(spark, small).where("outcome in ('notified', 'no_channel')")
    keys = ["alert_config_id", "entity_id", "usage_date", "cost"]
    assert sorted(map(tuple, explained.select(keys).collect())) == sorted(
        map(tuple, alerts.evaluate_alerts(spark, small).select(keys).collect()))
