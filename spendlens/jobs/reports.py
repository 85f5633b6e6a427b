"""Dashboard report jobs over the stored rollup, or straight from line items.

``filters`` are the dashboard's: ``project_id``, ``billing_account_id`` and ``service_description``, each an exact
value, alone or together. An empty one filters nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.jobs.common import SNAPSHOT_AS_OF, Tables
from spendlens.operators import ingest as I
from spendlens.operators import reports as R
from spendlens.operators.usage import filter_usage as _filter, matches

PERIOD = ("2025-07-01", "2025-12-31")


def _rows(t: Tables, start, end, project_id="", billing_account_id="", service_description=""):
    return _filter(t.usage, start, end, project_id, billing_account_id, service_description)


def _export_rows(t: Tables, start, end, grace_days: int, by_account: bool = True, **filters: str):
    return R.export_rows(I.export_window(t.export, start, end, grace_days).where(matches(**filters)), by_account)


def filter_usage(spark: SparkSession, data_dir: str, start="2025-12-01", end="2025-12-31", project_id="",
                 billing_account_id="", service_description="Object Storage") -> DataFrame:
    """Stored usage rows in a date range with optional exact matches."""
    return _rows(Tables(spark, data_dir), start, end, project_id, billing_account_id, service_description)


def service_daily_costs(spark: SparkSession, data_dir: str, start=PERIOD[0], end=PERIOD[1],
                        **filters: str) -> DataFrame:
    """Cost per service and day over the period, with the number of projects using it."""
    from spendlens.operators.usage import service_daily_costs as per_service
    return per_service(_rows(Tables(spark, data_dir), start, end, **filters))


def usage_summary(spark: SparkSession, data_dir: str, start=PERIOD[0], end=PERIOD[1], project_id="",
                  billing_account_id="", service_description="", min_cost: float = 0) -> DataFrame:
    """One row per project: daily costs, total, first account and currency, names."""
    t = Tables(spark, data_dir)
    rows = _rows(t, start, end, project_id, billing_account_id, service_description)
    return R.usage_summary(rows, t.accounts, t.projects, min_cost)


def usage_trend(spark: SparkSession, data_dir: str, start=PERIOD[0], end=PERIOD[1], project_id="",
                billing_account_id="", service_description="", min_cost: float = 0) -> DataFrame:
    """One row per day with data: qualifying projects' costs and the day total."""
    t = Tables(spark, data_dir)
    return R.usage_trend(_rows(t, start, end, project_id, billing_account_id, service_description), min_cost)


def usage_kpis(spark: SparkSession, data_dir: str, start=PERIOD[0], end=PERIOD[1], min_cost: float = 50,
               **filters: str) -> DataFrame:
    """Grand total and number of projects after the minimum-cost filter."""
    t = Tables(spark, data_dir)
    return R.usage_kpis(R.usage_summary(_rows(t, start, end, **filters), t.accounts, None, min_cost))


def top_projects(spark: SparkSession, data_dir: str, start=PERIOD[0], end=PERIOD[1], min_cost: float = 0,
                 k: int = 10, **filters: str) -> DataFrame:
    """The ten costliest projects of the period."""
    t = Tables(spark, data_dir)
    return R.top_projects(R.usage_summary(_rows(t, start, end, **filters), t.accounts, None, min_cost), k)


def top_projects_on_day(spark: SparkSession, data_dir: str, start=PERIOD[0], end=PERIOD[1], day="2025-12-15",
                        k: int = 10, **filters: str) -> DataFrame:
    """The ten projects costing most on one day, among the period's projects."""
    t = Tables(spark, data_dir)
    rows = _rows(t, start, end, **filters)
    summary = R.usage_summary(rows, t.accounts, None, 0)
    return R.top_projects_on_day(summary, R.project_days(rows), day, k)


def trend_top_n_other(spark: SparkSession, data_dir: str, start=PERIOD[0], end=PERIOD[1], min_cost: float = 0,
                      n: int = 10, **filters: str) -> DataFrame:
    """Daily series of the period's top projects plus Other."""
    t = Tables(spark, data_dir)
    rows = _rows(t, start, end, **filters)
    summary = R.usage_summary(rows, t.accounts, None, min_cost)
    return R.trend_top_n_other(R.usage_trend(rows, min_cost), R.project_days(rows), summary, n)


def usage_sheet(spark: SparkSession, data_dir: str, start="2025-12-01", end="2025-12-31",
                min_cost: float = 0, **filters: str) -> DataFrame:
    """Project-by-day matrix in long form, every day of the range present."""
    t = Tables(spark, data_dir)
    rows = _rows(t, start, end, **filters)
    summary = R.usage_summary(rows, t.accounts, t.projects, min_cost)
    return R.usage_sheet(summary, R.project_days(rows), start, end)


def flag_costly_days(spark: SparkSession, data_dir: str, min_cost: float = 100) -> DataFrame:
    """Each project-day, marked when its cost is above the minimum."""
    days = R.project_days(Tables(spark, data_dir).usage)
    return R.flag_costly_days(days, min_cost).select("project_id", "usage_date", "cost", "costly")


def qualifying_projects(spark: SparkSession, data_dir: str, min_cost: float = 100) -> DataFrame:
    """All daily costs of projects with some day at or above the minimum."""
    days = R.project_days(Tables(spark, data_dir).usage)
    return R.qualifying_projects(days, min_cost).select("project_id", "usage_date", "cost")


def enrich_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each project–account pair of stored usage, with names."""
    t = Tables(spark, data_dir)
    return R.enrich_projects(t.usage, t.accounts, t.projects)


def dedupe_project_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per project of the keyless project dimension."""
    from spendlens.sources.readers import dedupe_project_info as dedupe
    return dedupe(Tables(spark, data_dir).projects)


def usage_summary_from_export(spark: SparkSession, data_dir: str, start="2025-10-01", end="2025-12-31",
                              grace_days: int = 5, min_cost: float = 0, **filters: str) -> DataFrame:
    """Per-project summary straight from line items, with account names."""
    t = Tables(spark, data_dir)
    rows = _export_rows(t, start, end, grace_days, **filters)
    return R.usage_summary(rows, t.accounts, None, min_cost, rounded=True)


def usage_trend_from_export(spark: SparkSession, data_dir: str, start="2025-10-01", end="2025-12-31",
                            grace_days: int = 5, min_cost: float = 0, **filters: str) -> DataFrame:
    """Daily trend straight from line items."""
    t = Tables(spark, data_dir)
    rows = _export_rows(t, start, end, grace_days, by_account=False, **filters)
    return R.usage_trend(rows, min_cost, rounded=True)


def report_totals_reconcile(spark: SparkSession, data_dir: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    """Per day, whether the summary, the trend and the stored rollup agree."""
    t = Tables(spark, data_dir)
    rows = _rows(t, start, end)
    summary = R.usage_summary(rows, t.accounts, t.projects, 0)
    return R.reconcile_totals(rows, summary, R.usage_trend(rows, 0)).orderBy("usage_date")


def usage_trend_long(spark: SparkSession, data_dir: str, start=PERIOD[0], end=PERIOD[1],
                     min_cost: float = 0, **filters: str) -> DataFrame:
    """The trend as (day, project, cost) rows, for charts and very many projects."""
    return R.usage_trend_long(_rows(Tables(spark, data_dir), start, end, **filters), min_cost)


def export_usage_report(spark: SparkSession, data_dir: str, start="2025-12-01", end="2025-12-31",
                        folder: str | None = None, **filters: str) -> DataFrame:
    """Writes the December usage sheet as CSV with display headers; returns what was written."""
    from spendlens.session import work_dir
    from spendlens.sources import sinks

    t = Tables(spark, data_dir)
    summary = R.usage_summary(_rows(t, start, end, **filters), t.accounts, t.projects, 0)
    path = sinks.export_usage_report(summary, folder or work_dir(spark, "reports"), start, end)
    return sinks.read_csv_export(spark, path)


def export_accounts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Writes the accounts list as CSV for download; returns what was written."""
    from spendlens.session import work_dir
    from spendlens.sources import sinks

    path = sinks.export_accounts(Tables(spark, data_dir).accounts, folder or work_dir(spark, "exports"))
    return sinks.read_csv_export(spark, path)


def dashboard_report(spark: SparkSession, data_dir: str, start="2025-10-01", end="2025-12-31", min_cost: float = 10,
                     grace_days: int = 5, project_id="", billing_account_id="",
                     service_description="Elastic Compute") -> DataFrame:
    """All figures of the dashboard under one filter, from the stored rollup and from the line items."""
    t = Tables(spark, data_dir)
    filters = {"project_id": project_id, "billing_account_id": billing_account_id, "service_description": service_description}
    stored = R.project_days(_rows(t, start, end, **filters))
    export = R.project_days(_export_rows(t, start, end, grace_days, **filters), rounded=True)
    return R.dashboard_report({"stored": stored, "export": export}, start, end, min_cost)


def customer_monthly_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each customer and sales rep cost per month and currency."""
    t = Tables(spark, data_dir)
    return R.customer_monthly_costs(t.usage, t.projects)


def daily_digest(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_AS_OF, day=None) -> DataFrame:
    """The morning digest of one day: by default, the UTC day before ``as_of``."""
    t = Tables(spark, data_dir)
    return R.daily_digest(t.usage, t.incidents, R.default_range(as_of, end=day)[1])
