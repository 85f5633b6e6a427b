"""Daily cost aggregations over stored usage, as alert rules and reports see it.

Stored costs carry at most two decimals and are read as exact ``decimal(18,2)``;
currency is a label and is never converted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import as_date


def money(col: str = "cost") -> F.Column:
    return F.col(col).cast("decimal(18,2)")


def project_daily_costs(usage: DataFrame) -> DataFrame:
    """Cost per project and day across services, accounts and currencies.

    Every row counts, NULL-account, NULL-service and repeated-key rows included.
    """
    return (usage.groupBy("project_id", "usage_date")
            .agg(F.sum(money()).cast("decimal(18,2)").alias("cost")))


def _with_account(usage: DataFrame) -> DataFrame:
    acct = F.col("billing_account_id")
    return usage.where(acct.isNotNull() & (acct != ""))


def account_daily_costs(usage: DataFrame) -> DataFrame:
    """Cost per billing account and day; rows without an account are skipped."""
    return (_with_account(usage).groupBy("billing_account_id", "usage_date")
            .agg(F.sum(money()).cast("decimal(18,2)").alias("cost")))


def account_project_daily_costs(usage: DataFrame) -> DataFrame:
    """Cost per billing account, day and project; sums to ``account_daily_costs``."""
    return (_with_account(usage).groupBy("billing_account_id", "usage_date", "project_id")
            .agg(F.sum(money()).cast("decimal(18,2)").alias("cost")))


def service_daily_costs(usage: DataFrame) -> DataFrame:
    """Cost per service and day across projects and accounts, with how many projects used it.

    Shows which service drives a day's spend; a NULL service is its own row.
    """
    return (usage.groupBy("service_description", "usage_date")
            .agg(F.sum(money()).cast("decimal(18,2)").alias("cost"),
                 F.countDistinct("project_id").alias("projects")))


def matches(project_id: str | None = None, billing_account_id: str | None = None,
            service_description: str | None = None) -> F.Column:
    """Whether a row has exactly the given values; an empty or NULL parameter matches every row."""
    wanted = {"project_id": project_id, "billing_account_id": billing_account_id,
              "service_description": service_description}
    found = F.lit(True)
    for column, value in wanted.items():
        if value:
            found = found & (F.col(column) == F.lit(value))
    return found


def filter_usage(usage: DataFrame, start, end, project_id: str | None = None,
                 billing_account_id: str | None = None,
                 service_description: str | None = None) -> DataFrame:
    """Stored usage in ``[start, end]`` with optional exact matches.

    An empty or NULL parameter means no filter on that column; a NULL column
    never equals a set parameter. Filters reach the Parquet scan.
    """
    inside = F.col("usage_date").between(F.lit(as_date(start)), F.lit(as_date(end)))
    return usage.where(inside & matches(project_id, billing_account_id, service_description))
