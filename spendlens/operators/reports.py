"""Dashboard reports over stored daily usage (or straight from line items).

Each row's cost is rounded half up to cents before it is summed. Reports
aggregate to (project, day) first, then per project or per day, so the shuffle
carries one row per project-day rather than per stored row. Result maps hold
one entry per day of a project (bounded by the range) or per project of a day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.dates import as_date, day_text, utc_date
from spendlens.functions.money import cents
from spendlens.session import materialize
from spendlens.sources.readers import dedupe_project_info

UNKNOWN = "Unknown"


def _first_key() -> F.Column:
    """Orders a row by (account, currency) with NULLs last."""
    return F.struct(F.col("billing_account_id").isNull().alias("_an"), F.col("billing_account_id").alias("_a"),
                    F.col("currency").isNull().alias("_cn"), F.col("currency").alias("_c"))


def project_days(rows: DataFrame, rounded: bool = False) -> DataFrame:
    """Per (project, day): summed cents and the day's first (account, currency)."""
    cost = F.col("cost").cast("decimal(18,2)") if rounded else cents("cost")
    return (rows.groupBy("project_id", "usage_date")
            .agg(F.sum(cost).cast("decimal(18,2)").alias("cost"), F.min(_first_key()).alias("_first")))


def flag_costly_days(days: DataFrame, min_cost: float) -> DataFrame:
    """Marks project-days whose cost is strictly above ``min_cost`` (never when it is 0 or less)."""
    m = F.lit(min_cost).cast("decimal(38,6)")
    return days.withColumn("costly", F.lit(min_cost > 0) & (F.col("cost") > m))


def qualifying_projects(days: DataFrame, min_cost: float, floor_at_zero: bool = False) -> DataFrame:
    """Keeps all days of projects whose cost on some day reaches ``min_cost``.

    Tests the daily value, not the total. ``floor_at_zero`` takes the greater of
    0 and the peak, as the trend does, so at ``min_cost`` 0 a project with only
    negative days still qualifies there.
    """
    peak = F.max("cost").over(Window.partitionBy("project_id"))
    if floor_at_zero:
        peak = F.greatest(peak, F.lit(0).cast("decimal(18,2)"))
    return (days.withColumn("_peak", peak)
            .where(F.col("_peak") >= F.lit(min_cost).cast("decimal(38,6)")).drop("_peak"))


def _names(df: DataFrame, accounts: DataFrame, projects: DataFrame | None) -> DataFrame:
    acc = accounts.select(F.col("billing_account_id").alias("_acc"), F.col("display_name").alias("_name"))
    out = df.join(acc, df["billing_account_id"] == acc["_acc"], "left")
    out = out.withColumn("billing_name",
                         F.when(F.col("_acc").isNull(), F.lit(UNKNOWN)).otherwise(F.col("_name")))
    out = out.drop("_acc", "_name")
    if projects is None:
        return out
    p = dedupe_project_info(projects).select(F.col("project_id").alias("_pid"), "customer_name", "sales_rep")
    out = out.join(p, out["project_id"] == p["_pid"], "left")
    missing = F.col("_pid").isNull()
    return (out.withColumn("customer_name", F.when(missing, F.lit(UNKNOWN)).otherwise(F.col("customer_name")))
            .withColumn("sales_rep", F.when(missing, F.lit(UNKNOWN)).otherwise(F.col("sales_rep")))
            .drop("_pid"))


def usage_summary(rows: DataFrame, accounts: DataFrame, projects: DataFrame | None,
                  min_cost: float = 0, rounded: bool = False) -> DataFrame:
    """One row per project: daily costs, total, first-seen account and currency, names.

    ``daily_costs`` maps ``yyyy-MM-dd`` to the day's cost; the first account and
    currency are those of the smallest (day, account, currency), NULLs last. A
    project is kept when some day's cost reaches ``min_cost``. Ordered by total
    descending. Pass ``projects=None`` to leave out customer fields.
    """
    days = project_days(rows, rounded)
    per = (days.groupBy("project_id")
           .agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct(day_text("usage_date"), "cost"))))
                .alias("daily_costs"),
                F.sum("cost").cast("decimal(18,2)").alias("total_cost"),
                F.max("cost").alias("_peak"),
                F.min(F.struct("usage_date", "_first")).alias("_f"))
           .where(F.col("_peak") >= F.lit(min_cost).cast("decimal(38,6)"))
           .select("project_id", F.col("_f._first._a").alias("billing_account_id"),
                   F.col("_f._first._c").alias("currency"), "daily_costs", "total_cost"))
    out = _names(per, accounts, projects)
    cols = ["project_id", "billing_account_id", "billing_name"]
    if projects is not None:
        cols += ["customer_name", "sales_rep"]
    cols += ["currency", "daily_costs", "total_cost"]
    out = out.select(*cols)
    if projects is not None:
        out = out.withColumn("cost", F.col("total_cost"))
    return out.orderBy(F.desc("total_cost"), "project_id")


def usage_trend(rows: DataFrame, min_cost: float = 0, rounded: bool = False) -> DataFrame:
    """One row per day with data: each qualifying project's cost and their total.

    A project qualifies when the greater of 0 and its largest daily cost reaches
    ``min_cost``. A day whose projects all fail stays, with cost 0. ``currency``
    is that of the day's row with the smallest (account, currency), NULLs last.
    """
    days = project_days(rows, rounded)
    peak = F.greatest(F.max("cost").over(Window.partitionBy("project_id")), F.lit(0).cast("decimal(18,2)"))
    q = days.withColumn("_q", peak >= F.lit(min_cost).cast("decimal(38,6)"))
    return (q.groupBy("usage_date")
            .agg(F.min("_first").alias("_f"),
                 F.map_from_entries(F.sort_array(F.collect_list(
                     F.when(F.col("_q"), F.struct("project_id", "cost"))))).alias("project_costs"),
                 F.coalesce(F.sum(F.when(F.col("_q"), F.col("cost"))), F.lit(0)).cast("decimal(18,2)").alias("cost"))
            .select("usage_date", F.col("_f._c").alias("currency"), "project_costs", "cost")
            .orderBy("usage_date"))


def usage_kpis(summary: DataFrame) -> DataFrame:
    """Grand total and project count of a summary; 0.00 and 0 when it is empty."""
    return summary.agg(
        F.coalesce(F.sum("total_cost"), F.lit(0)).cast("decimal(18,2)").alias("total_cost"),
        F.count(F.lit(1)).cast("bigint").alias("project_count"))


def _ranked(df: DataFrame, value: str, k: int) -> DataFrame:
    top = df.orderBy(F.desc(value), F.asc("project_id")).limit(k)
    w = Window.orderBy(F.desc(value), F.asc("project_id"))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_projects(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` costliest projects by total, ties by project id."""
    return _ranked(summary.select("project_id", "total_cost"), "total_cost", k).select(
        "rank", "project_id", "total_cost")


def top_projects_on_day(summary: DataFrame, days: DataFrame, day, k: int = 10) -> DataFrame:
    """The ``k`` summary projects costing most on ``day``; absent days count as 0."""
    on_day = days.where(F.col("usage_date") == F.lit(as_date(day))).select("project_id", F.col("cost").alias("_c"))
    cand = summary.select("project_id").join(on_day, "project_id", "left").select(
        "project_id", F.coalesce("_c", F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("day_cost"))
    return _ranked(cand, "day_cost", k).select("rank", "project_id", "day_cost")


def trend_top_n_other(trend: DataFrame, days: DataFrame, summary: DataFrame, n: int = 10) -> DataFrame:
    """Chart series: the period's ``n`` costliest projects per day, plus ``Other``.

    A top project appears on a day when its cost is non-zero. ``Other`` is the
    day total minus the top projects' costs, shown only above 0.01 and only
    when the period has more than ``n`` projects (one bounded count). The top
    list has at most ``n`` rows, so it is broadcast.
    """
    top = F.broadcast(top_projects(summary, n).select("project_id"))
    top_days = days.join(top, "project_id").select("usage_date", "project_id", "cost")
    series = top_days.where(F.col("cost") != 0).select(
        "usage_date", F.col("project_id").alias("series"), F.col("cost").cast("decimal(18,2)").alias("cost"))
    # Whether the period has more than n projects: count at most n + 1 of them.
    if summary.select("project_id").limit(n + 1).count() <= n:
        return series
    top_sum = top_days.groupBy("usage_date").agg(F.sum("cost").alias("_top"))
    other = (trend.select("usage_date", F.col("cost").alias("_total"))
             .join(top_sum, "usage_date", "left")
             .select("usage_date", F.lit("Other").alias("series"),
                     (F.col("_total") - F.coalesce(F.col("_top"), F.lit(0))).cast("decimal(18,2)").alias("cost"))
             .where(F.col("cost") > F.lit(0.01).cast("decimal(18,2)")))
    return series.unionByName(other)


def usage_sheet(summary: DataFrame, days: DataFrame, start, end) -> DataFrame:
    """Project × day matrix in long form: every calendar day of the range for every project.

    A day without usage costs 0.00; ``total_cost`` and ``currency`` repeat the
    project's summary values.
    """
    grid = summary.select("project_id", "total_cost", "currency",
                          F.explode(F.sequence(F.lit(as_date(start)), F.lit(as_date(end)))).alias("usage_date"))
    d = days.select("project_id", "usage_date", F.col("cost").alias("_c"))
    return grid.join(d, ["project_id", "usage_date"], "left").select(
        "project_id", "usage_date", F.coalesce("_c", F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("cost"),
        "total_cost", "currency")


def enrich_projects(usage: DataFrame, accounts: DataFrame, projects: DataFrame) -> DataFrame:
    """Each (project, account) pair seen in usage, with account name, customer and sales rep."""
    pairs = usage.select("project_id", "billing_account_id").distinct()
    return _names(pairs, accounts, projects).select(
        "project_id", "billing_account_id", "billing_name", "customer_name", "sales_rep")


def export_rows(window: DataFrame, by_account: bool = True) -> DataFrame:
    """Line items rolled up for the reports read straight from the export.

    Summed exactly and rounded to cents per (project, account, day, currency),
    or per (day, project, currency) for the trend.
    """
    keys = ["project_id", "billing_account_id", "usage_date", "currency"] if by_account else \
        ["project_id", "usage_date", "currency"]
    out = window.groupBy(*keys).agg(cents(F.sum(F.col("cost").cast("decimal(38,6)"))).alias("cost"))
    if not by_account:
        out = out.withColumn("billing_account_id", F.lit(None).cast("string"))
    return out


def reconcile_totals(rows: DataFrame, summary: DataFrame, trend: DataFrame) -> DataFrame:
    """Per day, the stored rollup, summary and trend totals, and whether they agree."""
    rollup = rows.groupBy("usage_date").agg(F.sum(cents("cost")).cast("decimal(18,2)").alias("rollup_total"))
    summ = (summary.select(F.explode("daily_costs").alias("_d", "_c"))
            .groupBy(F.to_date("_d").alias("usage_date"))
            .agg(F.sum("_c").cast("decimal(18,2)").alias("summary_total")))
    tr = trend.select("usage_date", F.col("cost").alias("trend_total"))
    j = rollup.join(summ, "usage_date", "left").join(tr, "usage_date", "left")
    zero = F.lit(0).cast("decimal(18,2)")
    j = j.withColumn("summary_total", F.coalesce("summary_total", zero).cast("decimal(18,2)"))
    j = j.withColumn("trend_total", F.coalesce("trend_total", zero).cast("decimal(18,2)"))
    agree = (F.col("rollup_total") == F.col("summary_total")) & (F.col("rollup_total") == F.col("trend_total"))
    return j.select("usage_date", "rollup_total", "summary_total", "trend_total", agree.alias("agree"))


def default_range(as_of, start=None, end=None) -> tuple[dt.date, dt.date]:
    """Report range defaults: end is the UTC day before ``as_of``, start is end."""
    end = as_date(end) if end else utc_date(as_of) - dt.timedelta(days=1)
    start = as_date(start) if start else end
    return start, end


def usage_trend_long(rows: DataFrame, min_cost: float = 0) -> DataFrame:
    """The trend in long form: one row per (day, qualifying project) with its cost.

    Carries the same numbers as ``usage_trend`` without building one map per
    day, so no row grows with the number of projects.
    """
    days = project_days(rows)
    peak = F.greatest(F.max("cost").over(Window.partitionBy("project_id")), F.lit(0).cast("decimal(18,2)"))
    return (days.withColumn("_peak", peak).where(F.col("_peak") >= F.lit(min_cost).cast("decimal(38,6)"))
            .select("usage_date", "project_id", "cost"))


def dashboard_report(sources: dict[str, DataFrame], start, end, min_cost: float, k: int = 10) -> DataFrame:
    """The dashboard's figures in long form, for each source of project-day costs.

    Sections: ``total`` and ``projects`` over the projects with some day at or above ``min_cost``; ``top``, the
    ``k`` costliest; ``sheet``, each project on each day of the range; ``chart``, the top projects' non-zero days and
    ``Other``, what the rest cost when above 0.01. ``total`` and ``projects`` are there even without any rows.
    """
    days = None
    for name, rows in sources.items():
        part = qualifying_projects(rows, min_cost).select(F.lit(name).alias("source"), "project_id", "usage_date", "cost")
        days = part if days is None else days.unionByName(part)
    days = materialize(days)
    totals = days.groupBy("source", "project_id").agg(F.sum("cost").alias("amount"))
    order = Window.partitionBy("source").orderBy(F.desc("amount"), "project_id")
    top = totals.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k).drop("_rank")

    def section(rows: DataFrame, name: str, item="project_id", day: bool = False) -> DataFrame:
        item = F.col(item) if isinstance(item, str) else item
        return rows.select("source", F.lit(name).alias("section"),
                           (F.col("usage_date") if day else F.lit(None).cast("date")).alias("usage_date"),
                           item.alias("item"), F.col("amount").cast("decimal(18,2)").alias("amount"))

    nothing = F.lit(None).cast("string")
    per_source = totals.groupBy("source").agg(F.sum("amount").alias("_total"), F.count("*").alias("_projects"))
    names = days.sparkSession.createDataFrame([(name,) for name in sources], "source string")
    per_source = names.join(per_source, "source", "left").na.fill(0)
    calendar = F.explode(F.sequence(F.lit(as_date(start)), F.lit(as_date(end)))).alias("usage_date")
    sheet = (totals.select("source", "project_id", calendar).join(days, ["source", "project_id", "usage_date"], "left")
             .withColumn("amount", F.coalesce("cost", F.lit(0))))
    best = F.broadcast(top.select("source", "project_id"))  # at most k rows a source
    chart = days.join(best, ["source", "project_id"]).where(F.col("cost") != 0).withColumnRenamed("cost", "amount")
    other = (days.join(best, ["source", "project_id"], "left_anti").groupBy("source", "usage_date")
             .agg(F.sum("cost").alias("amount")).where(F.col("amount") > F.lit(0.01).cast("decimal(18,2)")))
    parts = [section(per_source.withColumnRenamed("_total", "amount"), "total", nothing),
             section(per_source.withColumnRenamed("_projects", "amount"), "projects", nothing),
             section(top, "top"), section(sheet, "sheet", day=True), section(chart, "chart", day=True),
             section(other, "chart", F.lit("Other"), day=True)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def customer_monthly_costs(usage: DataFrame, projects: DataFrame) -> DataFrame:
    """Cost per month, customer, sales rep and currency, with the number of projects.

    Each project belongs to one customer, so no cost counts twice; one without a stored customer row is ``Unknown``.
    """
    per = (usage.groupBy("project_id", F.trunc("usage_date", "month").alias("usage_month"), "currency")
           .agg(F.sum(cents("cost")).alias("cost")))
    owner = dedupe_project_info(projects).withColumnRenamed("project_id", "_pid")
    named = per.join(owner, F.col("project_id") == F.col("_pid"), "left")
    names = {c: F.when(F.col("_pid").isNull(), F.lit(UNKNOWN)).otherwise(F.col(c)) for c in ("customer_name", "sales_rep")}
    return (named.withColumns(names).groupBy("usage_month", "customer_name", "sales_rep", "currency")
            .agg(F.count("project_id").alias("projects"), F.sum("cost").cast("decimal(18,2)").alias("cost")))


def daily_digest(usage: DataFrame, incidents: DataFrame, day) -> DataFrame:
    """What each project cost on ``day``, the day before and a week before, its costliest service and its open incidents.

    Projects with neither usage on these days nor an open incident of the day are left out, as are rows without a project.
    """
    day = as_date(day)
    before, week = day - dt.timedelta(days=1), day - dt.timedelta(days=7)
    on = lambda when: F.sum(F.when(F.col("usage_date") == F.lit(when), cents("cost")))
    services = (usage.where(F.col("usage_date").isin(day, before, week)).groupBy("project_id", "service_description")
                .agg(on(day).alias("cost"), on(before).alias("day_before"), on(week).alias("week_before")))
    # The greatest cost wins, then the smallest name: the least of (-cost, name).
    ranked = F.when(F.col("service_description").isNotNull() & F.col("cost").isNotNull(), F.struct((-F.col("cost")).alias("less"), "service_description"))
    pending = incidents.where((F.col("status") == "pending") & (F.col("usage_date") == day.isoformat())).groupBy("project_id").agg(F.count("*").alias("open_incidents"))
    costs = services.groupBy("project_id").agg(*(F.sum(c).alias(c) for c in ("cost", "day_before", "week_before")), F.min(ranked).alias("_top"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(18,2)").alias(c)
    return (costs.join(pending, "project_id", "full").where(F.col("project_id") != "")
            .select("project_id", F.lit(day).alias("usage_date"), zero("cost"), zero("day_before"), zero("week_before"),
                    F.col("_top.service_description").alias("top_service"), F.coalesce("open_incidents", F.lit(0)).cast("long").alias("open_incidents")))
