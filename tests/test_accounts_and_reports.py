"""Accounts, delivery and report edge cases on hand-made rows."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from spendlens.operators import reports as R
from spendlens.sources import schemas, sinks
from spendlens.sources.readers import dedupe_project_info, flatten_account_pages
from tests.helpers import accounts, projects, usage


def pages(spark, *bodies):
    return spark.createDataFrame([(i + 1, None, b) for i, b in enumerate(bodies)], schemas.ACCOUNT_PAGES)


def page_body(*entries, token=None):
    return json.dumps({"billingAccounts": list(entries), "nextPageToken": token}, ensure_ascii=False)


def test_flatten_pages(spark):
    p = pages(spark,
              page_body({"name": "billingAccounts/A1", "displayName": "Acme 股份", "open": True},
                        {"displayName": "no name"}, {"name": "billingAccounts/A2"}),
              json.dumps({"nextPageToken": None}),
              page_body({"name": "billingAccounts/A1", "displayName": "Acme renamed"}))
    got = [tuple(r) for r in flatten_account_pages(p).orderBy("page_no", "position").collect()]
    assert got == [(1, 0, "A1", "Acme 股份"), (1, 1, "", "no name"), (1, 2, "A2", ""), (3, 0, "A1", "Acme renamed")]


def test_dedupe_never_mixes_rows(spark):
    p = projects(spark, ("p1", "Cust A", None), ("p1", None, "Rep B"), ("p2", "C", "R"), ("p2", "C", "R"))
    got = {r.project_id: (r.customer_name, r.sales_rep) for r in dedupe_project_info(p).collect()}
    assert got == {"p1": ("Cust A", None), "p2": ("C", "R")}


def test_summary_first_account_and_names(spark):
    u = usage(spark, [("p1", None, "s", "2024-01-01", 1.005), ("p1", "B", "s", "2024-01-01", 2),
                      ("p1", "A", "s", "2024-01-02", 3), ("p2", "Z", "s", "2024-01-01", 100),
                      ("p3", "A", "s", "2024-01-01", -5)])
    s = R.usage_summary(u, accounts(spark, ("B", "Bee")), projects(spark, ("p2", "Cust", None)), 0)
    got = {r.project_id: (r.billing_account_id, r.billing_name, r.customer_name, r.sales_rep, str(r.total_cost),
                          {k: str(v) for k, v in r.daily_costs.items()}) for r in s.collect()}
    assert got == {
        "p1": ("B", "Bee", "Unknown", "Unknown", "6.01", {"2024-01-01": "3.01", "2024-01-02": "3.00"}),
        "p2": ("Z", "Unknown", "Cust", None, "100.00", {"2024-01-01": "100.00"}),
    }


def test_trend_keeps_days_of_non_qualifying_projects(spark):
    u = usage(spark, [("p1", "A", "s", "2024-01-01", 5), ("p2", "A", "s", "2024-01-02", 500)])
    t = {str(r.usage_date): (str(r.cost), dict(r.project_costs)) for r in R.usage_trend(u, 100).collect()}
    assert t["2024-01-01"] == ("0.00", {})
    assert t["2024-01-02"][0] == "500.00"
    only_negative = usage(spark, [("p1", "A", "s", "2024-01-01", -5)])
    assert [str(r.cost) for r in R.usage_trend(only_negative, 0).collect()] == ["-5.00"]
    assert R.usage_summary(only_negative, accounts(spark), None, 0).count() == 0


def test_other_series_threshold(spark):
    rows = []
    for i in range(11):
        rows.append((f"p{i:02d}", "A", "s", "2024-01-01", 100 + i))
    rows += [("p00", "A", "s", "2024-01-02", 50)]
    u = usage(spark, rows + [("p00", "A", "s", "2024-01-03", 1)])
    days = R.project_days(u)
    summary = R.usage_summary(u, accounts(spark), None, 0)
    out = R.trend_top_n_other(R.usage_trend(u, 0), days, summary, 10)
    other = {str(r.usage_date): str(r.cost) for r in out.where("series = 'Other'").collect()}
    assert other == {"2024-01-01": "101.00"}  # p01 (101 in total) is the one left out of the top 10
    small = usage(spark, [("p0", "A", "s", "2024-01-01", 1.0), ("p1", "A", "s", "2024-01-01", 0.01),
                          ("p2", "A", "s", "2024-01-01", 0.02)])
    for remainder_project, shown in (("p1", False), ("p2", True)):
        u2 = small.where(F.col("project_id").isin("p0", remainder_project))
        out2 = R.trend_top_n_other(R.usage_trend(u2, 0), R.project_days(u2),
                                   R.usage_summary(u2, accounts(spark), None, 0), 1)
        assert (out2.where("series = 'Other'").count() == 1) is shown


def test_kpis_on_empty_input(spark):
    empty = R.usage_summary(usage(spark, [("p1", "A", "s", "2024-01-01", 5)]), accounts(spark), None, 100)
    assert [tuple(map(str, r)) for r in R.usage_kpis(empty).collect()] == [("0.00", "0")]


def test_costly_flag_and_qualifying_boundary(spark):
    u = usage(spark, [("p1", "A", "s", "2024-01-01", 100), ("p1", "A", "s", "2024-01-02", 1),
                      ("p2", "A", "s", "2024-01-01", 99.99)])
    days = R.project_days(u)
    flags = {(r.project_id, str(r.usage_date)): r.costly for r in R.flag_costly_days(days, 100).collect()}
    assert not any(flags.values())
    assert sorted((r.project_id, str(r.usage_date)) for r in R.qualifying_projects(days, 100).collect()) == [
        ("p1", "2024-01-01"), ("p1", "2024-01-02")]


def test_delivery_records_each_message(spark):
    outbox = spark.createDataFrame(
        [("m1", "webhook", "https://hooks.invalid/ok", "hello", "{}"),
         ("m2", "webhook", "https://hooks.invalid/down", "hello", "{}"),
         ("m3", "email", "ops@example.invalid", "hello", None)],
        "message_id string, channel string, target string, message string, payload string")

    def transport(channel, target, message, payload):
        if target.endswith("/down"):  # made-up endpoints: this one plays an unreachable hook
            return "failed", f"unreachable {target}"
        return "sent", channel

    got = {r.message_id: r.status for r in sinks.deliver(outbox, transport).collect()}
    assert got == {"m1": "sent", "m2": "failed", "m3": "sent"}
    done = spark.createDataFrame([("m1", "webhook", "x", "sent", "")], sinks.DELIVERY_SCHEMA)
    assert [r.message_id for r in sinks.pending_messages(outbox, done).orderBy("message_id").collect()] == ["m2", "m3"]


def test_report_export_has_display_headers_and_refuses_empty(spark):
    import os
    import pytest
    from spendlens.session import work_dir

    u = usage(spark, [("p1", "A", "s", "2024-01-02", 5), ("p2", None, "s", "2024-01-01", 7)])
    summary = R.usage_summary(u, accounts(spark, ("A", "")), projects(spark), 0)
    folder = work_dir(spark, "test-export")
    path = sinks.export_usage_report(summary, folder, "2024-01-01", "2024-01-03")
    assert os.path.basename(path) == "usage_2024-01-01_2024-01-03"
    back = sinks.read_csv_export(spark, path)
    assert back.columns == ["Project ID", "Billing Account", "Billing Name", "Customer", "Sales Rep",
                            "2024-01-01", "2024-01-02", "2024-01-03", "Total", "Currency"]
    rows = {r["Project ID"]: (r["Billing Name"], r["2024-01-01"], r["2024-01-02"], r["Total"]) for r in back.collect()}
    assert rows == {"p1": ("", "0.00", "5.00", "5.00"), "p2": ("Unknown", "7.00", "0.00", "7.00")}
    with pytest.raises(ValueError):
        sinks.export_usage_report(summary.limit(0), folder, "2024-01-01", "2024-01-03")
