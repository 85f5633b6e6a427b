"""The alert check on hand-made tables with a fixed check time.

Check time 2024-01-31 12:00 UTC: yesterday Y = 2024-01-30, a week earlier H = 2024-01-23.
"""

import re

import pytest
from pyspark.sql import functions as F

from spendlens.operators import alerts as A
from spendlens.operators.rules import rule_windows
from spendlens.plans.alert_check import evaluate_and_render
from tests.helpers import accounts, incidents, no_incidents, projects, rules, usage

AS_OF = "2024-01-31 12:00:00"
Y, H = "2024-01-30", "2024-01-23"


def evaluate(spark, u, r, inc=None, as_of=AS_OF):
    ev = A.evaluate_alerts(u, rule_windows(r, as_of), inc if inc is not None else no_incidents(spark), as_of)
    return ev


def alerts_of(spark, u, r, inc=None, as_of=AS_OF):
    return sorted(tuple(x) for x in evaluate(spark, u, r, inc, as_of).alerts.select(
        "alert_config_id", "entity_id", F.col("usage_date").cast("string"), F.col("cost").cast("string")).collect())


def cards(spark, u, r, acc=None, proj=None, inc=None):
    acc = acc if acc is not None else accounts(spark)
    proj = proj if proj is not None else projects(spark)
    _, rendered = evaluate_and_render(u, r, inc if inc is not None else no_incidents(spark), acc, proj, AS_OF)
    return {(x.alert_config_id, x.entity_id): x.card for x in rendered.collect()}


GROWTH = dict(alert_type="relative", comparison_window="week", threshold_percentage=0.5)


@pytest.fixture(scope="module")
def shop(spark):
    """A shop's costs yesterday and a week before, and rules whose limits lie at, just below or far from them."""
    week = {("checkout", "K10", "Compute"): (240.10, 310.25), ("checkout", "K10", "Queue"): (9.90, 64.75), ("nightly", "K10", "Compute"): (80, 82.50),
            ("archive", "K20", "Storage"): (0.40, 12), ("fresh", None, "Compute"): (None, 700)}
    rows = [(*key, day, cost) for key, costs in week.items() for day, cost in zip((H, Y), costs) if cost is not None]
    limits = rules(spark, GROWTH, dict(GROWTH, threshold_percentage=0.499), dict(GROWTH, threshold_percentage=5.0, service_description="Queue"),
                   dict(GROWTH, threshold_percentage=0.25, dimension="billing"), dict(threshold=457.50, dimension="billing"), dict(threshold=374.99))
    return usage(spark, rows), limits


def test_limits_are_strict_and_growth_needs_history(spark, shop):
    # checkout grew by exactly half, K10 cost exactly 457.50, and fresh has no costs of a week before.
    assert [(rule, entity) for rule, entity, *_ in alerts_of(spark, *shop)] == [
        (1, "archive"), (2, "archive"), (2, "checkout"), (3, "checkout"), (4, "K10"), (4, "K20"), (6, "checkout"), (6, "fresh")]


def test_cards_name_accounts_customers_growth_and_shares(spark, shop):
    found = cards(spark, *shop, acc=accounts(spark, ("K10", "Retail")), proj=projects(spark, ("checkout", "Harbor", "Ana")))
    project, account, unknown = found[2, "checkout"], found[4, "K10"], found[6, "fresh"]
    assert all(part in project for part in ("$375.00", "+50.00%", "$250.00", "`K10 (Retail)`", "Harbor"))
    assert "`K10` (Retail)" in account and "+38.64%" in account
    assert re.findall(r"\d\. `(\w+)`.*\((.*)%\)", account) == [("checkout", "82.0"), ("nightly", "18.0")]
    assert "未知 Billing" in unknown and "未知客户" in unknown


def test_tied_projects_of_an_account_are_listed_by_id(spark):
    day = [("zeta", "db", 30), ("omega", "db", 30), ("mid", "db", 20), ("mid", "web", 25), ("alpha", "web", 30)]
    u = usage(spark, [(project, "B7", service, Y, cost) for project, service, cost in day])
    card = cards(spark, u, rules(spark, dict(dimension="billing", threshold=90.0)))[(1, "B7")]
    assert re.findall(r"\d\. `(\w+)`.*\((.*)%\)", card) == [("mid", "33.3"), ("alpha", "22.2"), ("omega", "22.2")]


def test_window_is_not_summed_and_latest_day_wins(spark):
    u = usage(spark, [("p1", None, "s", "2024-01-28", 60), ("p1", None, "s", "2024-01-29", 60),
                      ("p1", None, "s", Y, 60),
                      ("p2", None, "s", "2024-01-29", 500), ("p2", None, "s", Y, 150)])
    r = rules(spark, dict(threshold=100.0, time_range_days=3))
    assert alerts_of(spark, u, r) == [(1, "p2", Y, "150.00")]


def test_negative_history_and_gaps(spark):
    u = usage(spark, [("p1", None, "s", Y, 500), ("p1", None, "s", H, -10),
                      ("p2", None, "s", Y, 500), ("p2", None, "s", H, 100)])
    assert alerts_of(spark, u, rules(spark, GROWTH)) == [(1, "p2", Y, "500.00")]


def test_pending_suppression_boundary(spark):
    u = usage(spark, [("p1", None, "s", Y, 500), ("p2", None, "s", Y, 500), ("p3", None, "s", Y, 500)])
    inc = incidents(spark,
                    dict(alert_config_id=1, project_id="p1", created_at=_ts("2024-01-30 12:00:00")),
                    dict(alert_config_id=1, project_id="p2", created_at=_ts("2024-01-30 11:59:59")),
                    dict(alert_config_id=2, project_id="p3", created_at=_ts("2024-01-31 11:00:00")))
    r = rules(spark, dict(threshold=100.0))
    assert [a[1] for a in alerts_of(spark, u, r, inc)] == ["p2", "p3"]


def test_handled_suppression_covers_projects_only(spark):
    u = usage(spark, [("p1", "A1", "s", Y, 500)])
    inc = incidents(spark,
                    dict(alert_config_id=9, project_id="p1", status="handled", handled_at=_ts("2024-01-29 12:00:00")),
                    dict(alert_config_id=9, billing_account_id="A1", status="handled",
                         handled_at=_ts("2024-01-29 12:00:00")))
    r = rules(spark, dict(threshold=100.0), dict(dimension="billing", threshold=100.0))
    assert alerts_of(spark, u, r, inc) == [(2, "A1", Y, "500.00")]


def test_target_lists(spark):
    u = usage(spark, [("p1", None, "s", Y, 500), ("p2", None, "s", Y, 500)])
    r = rules(spark, dict(threshold=100.0, project_ids=None), dict(threshold=100.0, project_ids=[]),
              dict(threshold=100.0, project_ids=["p1", "p1"]), dict(threshold=100.0, project_ids=["nope"]),
              dict(threshold=100.0, billing_account_ids=["X"]))
    got = alerts_of(spark, u, r)
    assert [(a[0], a[1]) for a in got] == [(1, "p1"), (1, "p2"), (2, "p1"), (2, "p2"), (3, "p1"),
                                          (5, "p1"), (5, "p2")]


def test_missing_or_empty_account_counts_for_project_rules_only(spark):
    u = usage(spark, [("p1", None, "s", Y, 500), ("p2", "", "s", Y, 500)])
    r = rules(spark, dict(threshold=100.0), dict(dimension="billing", threshold=100.0))
    assert [(a[0], a[1]) for a in alerts_of(spark, u, r)] == [(1, "p1"), (1, "p2")]


def test_many_rules_are_all_evaluated(spark):
    u = usage(spark, [("p1", None, "s", Y, 500)])
    r = rules(spark, *[dict(threshold=float(i + 1)) for i in range(101)])
    assert len(alerts_of(spark, u, r)) == 101


def test_service_filter_and_lookback(spark):
    u = usage(spark, [("p1", None, "Compute", "2024-01-25", 500), ("p1", None, "Storage", Y, 500)])
    r = rules(spark, dict(threshold=100.0, service_description="Compute", time_range_days=7),
              dict(threshold=100.0, service_description="compute", time_range_days=7),
              dict(threshold=100.0, service_description="Compute", time_range_days=3),
              dict(threshold=100.0, time_range_days=-2))
    assert alerts_of(spark, u, r) == [(1, "p1", "2024-01-25", "500.00")]


def test_month_and_day_count_lags(spark):
    u = usage(spark, [("p1", None, "s", Y, 300), ("p1", None, "s", "2023-12-31", 100),
                      ("p2", None, "s", Y, 300), ("p2", None, "s", "2024-01-27", 100)])
    r = rules(spark, dict(alert_type="relative", comparison_window="month", threshold_percentage=1.0,
                          project_ids=["p1"]),
              dict(alert_type="relative", comparison_window="3", threshold_percentage=1.0, project_ids=["p2"]))
    assert alerts_of(spark, u, r) == [(1, "p1", Y, "300.00"), (2, "p2", Y, "300.00")]


def test_growth_below_minus_one_fires_on_a_day_without_usage(spark):
    # Made-up rule with a ratio below -100 %: a day with no usage (cost 0) still grows "enough".
    u = usage(spark, [("p1", None, "s", H, 100), ("p1", None, "s", "2024-01-29", 5)])
    r = rules(spark, dict(alert_type="relative", comparison_window="week", threshold_percentage=-1.5))
    assert alerts_of(spark, u, r) == [(1, "p1", Y, "0.00")]


def test_attributed_account_is_latest_non_empty(spark):
    u = usage(spark, [("p1", "A1", "s", "2024-01-29", 10), ("p1", "A2", "s", "2024-01-29", 10),
                      ("p1", "", "s", Y, 500), ("p1", "A0", "s", "2024-01-28", 10)])
    ev = evaluate(spark, u, rules(spark, dict(threshold=100.0, time_range_days=3)))
    assert [tuple(r) for r in ev.attributed.select("entity_id", "billing_account_id").collect()] == [("p1", "A2")]


def _ts(text):
    import datetime as dt

    return dt.datetime.fromisoformat(text)


def test_no_live_window_gives_no_alerts(spark):
    u = usage(spark, [("p1", "A1", "s", Y, 500)])
    r = rules(spark, dict(threshold=1.0, time_range_days=-2), dict(threshold=1.0, is_active=False))
    assert alerts_of(spark, u, r) == []
    assert cards(spark, u, r) == {}


def test_comparison_with_later_days_reads_only_its_own_range(spark):
    rows = [("p1", None, "s", "2024-01-22", 900), ("p1", None, "s", "2024-01-25", 100), ("p1", None, "s", "2024-01-26", 300),
            ("p1", None, "s", "2024-01-29", 100)]
    ahead = dict(alert_type="relative", comparison_window="-3", threshold_percentage=0.5)
    found = alerts_of(spark, usage(spark, rows), rules(spark, *(dict(time_range_days=n, **ahead) for n in (5, 8, 12))))
    # Over 5 days the check reads the 29th and 30th only, over 8 days also the 26th; the latest match wins.
    assert found == [(2, "p1", "2024-01-26", "300.00"), (3, "p1", "2024-01-26", "300.00")]


def test_only_breaching_days_reach_the_checks(spark):
    u = usage(spark, [("p1", None, "s", Y, 500)])
    dates = ["2024-01-29", "2024-01-30", "2024-01-31"]
    scan = A.plan_rule_scan(rule_windows(rules(spark, dict(threshold=100.0, time_range_days=3)), check_dates=dates))
    found = A.breaches(u, scan)
    assert [str(r.check_date) for r in found.collect()] == ["2024-01-31"]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode(filter(") < plan.index("threshold_dec")
