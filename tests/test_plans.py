"""Plan shape: filters reach the scan, no Python in the hot path, plan size independent of rule count."""

import contextlib
import io
import re

from spendlens.jobs import alerts, reports
from spendlens.operators import alerts as A
from spendlens.operators.rules import rule_windows
from tests.helpers import rules, usage


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_alert_plan_stays_in_the_jvm(spark, sf001):
    plan = plan_of(alerts.evaluate_alerts(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "BroadcastHashJoin" in plan
    assert re.search(r"PushedFilters: \[.*usage_date", plan)


def test_report_plan_stays_in_the_jvm(spark, sf001):
    assert "Python" not in plan_of(reports.usage_summary(spark, sf001))


def test_plan_size_does_not_grow_with_rules(spark):
    u = usage(spark, [("p1", None, "s", "2024-01-30", 500)])

    def size(n):
        r = rules(spark, *[dict(threshold=float(i % 7 + 1), time_range_days=i % 5 + 1) for i in range(n)])
        ev = A.evaluate_alerts(u, rule_windows(r, "2024-01-31 12:00:00"), None)
        return len([line for line in plan_of(ev.alerts).splitlines() if re.match(r"^\(\d+\) ", line)])

    assert size(7) == size(1000)


def test_shuffled_rule_join_gives_the_same_alerts(spark, sf001, monkeypatch):
    expected = sorted(map(tuple, alerts.evaluate_alerts(spark, sf001).collect()))
    monkeypatch.setattr(A, "MAX_BROADCAST_RULE_DAYS", 0)
    shuffled = alerts.evaluate_alerts(spark, sf001)
    assert "_salt" in plan_of(shuffled)
    assert sorted(map(tuple, shuffled.collect())) == expected


def test_service_is_a_join_key(spark, sf001):
    """Usage meets only the rules that name its service or none, so many services cost no more than few."""
    plan = plan_of(alerts.evaluate_alerts(spark, sf001))
    keys = re.findall(r"Left keys \[\d+\]: \[(usage_date[^\]]*)\]", plan)
    assert any("_for" in k for k in keys) and "NestedLoop" not in plan
