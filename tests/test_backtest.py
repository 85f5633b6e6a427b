"""The one-plan backtest against a brute-force loop of individual checks."""

import datetime as dt

from pyspark.sql import functions as F

from spendlens.operators import alerts as A
from spendlens.operators.incidents import open_incidents
from spendlens.operators.rules import rule_windows
from spendlens.plans.backtest import replay_alert_history
from tests.helpers import incidents, rules, usage

FIRST, LAST, EVERY = dt.datetime(2024, 1, 29, 3), dt.datetime(2024, 2, 2, 21), 6


def brute_force(spark, u, r, initial):
    state = initial.where(F.col("created_at") < F.lit(FIRST))
    replayed = []
    t = FIRST
    while t <= LAST:
        at_t = state.withColumn("status", F.when(
            (F.col("status") == "handled") & (F.col("handled_at") > F.lit(t)), F.lit("pending")
        ).otherwise(F.col("status")))
        ev = A.evaluate_alerts(u, rule_windows(r, t), at_t, t)
        alerts_df = ev.alerts.join(ev.attributed, A.ALERT_KEY, "left").join(
            ev.scan.windows.select(*A.RULE_KEY, "threshold", "threshold_percentage"), A.RULE_KEY
        ).checkpoint(eager=True)
        alerts = alerts_df.collect()
        for a in alerts:
            replayed.append((t, a.alert_config_id, a.entity_id, str(a.usage_date), str(a.cost)))
        if alerts:
            new = open_incidents(alerts_df, t).withColumn("cost", F.col("cost").cast("double"))
            state = state.unionByName(new.select(state.columns)).checkpoint(eager=True)
        t += dt.timedelta(hours=EVERY)
    return sorted(replayed)


def test_backtest_matches_check_by_check(spark):
    days = [(dt.date(2024, 1, 20) + dt.timedelta(days=i)).isoformat() for i in range(15)]
    rows = []
    for i, d in enumerate(days):
        rows += [("p1", "A1", "s", d, 100 + 40 * (i % 3)), ("p2", "A1", "t", d, 50 + 30 * (i % 4)),
                 ("p3", None, "s", d, 300 if i % 5 == 0 else 20), ("p4", "", "s", d, -5)]
    u = usage(spark, rows)
    r = rules(spark, dict(threshold=120.0), dict(threshold=150.0, time_range_days=2),
              dict(dimension="billing", threshold=200.0),
              dict(alert_type="relative", comparison_window="3", threshold_percentage=0.2),
              dict(dimension="billing", alert_type="relative", comparison_window="week", threshold_percentage=0.1),
              dict(alert_type="relative", comparison_window="-3", threshold_percentage=0.2, time_range_days=6),
              dict(alert_type="relative", comparison_window="-3", threshold_percentage=0.2, time_range_days=9),
              dict(threshold=10.0, service_description="t", project_ids=["p2", "zz"]))
    # Made-up earlier incidents: a pending one still inside the first day, and handlings during the period.
    initial = incidents(
        spark,
        dict(alert_config_id=1, project_id="p1", created_at=dt.datetime(2024, 1, 28, 20)),
        dict(alert_config_id=3, billing_account_id="A1", status="handled", created_at=dt.datetime(2024, 1, 28, 23),
             handled_at=dt.datetime(2024, 1, 29, 10)),
        dict(alert_config_id=9, project_id="p3", status="handled", created_at=dt.datetime(2024, 1, 20),
             handled_at=dt.datetime(2024, 1, 30, 8)),
        dict(alert_config_id=2, project_id="p1", status="handled", created_at=dt.datetime(2024, 1, 25),
             handled_at=None),
        dict(alert_config_id=4, project_id="p2", created_at=dt.datetime(2024, 1, 30)))
    plan = replay_alert_history(spark, u, r, initial, FIRST, LAST, every_hours=EVERY)
    got = sorted((row.check_time.replace(tzinfo=None), row.alert_config_id, row.entity_id, str(row.usage_date),
                  str(row.cost)) for row in plan.collect())
    expected = brute_force(spark, u, r, initial)
    assert len(expected) > 10
    assert got == expected
