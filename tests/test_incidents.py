"""Incident lifecycle: fire, suppress, handle, fire again; deletes and cascades."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spendlens.operators import alerts as A
from spendlens.operators.incidents import append_incidents, delete_incidents, handle_incidents, open_incidents
from spendlens.operators.rules import delete_rules, rule_windows
from tests.helpers import no_incidents, rules, usage

Y = "2024-01-30"


def check(spark, u, r, inc, as_of):
    ev = A.evaluate_alerts(u, rule_windows(r, as_of), inc, as_of)
    alerts = ev.alerts.join(ev.attributed, A.ALERT_KEY, "left").join(
        ev.scan.windows.select(*A.RULE_KEY, "threshold", "threshold_percentage"), A.RULE_KEY)
    alerts = alerts.checkpoint(eager=True)
    return append_incidents(inc, open_incidents(alerts, as_of)).checkpoint(eager=True)


def test_fire_suppress_handle_fire_again(spark):
    u = usage(spark, [("p1", "A1", "s", Y, 500), ("p1", "A1", "s", "2024-01-31", 500)])
    r = rules(spark, dict(threshold=100.0), dict(dimension="billing", threshold=100.0))
    inc = check(spark, u, r, no_incidents(spark), "2024-01-31 12:00:00")
    assert inc.count() == 2
    same = check(spark, u, r, inc, "2024-01-31 12:00:00")
    assert same.count() == 2
    later = check(spark, u, r, inc, "2024-02-01 12:00:00")
    assert later.count() == 2
    actions = inc.select("id", F.lit(7).alias("handler_id"), F.lit("ok").alias("handle_notes"),
                         F.lit(dt.datetime(2024, 2, 1, 13)).cast("timestamp_ntz").alias("handled_at"))
    handled = handle_incidents(inc, actions)
    assert {r.status for r in handled.collect()} == {"handled"}
    after = check(spark, u, r, handled, "2024-02-01 14:00:00")
    fired = after.where(F.col("status") == "pending").select("alert_config_id").collect()
    assert [x.alert_config_id for x in fired] == [2]
    again = check(spark, u, r, handled, "2024-02-04 14:00:00")
    assert again.where(F.col("status") == "pending").count() == 0


def test_open_incidents_fields(spark):
    u = usage(spark, [("p1", "A1", "s", Y, 500)])
    r = rules(spark, dict(threshold=100.0))
    inc = check(spark, u, r, no_incidents(spark), "2024-01-31 12:00:00")
    row = inc.first()
    assert (row.project_id, row.billing_account_id, row.cost, row.threshold, row.usage_date, row.status) == (
        "p1", "A1", 500.0, 100.0, Y, "pending")
    assert row.created_at == dt.datetime(2024, 1, 31, 12)


def test_delete_and_cascade(spark):
    inc = spark.createDataFrame([(i, i % 3, "p") for i in range(1, 10)], "id long, alert_config_id int, project_id string")
    left, n = delete_incidents(inc, spark.createDataFrame([(2,), (4,), (99,)], "id long"))
    assert n == 2 and sorted(r.id for r in left.collect()) == [1, 3, 5, 6, 7, 8, 9]
    with pytest.raises(ValueError):
        delete_incidents(inc, spark.createDataFrame([], "id long"))
    rule_table = rules(spark, dict(threshold=1.0), dict(threshold=1.0))
    nr, ni = delete_rules(rule_table, inc, spark.createDataFrame([(1,), (0,)], "id int"))
    assert [r.id for r in nr.collect()] == [2]
    assert sorted(r.id for r in ni.collect()) == [2, 5, 8]
