"""The streaming alert check against the batch check over everything streamed so far."""

import datetime as dt

from spendlens.plans.alert_check import run_alert_check
from spendlens.session import work_dir
from spendlens.sources import schemas, sinks
from spendlens.streaming import alerts as live
from tests import helpers

AS_OF = "2024-01-31 12:00:00"
# Files of usage, one micro-batch each: p1 passes its limit with the second, p2 grows, p3 has no account.
FILES = [
    [("p1", "A1", "s", "2024-01-30", 60), ("p2", "A1", "s", "2024-01-23", 50), ("p4", "A2", "t", "2024-01-30", 1)],
    [("p1", "A1", "t", "2024-01-30", 60), ("p2", "A1", None, "2024-01-30", 90), ("p3", None, "s", "2024-01-30", 500), ("p3", "", "s", "2023-01-30", 9)],
]


def tables(spark):
    rules = helpers.rules(spark, dict(threshold=100.0, time_range_days=2), dict(threshold=100.0, service_description="s"), dict(dimension="billing", threshold=200.0),
                          dict(alert_type="relative", comparison_window="week", threshold_percentage=0.5), dict(dimension="billing", threshold=300.0, service_description="s"))
    return rules, helpers.no_incidents(spark), helpers.accounts(spark, ("A1", "one")), helpers.projects(spark, ("p1", "C", "R"))


def opened(rows):
    return sorted((r.id, r.alert_config_id, r.project_id, r.billing_account_id, r.cost, r.usage_date) for r in rows.collect())


def messages(spark, store):
    return sorted((r.message_id, r.message) for r in sinks.read_if_present(spark, f"{store}/outbox", schemas.OUTBOX).collect())


def test_stream_opens_the_incidents_of_the_batch_check(spark, monkeypatch):
    root = work_dir(spark, "test-stream-alerts")
    rules, none, accounts, projects = tables(spark)
    tested = []
    check = live.check_entities
    monkeypatch.setattr(live, "check_entities", lambda touched, *rest: tested.append({(r.dimension, r.entity_id) for r in touched.collect()}) or check(touched, *rest))
    for number, rows in enumerate(FILES):
        helpers.usage(spark, rows).coalesce(1).write.parquet(f"{root}/source/part{number}")
        # Each run restarts from the checkpoint and finds one new file.
        as_of = dt.datetime(2024, 1, 31, 12) + dt.timedelta(minutes=number)
        live.stream_alert_check(spark, f"{root}/source/part*", f"{root}/live", rules, none, accounts, projects, clock=lambda: as_of).awaitTermination()
        stored = sinks.read_if_present(spark, f"{root}/batch/incidents", schemas.ALERT_INCIDENTS)
        usage = helpers.usage(spark, [row for file in FILES[: number + 1] for row in file])
        run_alert_check(usage, rules, stored, accounts, projects, as_of, f"{root}/batch/incidents", f"{root}/batch/outbox")
        expected = opened(spark.read.schema(schemas.ALERT_INCIDENTS).parquet(f"{root}/batch/incidents"))
        assert opened(sinks.read_if_present(spark, f"{root}/live/incidents", schemas.ALERT_INCIDENTS)) == expected
        assert messages(spark, f"{root}/live") == messages(spark, f"{root}/batch")
    assert len(expected) == 5
    assert tested[0] == {("project", "p1"), ("project", "p2"), ("project", "p4"), ("billing", "A1"), ("billing", "A2")}
    assert tested[1] == {("project", "p1"), ("project", "p2"), ("project", "p3"), ("billing", "A1")}


def test_usage_stored_before_the_stream_counts(spark):
    root = work_dir(spark, "test-stream-base")
    rules, none, accounts, projects = tables(spark)
    helpers.usage(spark, [("p1", "A1", "s", "2024-01-30", 1)]).write.parquet(f"{root}/source")
    base = helpers.usage(spark, [("p1", "A1", "s", "2024-01-30", 99.5), ("p9", "A9", "s", "2024-01-30", 999)])
    live.stream_alert_check(spark, f"{root}/source", f"{root}/live", rules, none, accounts, projects, clock=lambda: AS_OF, base_usage=base).awaitTermination()
    found = spark.read.schema(schemas.ALERT_INCIDENTS).parquet(f"{root}/live/incidents").collect()
    assert {(r.alert_config_id, r.project_id, r.cost) for r in found} == {(1, "p1", 100.5), (2, "p1", 100.5)}
