"""The alert check's writes: idempotent replay, and the streaming check against the batch one."""

import os

from pyspark.sql import functions as F

from spendlens.jobs import notify
from spendlens.jobs.common import Tables
from spendlens.session import work_dir
from spendlens.sources import schemas, sinks
from spendlens.streaming.alerts import stream_alert_check

AS_OF = "2026-01-01 12:00:00"


def test_second_check_at_the_same_time_appends_nothing(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    store = work_dir(spark, "test-check")
    first = notify.alert_check(spark, folder, AS_OF, store=store).collect()
    assert len(first) > 0
    assert len({r.id for r in first}) == len(first)
    second = notify.alert_check(spark, folder, AS_OF, store=store).collect()
    assert second == []
    outbox = spark.read.parquet(f"{store}/outbox")
    assert outbox.select("message_id").distinct().count() == outbox.count() > 0


def test_stream_check_matches_batch_check_and_restarts_cleanly(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    t = Tables(spark, folder)
    batch = sorted((r.alert_config_id, r.project_id, r.billing_account_id, r.id)
                   for r in notify.alert_check(spark, folder, AS_OF).collect())
    store = work_dir(spark, "test-stream-check")
    src = f"{store}/landing"
    t.usage.coalesce(1).write.parquet(f"{src}/part0")
    for _ in range(2):
        q = stream_alert_check(spark, f"{src}/part0", store, t.rules, t.incidents, t.accounts, t.projects, clock=lambda: AS_OF)
        q.awaitTermination()
    got = sinks.read_if_present(spark, f"{store}/incidents", schemas.ALERT_INCIDENTS)
    assert sorted((r.alert_config_id, r.project_id, r.billing_account_id, r.id) for r in got.collect()) == batch
    assert got.where(F.col("status") != "pending").count() == 0
