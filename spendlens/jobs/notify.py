"""Alert-check jobs that render, queue, record and deliver notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.jobs.common import SNAPSHOT_AS_OF, Tables
from spendlens.operators import notify as N
from spendlens.plans.alert_check import evaluate_and_render, run_alert_check
from spendlens.plans.delivery import ATTEMPTS, deliver_due, through
from spendlens.session import work_dir
from spendlens.sources import schemas, sinks


def _rendered(t: Tables, as_of) -> DataFrame:
    _, rendered = evaluate_and_render(t.usage, t.rules, t.incidents, t.accounts, t.projects, as_of)
    return rendered


def format_alert_values(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Display strings of each alert's cost, growth, threshold and history."""
    r = _rendered(Tables(spark, data_dir), as_of)
    return r.select("alert_config_id", "entity_id", "cost_text", "growth_text", "threshold_text", "history_text")


def project_card(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """The Markdown card of each project alert."""
    r = _rendered(Tables(spark, data_dir), as_of)
    return r.where(F.col("dimension") == "project").select("alert_config_id", "entity_id", "card")


def account_card(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """The Markdown card of each account alert, with its top projects."""
    r = _rendered(Tables(spark, data_dir), as_of)
    return r.where(F.col("dimension") == "billing").select("alert_config_id", "entity_id", "card")


def build_outbox(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Writes the check's outbox, one message per alert per configured channel, each with the status ``queued``."""
    store = work_dir(spark, "outbox")
    N.build_outbox(_rendered(Tables(spark, data_dir), as_of), str(as_of)).write.parquet(f"{store}/outbox")
    out = sinks.read_if_present(spark, f"{store}/outbox", schemas.OUTBOX)
    sinks.queued(out).write.parquet(f"{store}/deliveries")
    return out.select("alert_config_id", "entity_id", "channel", "target", "message")


def open_incidents(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_AS_OF,
                   store: str | None = None) -> DataFrame:
    """The incident table after a check appended one pending incident per alert.

    Alerts are materialized before anything is appended; the new incidents are
    written under ``store`` next to the stored table.
    """
    t = Tables(spark, data_dir)
    store = store or work_dir(spark, "open-incidents")
    alert_check(spark, data_dir, as_of, store=store)
    appended = sinks.read_if_present(spark, f"{store}/incidents", schemas.ALERT_INCIDENTS)
    return t.incidents.unionByName(appended).select(
        "alert_config_id", "project_id", "billing_account_id", "cost", "threshold", "usage_date", "status",
        "created_at")


def alert_check(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_AS_OF,
                store: str | None = None) -> DataFrame:
    """The hourly check: writes the outbox and appends incidents; returns the new incidents.

    ``store`` is the folder holding the appended incidents and the outbox; a
    fresh one under the checkpoint root is used when none is given.
    """
    t = Tables(spark, data_dir)
    store = store or work_dir(spark, "alert-check")
    appended = sinks.read_if_present(spark, f"{store}/incidents", schemas.ALERT_INCIDENTS)
    current = t.incidents.unionByName(appended)
    res = run_alert_check(t.usage, t.rules, current, t.accounts, t.projects, as_of,
                          f"{store}/incidents", f"{store}/outbox")
    return res.new_incidents


def deliver_notifications(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_AS_OF,
                          transport: sinks.Transport = sinks.log_transport, store: str | None = None) -> DataFrame:
    """Runs a check, then sends what its outbox and those of earlier checks still owe; one row per attempt.

    ``store`` keeps the outbox and the attempts, so pass the same one to each run: failed messages are then tried again.
    The default transport only records each message (no network); pass ``sinks.webhook_transport()`` to post webhooks.
    """
    store = store or work_dir(spark, "deliver")
    alert_check(spark, data_dir, as_of, store=store)
    outbox = sinks.read_if_present(spark, f"{store}/outbox", schemas.OUTBOX)
    messages = outbox.withColumn("queued_at", F.to_timestamp_ntz("check_time"))
    deliver_due(messages, f"{store}/attempts", through(transport), as_of)
    attempts = sinks.read_if_present(spark, f"{store}/attempts", ATTEMPTS)
    return outbox.select("message_id", "channel", "target").join(attempts, "message_id")
