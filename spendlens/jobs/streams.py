"""Streaming jobs run to completion over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.jobs.common import SNAPSHOT_AS_OF, Tables
from spendlens.session import work_dir
from spendlens.sources import schemas, sinks
from spendlens.streaming import alerts as SA
from spendlens.streaming import usage as SU


def _stream_usage(spark: SparkSession, data_dir: str, store: str | None, lateness_days: int) -> str:
    """Streams the billing export over the stored daily usage until all is read; returns the store."""
    t, store = Tables(spark, data_dir), store or work_dir(spark, "stream-usage")
    SU.stream_daily_usage(spark, f"{data_dir}/billing_export.parquet*", store, t.usage, t.sync_logs, lateness_days).awaitTermination()
    return store


def stream_daily_usage(spark: SparkSession, data_dir: str, lateness_days: int = 5, store: str | None = None) -> DataFrame:
    """The daily cost of all line items that arrived in time, from the stream; the stored daily usage is kept live beside it."""
    return SU.read_rollup(spark, _stream_usage(spark, data_dir, store, lateness_days))


def live_daily_usage(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The stored daily usage plus the streamed line items that its last sync hadn't seen."""
    return SU.read_live(spark, _stream_usage(spark, data_dir, store, 5))


def stream_alert_check(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_AS_OF,
                       store: str | None = None) -> DataFrame:
    """Streams stored daily usage through the alert check; returns the incidents it opened."""
    t = Tables(spark, data_dir)
    store = store or work_dir(spark, "stream-alerts")
    q = SA.stream_alert_check(spark, f"{data_dir}/daily_usage.parquet*", store, t.rules, t.incidents, t.accounts, t.projects,
                              clock=lambda: as_of)
    q.awaitTermination()
    return sinks.read_if_present(spark, f"{store}/incidents", schemas.ALERT_INCIDENTS)
