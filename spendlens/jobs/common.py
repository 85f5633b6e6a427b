"""Loading the service's tables from a folder, and the snapshot's defaults."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from spendlens.session import use_utc
from spendlens.sources import readers

# Check time of the snapshot: the morning after the last stored usage day.
SNAPSHOT_AS_OF = "2026-01-01 12:00:00"
# Title printed on notification cards and webhook wrappers.
CARD_TITLE = "费用超标告警"


class Tables:
    """Lazy, schema-declared scans of one folder of tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        use_utc(spark)
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return readers.read_named(self.spark, self.data_dir, name)

    @cached_property
    def export(self) -> DataFrame:
        return readers.flatten_billing_export(self.raw("billing_export"))

    @property
    def usage(self) -> DataFrame:
        return self.raw("daily_usage")

    @property
    def rules(self) -> DataFrame:
        return readers.conform_alert_rules(self.raw("alert_configs"))

    @property
    def incidents(self) -> DataFrame:
        return self.raw("alert_incidents")

    @property
    def accounts(self) -> DataFrame:
        return self.raw("billing_accounts")

    @property
    def projects(self) -> DataFrame:
        return self.raw("project_info")

    @property
    def pages(self) -> DataFrame:
        return self.raw("account_pages")

    @property
    def sync_logs(self) -> DataFrame:
        return self.raw("sync_logs")

    @property
    def audit(self) -> DataFrame:
        return self.raw("audit_logs")

    @property
    def users(self) -> DataFrame:
        return self.raw("app_users")
