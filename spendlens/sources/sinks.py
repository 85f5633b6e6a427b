"""Sinks: stored tables, reports for download, and message delivery."""

from __future__ import annotations

import datetime as dt
import json
import sys
import urllib.request
from typing import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.functions.dates import as_date


def read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet folder with its declared schema, or no rows when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replaces only the partitions present in ``df``; all others stay.

    Rows are rebalanced by the partition column first: adaptive execution
    merges small partitions into few files and splits a skewed one.
    """
    (df.hint("rebalance", partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


# Transports run inside Python workers; ship this module's functions by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

def write_daily_usage(usage: DataFrame, path: str) -> None:
    """Stores daily usage partitioned by ``usage_date``, replacing only the days present."""
    overwrite_partitions(usage, path, "usage_date")


DELIVERY_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("detail", T.StringType()),
])

# A transport sends one message and returns (status, detail).
Transport = Callable[[str, str, str, str], tuple[str, str]]


def log_transport(channel: str, target: str, message: str, payload: str) -> tuple[str, str]:
    """Records the message without sending it; what email delivery does today."""
    return "logged", f"{channel} to {target}: {len(message or '')} characters"


def webhook_transport(timeout: float = 10.0) -> Transport:
    """Posts webhook payloads as JSON with a timeout; other channels are logged."""

    def send(channel: str, target: str, message: str, payload: str) -> tuple[str, str]:
        if channel != "webhook":
            return log_transport(channel, target, message, payload)
        body = (payload or json.dumps({"msgtype": "markdown", "markdown": {"content": message}})).encode()
        req = urllib.request.Request(target, data=body, headers={"Content-Type": "application/json"})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return ("sent" if 200 <= resp.status < 300 else "failed"), f"HTTP {resp.status}"
        except Exception as exc:  # a failed send is recorded, never fatal to the batch
            return "failed", f"{type(exc).__name__}: {exc}"

    return send


def deliver(outbox: DataFrame, transport: Transport = log_transport) -> DataFrame:
    """Sends each outbox row through ``transport``; one status row per message.

    Runs inside the tasks (``mapInPandas``). The outbox is small and would be
    read by one task, so messages are first dealt out over all cores; a failed
    message is recorded and the rest still go out. Write the
    result once and skip delivered ids on the next run: delivery is at least once.
    """

    def send_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            results = [transport(ch, tg, msg, pl) for ch, tg, msg, pl in
                       zip(pdf["channel"], pdf["target"], pdf["message"], pdf["payload"])]
            yield pd.DataFrame({
                "message_id": pdf["message_id"], "channel": pdf["channel"], "target": pdf["target"],
                "status": [r[0] for r in results], "detail": [r[1] for r in results]})

    return (outbox.select("message_id", "channel", "target", "message", "payload")
            .repartition(outbox.sparkSession.sparkContext.defaultParallelism, "message_id")
            .mapInPandas(send_all, DELIVERY_SCHEMA))


def queued(outbox: DataFrame) -> DataFrame:
    """The first delivery status of each outbox row: waiting to be sent."""
    return outbox.select("message_id", "channel", "target", F.lit("queued").alias("status"),
                         F.lit(None).cast("string").alias("detail"))


def pending_messages(outbox: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Outbox rows without a successful delivery yet."""
    done = deliveries.where(F.col("status").isin("sent", "logged")).select("message_id").distinct()
    return outbox.join(done, "message_id", "left_anti")


# Column headers of the downloadable usage sheet, in column order.
SHEET_HEADERS = {"project_id": "Project ID", "billing_account_id": "Billing Account",
                 "billing_name": "Billing Name", "customer_name": "Customer", "sales_rep": "Sales Rep",
                 "total_cost": "Total", "currency": "Currency"}


def usage_report_frame(summary: DataFrame, start, end) -> DataFrame:
    """The usage sheet in wide form for download: identity columns, one column per day, total, currency.

    One column per calendar day of the range (0 when absent); the range is a
    parameter, so the column count is bounded by it, not by the data.
    """
    start, end = as_date(start), as_date(end)
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    day_cols = [F.coalesce(F.col("daily_costs")[d.isoformat()], F.lit(0).cast("decimal(18,2)")).alias(d.isoformat())
                for d in days]
    ident = [F.col(c).alias(SHEET_HEADERS[c]) for c in
             ["project_id", "billing_account_id", "billing_name", "customer_name", "sales_rep"]]
    return summary.select(*ident, *day_cols, F.col("total_cost").alias(SHEET_HEADERS["total_cost"]),
                          F.col("currency").alias(SHEET_HEADERS["currency"]))


def export_usage_report(summary: DataFrame, folder: str, start, end) -> str:
    """Writes the usage sheet as CSV with display headers under ``folder``; returns its path.

    The file is named by its date range. An empty report is refused.
    """
    frame = usage_report_frame(summary, start, end)
    if frame.isEmpty():
        raise ValueError("nothing to export: the report has no rows")
    path = f"{folder.rstrip('/')}/usage_{start}_{end}"
    frame.write.mode("overwrite").option("header", True).csv(path)
    return path


def export_accounts(accounts: DataFrame, folder: str) -> str:
    """Writes accounts for download as CSV; the last update reads ``yyyy-MM-dd HH:mm:ss`` or ``-``."""
    from spendlens.operators.ledgers import export_accounts as formatted

    path = f"{folder.rstrip('/')}/billing_accounts"
    formatted(accounts).write.mode("overwrite").option("header", True).csv(path)
    return path


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Reads back an exported CSV, keeping empty text ``""`` apart from missing values."""
    return (spark.read.option("header", True).option("nullValue", "\\N").option("emptyValue", "")
            .csv(path))
