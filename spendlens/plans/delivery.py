"""Delivery with retries: a ledger of attempts says what to send next, and when.

Every attempt is a row with its time and outcome. A message is due when it was queued; after a failure it waits longer
each time, and after the last wait it is given up. A later run finds in the ledger what failed in an earlier one.
Delivery is at least once: a run that stops before it has written its attempts sends them again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.functions.dates import as_timestamp
from spendlens.sources import sinks

# Waits after the first, second and third failure; the fourth is the last.
WAITS = (dt.timedelta(minutes=15), dt.timedelta(hours=1), dt.timedelta(hours=4))
DELIVERED = ("sent", "logged")
# Messages that a task sends at once, so that a target that doesn't answer holds up no other.
AT_ONCE = 16

ATTEMPTS = T.StructType([T.StructField("message_id", T.StringType()), T.StructField("attempted_at", T.TimestampNTZType()),
                         T.StructField("status", T.StringType()), T.StructField("detail", T.StringType())])

# Sends one message (its columns by name) at a time, and returns a status and a detail.
Sender = Callable[[dict, dt.datetime], tuple[str, str]]


def through(transport: sinks.Transport) -> Sender:
    """A sender that uses one of the sinks' transports."""
    return lambda message, at: transport(message["channel"], message["target"], message["message"], message["payload"])


def delivery_state(messages: DataFrame, attempts: DataFrame, waits: tuple[dt.timedelta, ...] = WAITS) -> DataFrame:
    """Each message with attempts, status (``sent``, ``waiting`` or ``given_up``), last_attempt_at and next_attempt_at.

    ``messages`` has ``message_id`` and ``queued_at``, when the first attempt is due.
    """
    made = attempts.groupBy("message_id").agg(F.count("*").cast("int").alias("attempts"), F.max("attempted_at").alias("last_attempt_at"),
                                              F.bool_or(F.col("status").isin(*DELIVERED)).alias("_delivered"))
    n = F.coalesce("attempts", F.lit(0))
    status = F.when(F.col("_delivered"), "sent").when(n > len(waits), "given_up").otherwise("waiting")
    due = F.when(n == 0, F.col("queued_at"))
    for failures, wait in enumerate(waits, 1):
        due = due.when(n == failures, F.col("last_attempt_at") + F.lit(wait))
    return (messages.join(made, "message_id", "left").withColumns({"attempts": n, "status": status})
            .withColumn("next_attempt_at", F.when(F.col("status") == "waiting", due)).drop("_delivered"))


def _send(due: DataFrame, sender: Sender) -> DataFrame:
    def send_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def attempt(message: dict) -> tuple[str, dt.datetime, str, str]:
            at = message["attempt_at"].to_pydatetime()
            try:
                status, detail = sender(message, at)
            except Exception as error:  # recorded, so that it is tried again and others still go out
                status, detail = "failed", f"{type(error).__name__}: {error}"
            return message["message_id"], at, status, detail

        with ThreadPoolExecutor(AT_ONCE) as pool:
            for batch in batches:
                yield pd.DataFrame([*pool.map(attempt, batch.to_dict("records"))], columns=ATTEMPTS.fieldNames())

    cores = due.sparkSession.sparkContext.defaultParallelism
    return due.repartition(cores, "message_id").mapInPandas(send_all, ATTEMPTS)


def deliver_due(messages: DataFrame, ledger_path: str, sender: Sender, as_of, waits: tuple[dt.timedelta, ...] = WAITS, catch_up: bool = False) -> DataFrame:
    """Sends what is due at ``as_of``, adds the attempts to the ledger, and returns ``delivery_state``.

    ``messages`` has ``message_id``, ``queued_at`` and the columns that the sender needs. Running again at the same time
    sends nothing. With ``catch_up``, each attempt counts as made when it was due, and those that follow from it are made
    too: this replays a period in which no run took place.
    """
    spark, now = messages.sparkSession, as_timestamp(as_of)
    state = lambda: delivery_state(messages, sinks.read_if_present(spark, ledger_path, ATTEMPTS), waits)
    for _ in range(len(waits) + 1 if catch_up else 1):
        due = state().where(F.col("next_attempt_at") <= F.lit(now).cast("timestamp_ntz"))
        at = F.col("next_attempt_at") if catch_up else F.lit(now).cast("timestamp_ntz")
        _send(due.withColumn("attempt_at", at).drop("next_attempt_at", "last_attempt_at"), sender).write.mode("append").parquet(ledger_path)
    return state()
