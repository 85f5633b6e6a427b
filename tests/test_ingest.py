"""Ingest windows, rollup and merge on hand-made line items; the stored-table sync."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from spendlens.operators import ingest as I
from spendlens.sources import schemas
from spendlens.sources.readers import flatten_billing_export


def items(spark, rows):
    """Line items from (project, account, service, utc start, partition date, cost, currency)."""
    data = []
    for p, a, s, start, part, cost, cur in rows:
        ts = dt.datetime.fromisoformat(start).replace(tzinfo=dt.timezone.utc)
        data.append((a, (None, s), (None, None), ts, ts + dt.timedelta(hours=1), (p, None) if p else None,
                     ts + dt.timedelta(hours=3), float(cost), cur, (0.0, None), dt.date.fromisoformat(part)))
    return flatten_billing_export(spark.createDataFrame(data, schemas.BILLING_EXPORT))


def test_grace_window_bounds(spark):
    e = items(spark, [("p", "A", "s", "2024-01-20 20:00:00", "2024-01-25", 1.0, "USD"),
                      ("p", "A", "s", "2024-01-20 20:00:00", "2024-01-26", 2.0, "USD"),
                      ("p", "A", "s", "2024-01-21 09:00:00", "2024-01-21", 4.0, "USD"),
                      (None, "A", "s", "2024-01-20 20:00:00", "2024-01-20", 8.0, "USD")])
    kept = I.export_window(e, "2024-01-20", "2024-01-20", grace_days=5)
    assert sorted(r.cost for r in kept.collect()) == [1.0]
    assert I.export_window(e, "2024-01-20", "2024-01-20", grace_days=0).count() == 0


def test_rollup_sums_exactly_and_rounds_once(spark):
    e = items(spark, [("p", "A", "s", "2024-01-20 20:00:00", "2024-01-20", 0.004, "USD")] * 3
              + [("p", None, None, "2024-01-20 20:00:00", "2024-01-20", 1.115, "USD"),
                 ("p", None, None, "2024-01-20 21:00:00", "2024-01-20", 1.115, "USD"),
                 ("p", "A", "s", "2024-01-20 20:00:00", "2024-01-20", 5.0, "EUR")])
    got = sorted((r.billing_account_id or "", r.currency, str(r.cost)) for r in
                 I.rollup_daily_usage(I.export_window(e, "2024-01-20", "2024-01-20")).collect())
    assert got == [("", "USD", "2.23"), ("A", "EUR", "5.00"), ("A", "USD", "0.01")]


def _stored(spark):
    rows = [(1, "p", "A", "s", dt.date(2024, 1, 20), 1.0, "USD", None),
            (2, "p", None, None, dt.date(2024, 1, 20), 2.0, "USD", None),
            (3, "p", None, None, dt.date(2024, 1, 20), 3.0, "USD", None),
            (4, "q", "B", "s", dt.date(2024, 1, 19), 4.0, "USD", None)]
    return spark.createDataFrame(rows, schemas.DAILY_USAGE)


def _batch(spark):
    return spark.createDataFrame([("p", None, None, dt.date(2024, 1, 20), "USD", 9.99)],
                                 "project_id string, billing_account_id string, service_description string, "
                                 "usage_date date, currency string, cost double").withColumn(
        "cost", F.col("cost").cast("decimal(18,2)"))


def test_merge_replaces_null_keys_and_is_idempotent(spark):
    once = I.merge_daily_usage(_stored(spark), _batch(spark), "2024-01-31 12:00:00")
    twice = I.merge_daily_usage(once, _batch(spark), "2024-01-31 12:00:00")
    rows = sorted((r.project_id, r.billing_account_id or "", str(r.cost)) for r in once.collect())
    assert rows == [("p", "", "9.99"), ("p", "A", "1.00"), ("q", "B", "4.00")]
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_duplicate_batch_keys_fail(spark):
    dup = _batch(spark).unionByName(_batch(spark).withColumn("currency", F.lit("EUR")))
    with pytest.raises(ValueError, match="more than one row"):
        I.check_unique_batch(dup)
