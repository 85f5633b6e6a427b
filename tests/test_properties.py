"""Properties on generated rows: idempotent merges and reconciling report totals."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendlens.operators import ingest as I
from spendlens.operators import reports as R
from spendlens.sources import schemas
from tests.helpers import accounts

PROJECTS = st.sampled_from(["p1", "p2", "p3"])
ACCOUNTS = st.sampled_from([None, "", "A1", "A2"])
SERVICES = st.sampled_from([None, "s1", "s2"])
DAYS = st.integers(min_value=0, max_value=5).map(lambda i: dt.date(2024, 1, 1) + dt.timedelta(days=i))
CENTS = st.integers(min_value=-5_000, max_value=50_000)

ROW = st.tuples(PROJECTS, ACCOUNTS, SERVICES, DAYS, CENTS)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def stored(spark, rows):
    data = [(i + 1, p, a, s, d, c / 100, "USD", None) for i, (p, a, s, d, c) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.DAILY_USAGE)


def snapshot(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.drop("id", "last_updated").collect())


@SETTINGS
@given(current=st.lists(ROW, max_size=25), batch=st.lists(ROW, max_size=10, unique_by=lambda r: r[:4]))
def test_merging_twice_equals_merging_once(spark, current, batch):
    b = stored(spark, batch).select("project_id", "billing_account_id", "service_description", "usage_date",
                                    "currency", F.col("cost").cast("decimal(18,2)").alias("cost"))
    once = I.merge_daily_usage(stored(spark, current), b, "2024-01-10 00:00:00")
    twice = I.merge_daily_usage(once, b, "2024-01-10 00:00:00")
    assert snapshot(once) == snapshot(twice)
    keys = {r[:4] for r in batch}
    kept = [r for r in current if r[:4] not in keys]
    assert once.count() == len(kept) + len(batch)


@SETTINGS
@given(rows=st.lists(ROW, min_size=1, max_size=30))
def test_report_totals_agree_without_a_minimum(spark, rows):
    u = stored(spark, rows)
    summary = R.usage_summary(u, accounts(spark), None, 0)
    out = R.reconcile_totals(u, summary, R.usage_trend(u, 0)).collect()
    day_sums = {}
    for p, _, _, d, c in rows:
        day_sums[(p, d)] = day_sums.get((p, d), 0) + c
    # The summary leaves out projects whose every day is negative; the trend keeps them.
    only_negative = {p for p, _ in day_sums if all(v < 0 for (q, _), v in day_sums.items() if q == p)}
    if not only_negative:
        assert all(r.agree for r in out)
    total = sum(c for *_, c in rows)
    assert sum(int(r.rollup_total * 100) for r in out) == total
    assert sum(int(r.trend_total * 100) for r in out) == total
