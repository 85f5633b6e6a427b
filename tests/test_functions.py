"""Column expressions: billing days across daylight saving, cents and display text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spendlens.functions.dates import billing_day
from spendlens.functions.money import cents, growth_text, money_text, ratio_text


@pytest.mark.parametrize("utc, day", [
    ("2024-01-02 07:59:59", "2024-01-01"), ("2024-01-02 08:00:00", "2024-01-02"),
    ("2024-07-02 07:00:00", "2024-07-02"), ("2024-07-02 06:59:59", "2024-07-01"),
    ("2025-12-02 07:59:59", "2025-12-01"), ("2025-11-02 08:30:00", "2025-11-02"),
])
def test_billing_day_follows_daylight_saving(spark, utc, day):
    ts = dt.datetime.fromisoformat(utc).replace(tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    assert str(df.select(billing_day("ts")).first()[0]) == day


@pytest.mark.parametrize("value, text", [(2.675, "2.68"), (0.125, "0.13"), (1.005, "1.01"), (-2.675, "-2.68"),
                                         (0.004999, "0.00"), (1200, "1200.00")])
def test_cents_round_half_up(spark, value, text):
    df = spark.createDataFrame([(float(value),)], "c double")
    assert str(df.select(cents("c")).first()[0]) == text


def test_display_text(spark):
    df = spark.createDataFrame([(1200.0, 0.5, 160.0, 100.0, 90.0)], "c double, r double, cur double, h double, low double")
    row = df.select(money_text("c"), ratio_text("r"), growth_text("cur", "h"), growth_text("low", "h"),
                    money_text(F.lit(-5.0))).first()
    assert tuple(row) == ("$1200.00", "50.0%", "+60.00%", "-10.00%", "$-5.00")


def test_report_range_defaults():
    from spendlens.operators.reports import default_range

    assert default_range("2024-01-31 00:30:00") == (dt.date(2024, 1, 30), dt.date(2024, 1, 30))
    assert default_range("2024-01-31 12:00:00", start="2024-01-01") == (dt.date(2024, 1, 1), dt.date(2024, 1, 30))
    assert default_range("2024-01-31", "2023-12-01", "2023-12-31") == (dt.date(2023, 12, 1), dt.date(2023, 12, 31))
