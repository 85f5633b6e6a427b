"""Rule validation, form defaults and window arithmetic on hand-made rules."""

import pytest
from pyspark.sql import functions as F

from spendlens.functions.rules import comparison_days, comparison_label
from spendlens.operators.rules import normalize_rules, rule_windows, upsert_rules, validate_rules
from tests.helpers import rules


def errors(spark, *specs):
    return [r.error for r in validate_rules(rules(spark, *specs)).orderBy("id").collect()]


def test_valid_rules(spark):
    assert errors(spark, dict(threshold=100.0), dict(threshold=100.0, dimension="billing"),
                  dict(alert_type="relative", comparison_window="week", threshold_percentage=0.5)) == [None] * 3


def test_rejected_rules(spark):
    assert errors(
        spark,
        dict(dimension="team", threshold=100.0),
        dict(dimension=None, threshold=100.0),
        dict(threshold=0.0),
        dict(alert_type="relative", comparison_window=None, threshold_percentage=0.5),
        dict(alert_type="relative", comparison_window="year", threshold_percentage=0.5),
        dict(alert_type="relative", comparison_window="week", threshold_percentage=None),
        dict(alert_type="relative", comparison_window="week", threshold_percentage=-0.1),
        dict(alert_type="relative", comparison_window="Week", threshold_percentage=0.5),
        dict(alert_type=None, threshold=5.0),
    ) == ["dimension", "dimension", "threshold", "comparison_window_missing", "comparison_window",
          "threshold_percentage_missing", "threshold_percentage", "comparison_window", "alert_type"]


@pytest.mark.parametrize("window, days, label", [
    ("week", 7, "同比上周"), ("month", 30, "同比上月"), (" 14", 14, "环比前 14 天"), ("-3", -3, "环比前 -3 天"),
    ("+5", 5, "环比前 5 天"), ("year", 7, "环比"), ("Week", 7, "环比"), ("", 7, "环比"), (None, 7, "环比"),
])
def test_comparison_window(spark, window, days, label):
    df = spark.createDataFrame([(window,)], "w string")
    row = df.select(comparison_days("w").alias("d"), comparison_label("w").alias("l")).first()
    assert (row.d, row.l) == (days, label)


def test_normalize_applies_form_defaults(spark):
    r = rules(spark,
              dict(dimension="project", project_ids=[], billing_account_ids=["A"], threshold=5.0),
              dict(dimension="billing", project_ids=["p"], billing_account_ids=["A"], alert_type="relative",
                   comparison_window="week", threshold_percentage=50.0, threshold=9.0),
              dict(alert_type="relative", threshold_percentage=0.0, comparison_window="month"),
              dict(alert_type="absolute", comparison_window="week", threshold_percentage=5.0, threshold=3.0))
    got = [tuple(x) for x in normalize_rules(r).orderBy("id").select(
        "project_ids", "billing_account_ids", "threshold", "comparison_window", "threshold_percentage").collect()]
    assert got == [(None, None, 5.0, None, None), (None, ["A"], 0.0, "week", 0.5), (None, None, 0.0, "month", None),
                   (None, None, 3.0, None, None)]


def test_windows(spark):
    r = rules(spark, dict(time_range_days=None), dict(time_range_days=0), dict(time_range_days=7),
              dict(time_range_days=-2), dict(time_range_days=3, alert_type="relative", comparison_window="month"),
              dict(is_active=None), dict(is_active=False))
    got = [tuple(str(v) for v in x) for x in rule_windows(r, "2024-01-31 00:30:00").orderBy("alert_config_id")
           .select("alert_config_id", "start_date", "end_date", "lag_days", "scan_start").collect()]
    assert got == [("1", "2024-01-30", "2024-01-30", "None", "2024-01-30"),
                   ("2", "2024-01-30", "2024-01-30", "None", "2024-01-30"),
                   ("3", "2024-01-24", "2024-01-30", "None", "2024-01-24"),
                   ("4", "2024-02-02", "2024-01-30", "None", "2024-02-02"),
                   ("5", "2024-01-28", "2024-01-30", "30", "2023-12-29")]


def test_upsert_accepts_only_valid_changes(spark):
    stored = rules(spark, dict(threshold=10.0), dict(threshold=20.0))
    changes = rules(spark, dict(threshold=15.0), dict(threshold=0.0)).withColumn(
        "id", F.col("id")).unionByName(rules(spark, dict(threshold=7.0)).withColumn("id", F.lit(9)))
    nxt, rejected = upsert_rules(stored, changes)
    assert sorted((r.id, r.threshold) for r in nxt.collect()) == [(1, 15.0), (2, 20.0), (9, 7.0)]
    assert [(r.id, r.error) for r in rejected.collect()] == [(2, "threshold")]


def test_lenient_validation_accepts_day_counts(spark):
    r = rules(spark, dict(alert_type="relative", comparison_window="14", threshold_percentage=0.5),
              dict(alert_type="relative", comparison_window="0", threshold_percentage=0.5),
              dict(alert_type="relative", comparison_window="400", threshold_percentage=0.5))
    strict = [x.error for x in validate_rules(r).orderBy("id").collect()]
    lenient = [x.error for x in validate_rules(r, strict=False).orderBy("id").collect()]
    assert strict == ["comparison_window"] * 3
    assert lenient == [None, "comparison_window", "comparison_window"]
