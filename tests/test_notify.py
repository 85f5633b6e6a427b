"""Webhook payloads and the outbox."""

import json

import pytest
from pyspark.sql import functions as F

from spendlens.operators.notify import build_outbox, webhook_content, webhook_payload

TITLE = "费用超标告警"


def payload(spark, message, threshold=150.5, is_relative=False, date="2024-01-30 to 2024-01-30"):
    df = spark.createDataFrame([(message, float(threshold), is_relative, date)],
                               "m string, t double, r boolean, d string")
    text = df.select(webhook_payload(webhook_content(F.col("m"), F.col("t"), F.col("d"), F.col("r"), TITLE))).first()[0]
    doc = json.loads(text)
    assert doc["msgtype"] == "markdown"
    return doc["markdown"]["content"]


def test_finished_cards_pass_through(spark):
    for card in ["# 🔴 Title\n\nbody", "### 🔴 Title\nbody"]:
        assert payload(spark, card) == card


def test_connection_test_wrapper(spark):
    content = payload(spark, "🔔 ping", date="2024-01-30")
    assert content.split("\n") == ["# 🔴 " + TITLE, "", "> 系统连接测试", "", "**测试日期**", "2024-01-30", "",
                                   "**测试内容**", "🔔 ping"]


@pytest.mark.parametrize("limit, is_relative, shown", [(1200, False, "$1200.00"), (0.005, False, "$0.01"), (3.2, True, "320.0%"), (0.1255, True, "12.6%")])
def test_other_texts_get_the_limit_and_the_dates(spark, limit, is_relative, shown):
    lines = payload(spark, "two\nlines", threshold=limit, is_relative=is_relative, date="2023-12-30 to 2024-01-02").split("\n")
    assert lines[0] == "# 🔴 " + TITLE and lines[-2:] == ["two", "lines"]
    assert [line for line in lines if line.startswith("🟠")] == ["🟠 " + shown] and "2023-12-30 to 2024-01-02" in lines


def test_outbox_channels(spark):
    cards = spark.createDataFrame(
        [(1, "p1", "https://hooks.invalid/a", "ops@example.invalid", "card-1"),
         (2, "p2", "", None, "card-2"),
         (3, "p3", None, "x@example.invalid", "card-3")],
        "alert_config_id int, entity_id string, webhook_url string, email string, card string",
    ).withColumn("check_date", F.lit("2024-01-31").cast("date"))
    out = build_outbox(cards, "2026-01-01 12:00:00")
    got = sorted((r.alert_config_id, r.channel, r.target) for r in out.collect())
    assert got == [(1, "email", "ops@example.invalid"), (1, "webhook", "https://hooks.invalid/a"),
                   (3, "email", "x@example.invalid")]
    webhook = out.where("channel = 'webhook'").first()
    assert json.loads(webhook.payload)["markdown"]["content"] == "card-1"
    assert out.select("message_id").distinct().count() == 3
