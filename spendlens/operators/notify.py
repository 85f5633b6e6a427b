"""Notification text: alert values, Markdown cards, webhook payloads and the outbox.

Cards are built as Column expressions over whole tables of alerts; nothing is
formatted row by row in Python. The label texts are parameters; the defaults
below are the service's own wording.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import day_text
from spendlens.functions.money import growth_text, money_text, rule_threshold_text

# Card wording, in the order the lines appear on a card.
CARD_LABELS = {
    "title": "费用超标告警",
    "title_prefix": "# 🔴 ",
    "threshold": "**告警阈值**",
    "threshold_mark": "🟠 ",
    "dates": "**告警日期**",
    "project_heading": "## 📦 ",
    "account_heading": "## 💳 ",
    "cost": "> 💰 单日费用：",
    "growth": "> 📈 费用涨幅：",
    "history": "> 📜 历史费用：",
    "usage_date": "> 📅 费用日期：",
    "project_account": "> 🏢 所属 Billing：",
    "customer": "> 👤 所属客户：",
    "top_projects": "> 🔝 Top 消费项目：",
    "no_top_projects": "无",
    "no_account": "未知 Billing",
    "highlight_open": '<font color="warning">',
    "highlight_close": "</font>",
}

# Webhook wrapper wording: plain alerts, connection tests, and the prefixes that mark finished cards.
PAYLOAD_LABELS = {
    "card_prefixes": ["# 🔴", "### 🔴"],
    "test_prefix": "🔔",
    "notice": "> 告警通知",
    "test_notice": "> 系统连接测试",
    "test_date": "**测试日期**",
    "test_content": "**测试内容**",
    "details": "**详细内容**",
}


def alert_values(alerts: DataFrame) -> DataFrame:
    """Display strings of an alert's cost, growth, rule threshold and history.

    ``alerts`` carries the alert columns and its rule's ``is_relative``,
    ``threshold`` and ``threshold_percentage``.
    """
    rel = F.col("is_relative")
    return alerts.withColumns({
        "cost_text": money_text("cost"),
        "growth_text": F.when(rel, growth_text("cost", "history_cost")),
        "threshold_text": rule_threshold_text(rel, "threshold", "threshold_percentage"),
        "history_text": F.when(rel, money_text("history_cost")),
    })


def _lines(*parts: Column) -> Column:
    """Joins card lines with newlines, skipping NULL (absent) lines."""
    return F.concat_ws("\n", *parts)


def _header(labels: dict) -> list[Column]:
    L = labels
    subject = F.coalesce(F.col("service_description"), F.col("alert_name"))
    return [
        F.lit(L["title_prefix"] + L["title"]), F.lit(""),
        F.concat(F.lit("> "), subject), F.lit(""),
        F.lit(L["threshold"]),
        F.concat(F.lit(L["threshold_mark"]), F.col("threshold_text")), F.lit(""),
        F.lit(L["dates"]),
        F.concat(day_text("start_date"), F.lit(" ~ "), day_text("end_date")), F.lit(""),
    ]


def _measures(labels: dict) -> list[Column]:
    L = labels
    rel = F.col("is_relative")

    def hl(c: Column) -> Column:
        return F.concat(F.lit(L["highlight_open"]), c, F.lit(L["highlight_close"]))

    return [
        F.concat(F.lit(L["cost"]), hl(F.col("cost_text"))),
        F.when(rel, F.concat(F.lit(L["growth"]), hl(F.col("growth_text")))),
        F.when(rel, F.concat(F.lit(L["history"]), F.col("history_text"))),
        F.concat(F.lit(L["usage_date"]), day_text("usage_date")),
    ]


def project_card(alerts: DataFrame, labels: dict | None = None) -> DataFrame:
    """Adds ``card``: the Markdown notification of a project alert.

    Needs the alert values, the rule window, and the enriched account,
    account name and customer.
    """
    L = {**CARD_LABELS, **(labels or {})}
    acct = F.when(F.col("billing_account_id").isNull(), F.lit(L["no_account"])).otherwise(
        F.concat(F.col("billing_account_id"), F.lit(" ("), F.coalesce(F.col("billing_name"), F.lit("")),
                 F.lit(")")))
    body = _header(L) + [
        F.concat(F.lit(L["project_heading"] + "`"), F.col("entity_id"), F.lit("`")),
        *_measures(L),
        F.concat(F.lit(L["project_account"] + "`"), acct, F.lit("`")),
        F.concat(F.lit(L["customer"]), F.col("customer_name")),
    ]
    return alerts.withColumn("card", _lines(*body))


def top_project_lines(top: DataFrame) -> DataFrame:
    """One text line per top project, collected per alert in rank order (at most k)."""
    share = (F.col("_share_tenths").cast("decimal(20,0)") / F.lit(10)).cast("decimal(20,1)")
    line = F.concat(F.lit("> "), F.col("rank").cast("string"), F.lit(". `"), F.col("project_id"),
                    F.lit("` : **"), money_text("cost"), F.lit("** ("), share.cast("string"), F.lit("%)"))
    return (top.withColumn("_line", line)
            .groupBy("alert_config_id", "check_date", "billing_account_id")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "_line"))).alias("_top"))
            .select("alert_config_id", "check_date",
                    F.col("billing_account_id").alias("entity_id"),
                    F.transform("_top", lambda x: x["_line"]).alias("top_lines")))


def account_card(alerts: DataFrame, labels: dict | None = None) -> DataFrame:
    """Adds ``card``: the Markdown notification of an account alert.

    Needs the alert values, the rule window, the account name and
    ``top_lines`` (NULL or empty when no project had usage that day).
    """
    L = {**CARD_LABELS, **(labels or {})}
    lines = F.coalesce(F.col("top_lines"), F.array().cast("array<string>"))
    top = F.when(F.size(lines) > 0,
                 F.concat(F.lit(L["top_projects"] + "\n"), F.array_join(lines, "\n"))
                 ).otherwise(F.lit(L["top_projects"] + L["no_top_projects"]))
    body = _header(L) + [
        F.concat(F.lit(L["account_heading"] + "`"), F.col("entity_id"), F.lit("` ("),
                 F.coalesce(F.col("billing_name"), F.lit("")), F.lit(")")),
        *_measures(L),
        top,
    ]
    return alerts.withColumn("card", _lines(*body))


def webhook_content(message: Column, threshold: Column, date: Column, is_relative: Column,
                    title: str = CARD_LABELS["title"], labels: dict | None = None) -> Column:
    """The Markdown a chat webhook receives for a message.

    Finished cards pass through; a connection-test message gets the test
    wrapper; any other text is wrapped with the threshold and date.
    """
    P = {**PAYLOAD_LABELS, **(labels or {})}
    L = CARD_LABELS
    head = L["title_prefix"] + title
    is_card = None
    for prefix in P["card_prefixes"]:
        t = message.startswith(prefix)
        is_card = t if is_card is None else (is_card | t)
    t_text = F.when(is_relative, F.concat(
        F.round(threshold.cast("decimal(38,6)") * 100, 1).cast("decimal(20,1)").cast("string"), F.lit("%"))
    ).otherwise(money_text(threshold))
    test = F.concat_ws("\n", F.lit(head), F.lit(""), F.lit(P["test_notice"]), F.lit(""),
                       F.lit(P["test_date"]), date, F.lit(""), F.lit(P["test_content"]), message)
    plain = F.concat_ws("\n", F.lit(head), F.lit(""), F.lit(P["notice"]), F.lit(""),
                        F.lit(L["threshold"]), F.concat(F.lit(L["threshold_mark"]), t_text), F.lit(""),
                        F.lit(L["dates"]), date, F.lit(""), F.lit(P["details"]), message)
    return (F.when(is_card, message)
            .when(message.startswith(P["test_prefix"]), test)
            .otherwise(plain))


def webhook_payload(content: Column) -> Column:
    """``{"msgtype": "markdown", "markdown": {"content": ...}}`` as JSON text."""
    return F.to_json(F.struct(F.lit("markdown").alias("msgtype"),
                              F.struct(content.alias("content")).alias("markdown")))


def build_outbox(cards: DataFrame, check_time: str) -> DataFrame:
    """One message per alert per configured channel.

    A channel is configured when its target (``webhook_url``, ``email``) is
    non-NULL and non-empty; an alert with neither yields no message. Webhook
    messages carry their JSON payload; ``message_id`` is stable for an alert,
    check time, so a replayed check writes the same ids and a later one new ids.
    """
    channels = F.array(
        F.when(F.coalesce(F.col("webhook_url"), F.lit("")) != "",
               F.struct(F.lit("webhook").alias("channel"), F.col("webhook_url").alias("target"))),
        F.when(F.coalesce(F.col("email"), F.lit("")) != "",
               F.struct(F.lit("email").alias("channel"), F.col("email").alias("target"))),
    )
    out = (cards.select("*", F.explode(channels).alias("_ch")).where(F.col("_ch").isNotNull())
           .select("alert_config_id", "check_date", "entity_id", "_ch.channel", "_ch.target",
                   F.col("card").alias("message")))
    payload = F.when(F.col("channel") == "webhook", webhook_payload(F.col("message")))
    return out.select(
        F.sha2(F.concat_ws("|", F.col("alert_config_id").cast("string"), F.col("entity_id"),
                           F.col("channel"), F.lit(check_time)), 256).alias("message_id"),
        "alert_config_id", "check_date", "entity_id", "channel", "target", "message",
        payload.alias("payload"))


def incident_messages(incidents: DataFrame, rules: DataFrame) -> DataFrame:
    """A webhook message for each incident whose rule has a webhook, due when the incident was opened."""
    hooks = rules.where(F.col("webhook_url") != "").select(F.col("id").alias("alert_config_id"), "alert_name", F.col("webhook_url").alias("target"))
    entity = F.coalesce(F.when(F.col("project_id") != "", F.col("project_id")), "billing_account_id", F.lit("-"))
    text = F.concat_ws(" ", "alert_name", entity, "usage_date", money_text("cost"))
    return (incidents.where(F.col("created_at").isNotNull()).join(hooks, "alert_config_id")
            .select(F.col("id").cast("string").alias("message_id"), F.col("created_at").alias("queued_at"), "alert_config_id", F.lit("webhook").alias("channel"),
                    "target", text.alias("message"), webhook_payload(text).alias("payload")))
