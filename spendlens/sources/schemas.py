"""Declared schemas of every table the service reads or writes.

Nothing is inferred: every read passes one of these, so a renamed or retyped
column fails at the scan instead of deep inside a plan. Instants from the
billing export are ``timestamp`` (UTC); times the service writes itself are
naive UTC ``timestamp_ntz``.
"""

from pyspark.sql import types as T

_NAMED = T.StructType([T.StructField("id", T.StringType()),
                       T.StructField("description", T.StringType())])

BILLING_EXPORT = T.StructType([
    T.StructField("billing_account_id", T.StringType()),
    T.StructField("service", _NAMED),
    T.StructField("sku", _NAMED),
    T.StructField("usage_start_time", T.TimestampType()),
    T.StructField("usage_end_time", T.TimestampType()),
    T.StructField("project", T.StructType([T.StructField("id", T.StringType()),
                                           T.StructField("name", T.StringType())])),
    T.StructField("export_time", T.TimestampType()),
    T.StructField("cost", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("usage", T.StructType([T.StructField("amount", T.DoubleType()),
                                         T.StructField("unit", T.StringType())])),
    T.StructField("partition_date", T.DateType()),
])

DAILY_USAGE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("project_id", T.StringType()),
    T.StructField("billing_account_id", T.StringType()),
    T.StructField("service_description", T.StringType()),
    T.StructField("usage_date", T.DateType()),
    T.StructField("cost", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("last_updated", T.TimestampNTZType()),
])

PROJECT_INFO = T.StructType([
    T.StructField("project_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("sales_rep", T.StringType()),
])

BILLING_ACCOUNTS = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("billing_account_id", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("last_updated", T.TimestampNTZType()),
])

ACCOUNT_PAGES = T.StructType([
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

# The JSON document of one landed account-listing page.
ACCOUNT_PAGE_BODY = T.StructType([
    T.StructField("billingAccounts", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("displayName", T.StringType()),
        T.StructField("open", T.BooleanType()),
    ]))),
    T.StructField("nextPageToken", T.StringType()),
])

ALERT_CONFIGS = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("alert_name", T.StringType()),
    T.StructField("project_ids", T.ArrayType(T.StringType())),
    T.StructField("service_description", T.StringType()),
    T.StructField("time_range_days", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("email", T.StringType()),
    T.StructField("webhook_url", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("comparison_window", T.StringType()),
    T.StructField("threshold_percentage", T.DoubleType()),
    T.StructField("dimension", T.StringType()),
    T.StructField("billing_account_ids", T.ArrayType(T.StringType())),
])

# Rules as the form submits them, not saved yet.
RULE_DRAFTS = T.StructType([
    T.StructField("id", T.LongType()),
    *[f for f in ALERT_CONFIGS.fields if f.name not in ("id", "email", "webhook_url", "is_active")],
    T.StructField("custom_comparison_days", T.IntegerType()),
])

ALERT_INCIDENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("alert_config_id", T.IntegerType()),
    T.StructField("project_id", T.StringType()),
    T.StructField("billing_account_id", T.StringType()),
    T.StructField("cost", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("usage_date", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("handled_at", T.TimestampNTZType()),
    T.StructField("handler_id", T.IntegerType()),
    T.StructField("handle_notes", T.StringType()),
])

SYNC_LOGS = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("sync_type", T.StringType()),
    T.StructField("target_start_date", T.DateType()),
    T.StructField("target_end_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("records_synced", T.IntegerType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("completed_at", T.TimestampNTZType()),
])

AUDIT_LOGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("action", T.StringType()),
    T.StructField("details", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

APP_USERS = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

# Outgoing notifications, one per alert and channel.
OUTBOX = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("alert_config_id", T.IntegerType()),
    T.StructField("check_date", T.DateType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("check_time", T.StringType()),
])

TABLES = {
    "billing_export": BILLING_EXPORT,
    "daily_usage": DAILY_USAGE,
    "project_info": PROJECT_INFO,
    "billing_accounts": BILLING_ACCOUNTS,
    "account_pages": ACCOUNT_PAGES,
    "alert_configs": ALERT_CONFIGS,
    "rule_drafts": RULE_DRAFTS,
    "alert_incidents": ALERT_INCIDENTS,
    "sync_logs": SYNC_LOGS,
    "audit_logs": AUDIT_LOGS,
    "app_users": APP_USERS,
}

MONEY = T.DecimalType(18, 2)
EXACT = T.DecimalType(38, 6)
RATIO = T.DecimalType(18, 6)
