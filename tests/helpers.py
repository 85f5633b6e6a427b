"""Test helpers: hand-made tables, DuckDB views and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from spendlens.sources import schemas

TABLES = ["daily_usage", "alert_configs", "alert_incidents", "billing_accounts", "project_info",
          "billing_export", "sync_logs", "audit_logs", "app_users", "account_pages"]


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _cell(x):
    if x is None:
        return None
    if isinstance(x, (float, decimal.Decimal)):
        return float(x)
    if isinstance(x, dt.datetime):
        return x.replace(tzinfo=None).isoformat()
    if isinstance(x, (list, tuple)):
        return str([_cell(y) for y in x])
    if isinstance(x, dict):
        return str(sorted((k, _cell(v)) for k, v in x.items()))
    return str(x)


def _order_key(row):
    return tuple("" if v is None else (f"{v:.3f}" if isinstance(v, float) else str(v)) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_cell(x) for x in r) for r in rows), key=_order_key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(df, duck_rows) -> None:
    """The rows are the same multiset; floats agree to a relative 1e-9."""
    a, b = normalized([tuple(r) for r in df.collect()]), normalized(duck_rows)
    ok = len(a) == len(b) and all(len(x) == len(y) and all(_same(p, q) for p, q in zip(x, y))
                                  for x, y in zip(a, b))
    if not ok:
        sa, sb = set(a), set(b)
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only Spark: {list(sa - sb)[:3]}; "
                             f"only SQL: {list(sb - sa)[:3]}")


def usage(spark, rows):
    """daily_usage from (project, account, service, date, cost) tuples; ids follow order."""
    data = [(i + 1, p, a, s, dt.date.fromisoformat(d), float(c), "USD", None)
            for i, (p, a, s, d, c) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.DAILY_USAGE)


RULE_DEFAULTS = dict(alert_name="rule", project_ids=None, service_description=None, time_range_days=1,
                     threshold=0.0, email=None, webhook_url="https://hooks.invalid/x", is_active=True,
                     alert_type="absolute", comparison_window=None, threshold_percentage=None,
                     dimension="project", billing_account_ids=None)


def rules(spark, *specs):
    """alert_configs from dicts; unspecified fields take test defaults."""
    data = []
    for i, spec in enumerate(specs):
        r = {**RULE_DEFAULTS, "id": i + 1, **spec}
        data.append(tuple(r[f] for f in schemas.ALERT_CONFIGS.fieldNames()))
    return spark.createDataFrame(data, schemas.ALERT_CONFIGS)


def incidents(spark, *specs):
    base = dict(id=None, alert_config_id=1, project_id=None, billing_account_id=None, cost=0.0, threshold=0.0,
                usage_date="2024-01-30", status="pending", created_at=None, handled_at=None, handler_id=None,
                handle_notes=None)
    data = []
    for i, spec in enumerate(specs):
        r = {**base, "id": i + 1, **spec}
        data.append(tuple(r[f] for f in schemas.ALERT_INCIDENTS.fieldNames()))
    return spark.createDataFrame(data, schemas.ALERT_INCIDENTS)


def no_incidents(spark):
    return spark.createDataFrame([], schemas.ALERT_INCIDENTS)


def accounts(spark, *pairs):
    data = [(i + 1, a, n, None) for i, (a, n) in enumerate(pairs)]
    return spark.createDataFrame(data, schemas.BILLING_ACCOUNTS)


def projects(spark, *triples):
    return spark.createDataFrame(list(triples), schemas.PROJECT_INFO)
