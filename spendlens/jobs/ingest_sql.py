"""DuckDB SQL stating what the ingest jobs return, over tables named as stored."""

_DAY = "CAST(timezone('America/Los_Angeles', usage_start_time) AS DATE)"

_ITEMS = f"""
items AS (
  SELECT billing_account_id, project.id AS project_id, service.description AS service_description,
         usage_start_time, {_DAY} AS usage_date, cost, currency, partition_date
  FROM billing_export
)"""


def _window(start: str, end: str, grace: int) -> str:
    return f"""
win AS (
  SELECT * FROM items
  WHERE project_id IS NOT NULL
    AND partition_date BETWEEN DATE '{start}' AND DATE '{end}' + {grace}
    AND usage_date BETWEEN DATE '{start}' AND DATE '{end}'
)"""


def _rollup(start: str, end: str, grace: int) -> str:
    return f"""{_window(start, end, grace)},
rollup AS (
  SELECT project_id, billing_account_id, service_description, usage_date, currency,
         CAST(round(sum(CAST(cost AS DECIMAL(38,6))), 2) AS DECIMAL(18,2)) AS cost
  FROM win GROUP BY ALL
)"""


LOAD_BILLING_EXPORT_SQL = """
SELECT billing_account_id, project.id AS project_id, service.description AS service_description,
       usage_start_time, cost, currency, partition_date
FROM billing_export"""

BILLING_DAY_SQL = f"""
SELECT project.id AS project_id, usage_start_time, {_DAY} AS usage_date FROM billing_export"""

EXPORT_WINDOW_EXACT_SQL = f"""WITH {_ITEMS}, {_window('2025-10-01', '2025-12-31', 0)}
SELECT billing_account_id, project_id, service_description, usage_date, cost, currency, partition_date FROM win"""

EXPORT_WINDOW_LATE_SQL = f"""WITH {_ITEMS}, {_window('2025-10-01', '2025-12-31', 5)}
SELECT billing_account_id, project_id, service_description, usage_date, cost, currency, partition_date FROM win"""

ROLLUP_DAILY_USAGE_SQL = f"""WITH {_ITEMS}, {_rollup('2025-09-30', '2025-12-31', 5)}
SELECT * FROM rollup"""

LATE_ARRIVAL_GAP_SQL = f"""WITH {_ITEMS},
rows AS (
  SELECT * FROM items WHERE project_id IS NOT NULL
    AND usage_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
),
sums AS (
  SELECT usage_date,
    CAST(round(coalesce(sum(CAST(cost AS DECIMAL(38,6))) FILTER (
      WHERE partition_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'), 0), 2) AS DECIMAL(18,2)) AS exact_cost,
    CAST(round(coalesce(sum(CAST(cost AS DECIMAL(38,6))) FILTER (
      WHERE partition_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31' + 5), 0), 2) AS DECIMAL(18,2)) AS grace_cost,
    CAST(round(sum(CAST(cost AS DECIMAL(38,6))), 2) AS DECIMAL(18,2)) AS all_cost
  FROM rows GROUP BY usage_date
)
SELECT usage_date, exact_cost, grace_cost, all_cost, CAST(all_cost - grace_cost AS DECIMAL(18,2)) AS missed FROM sums"""

ROLLUP_DRIFT_SQL = f"""WITH {_ITEMS}, {_rollup('2025-09-30', '2025-12-31', 5)},
fresh AS (
  SELECT project_id, billing_account_id, service_description, usage_date, sum(cost) AS fresh_cost
  FROM rollup GROUP BY ALL
),
stored AS (
  SELECT project_id, billing_account_id, service_description, usage_date,
         sum(CAST(cost AS DECIMAL(18,2))) AS stored_cost, count(*) AS stored_rows
  FROM daily_usage WHERE usage_date BETWEEN DATE '2025-09-30' AND DATE '2025-12-31' GROUP BY ALL
)
SELECT coalesce(s.project_id, f.project_id) AS project_id,
       CASE WHEN s.usage_date IS NOT NULL THEN s.billing_account_id ELSE f.billing_account_id END AS billing_account_id,
       CASE WHEN s.usage_date IS NOT NULL THEN s.service_description ELSE f.service_description END AS service_description,
       coalesce(s.usage_date, f.usage_date) AS usage_date,
       CAST(s.stored_cost AS DECIMAL(18,2)) AS stored_cost, CAST(f.fresh_cost AS DECIMAL(18,2)) AS fresh_cost,
       CAST(f.fresh_cost - s.stored_cost AS DECIMAL(18,2)) AS diff,
       CAST(coalesce(s.stored_rows, 0) AS BIGINT) AS stored_rows
FROM stored s FULL OUTER JOIN fresh f
  ON s.project_id IS NOT DISTINCT FROM f.project_id
 AND s.billing_account_id IS NOT DISTINCT FROM f.billing_account_id
 AND s.service_description IS NOT DISTINCT FROM f.service_description
 AND s.usage_date = f.usage_date
WHERE s.stored_cost IS DISTINCT FROM f.fresh_cost"""

LIST_SYNC_RUNS_SQL = """
SELECT * FROM sync_logs ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 100"""

RECORD_SYNC_RUN_SQL = f"""WITH {_ITEMS}, {_rollup('2025-12-01', '2025-12-31', 5)}
SELECT * FROM sync_logs
UNION ALL
SELECT (SELECT max(id) + 1 FROM sync_logs), 'manual', DATE '2025-12-01', DATE '2025-12-31', 'success',
       CAST((SELECT count(*) FROM rollup) AS INTEGER), NULL,
       TIMESTAMP '2026-01-01 12:00:00', TIMESTAMP '2026-01-01 12:05:00'"""

STREAM_DAILY_USAGE_SQL = f"""
SELECT project.id AS project_id, billing_account_id, service.description AS service_description,
       {_DAY} AS usage_date, currency, CAST(round(sum(CAST(cost AS DECIMAL(38,6))), 2) AS DECIMAL(18,2)) AS cost
FROM billing_export
WHERE project.id IS NOT NULL AND export_time <= usage_end_time + INTERVAL 5 DAY
GROUP BY ALL"""

# Line items with whether the last sync of their billing day had read them.
_MARKED = f"""
items AS (
  SELECT project.id AS project_id, billing_account_id, service.description AS service_description, currency,
         {_DAY} AS usage_date, export_time, partition_date, CAST(cost AS DECIMAL(38,6)) AS c
  FROM billing_export WHERE project.id IS NOT NULL
),
days AS (SELECT DISTINCT usage_date FROM items),
syncs AS (
  SELECT d.usage_date, s.* FROM days d JOIN sync_logs s ON d.usage_date BETWEEN s.target_start_date AND s.target_end_date
  WHERE s.status = 'success' AND s.created_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY d.usage_date ORDER BY s.created_at DESC, s.id DESC) = 1
),
marked AS (
  SELECT i.*, s.id, s.created_at,
         coalesce(i.export_time <= s.created_at AT TIME ZONE 'UTC'
                  AND i.partition_date BETWEEN s.target_start_date AND s.target_end_date + 5, false) AS seen
  FROM items i LEFT JOIN syncs s USING (usage_date)
)"""

BACKFILL_PLAN_SQL = f"""
WITH {_MARKED}
SELECT usage_date, any_value(id) AS sync_id, any_value(created_at) AS synced_at, count(*) FILTER (NOT seen) AS missing_rows,
       CAST(round(sum(c) FILTER (NOT seen), 2) AS DECIMAL(18,2)) AS missing_cost,
       CAST(round(sum(c), 2) AS DECIMAL(18,2)) AS total_cost
FROM marked GROUP BY usage_date HAVING count(*) FILTER (NOT seen) > 0"""

LIVE_DAILY_USAGE_SQL = f"""
WITH {_MARKED},
parts AS (
  SELECT project_id, billing_account_id, service_description, usage_date, currency,
         sum(round(CAST(cost AS DECIMAL(38,6)), 2)) AS stored, 0 AS added
  FROM daily_usage GROUP BY ALL
  UNION ALL
  SELECT project_id, billing_account_id, service_description, usage_date, currency, 0, round(sum(c), 2)
  FROM marked WHERE NOT seen GROUP BY ALL
)
SELECT project_id, billing_account_id, service_description, usage_date, currency,
       CAST(sum(stored) AS DECIMAL(18,2)) AS stored_cost, CAST(sum(stored) + sum(added) AS DECIMAL(18,2)) AS cost
FROM parts GROUP BY ALL"""

REPAIR_DAILY_USAGE_SQL = """
SELECT * FROM daily_usage
QUALIFY row_number() OVER (PARTITION BY project_id, billing_account_id, service_description, usage_date
                           ORDER BY last_updated DESC NULLS LAST, id DESC) = 1"""
