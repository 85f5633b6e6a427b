"""DuckDB SQL stating what the report jobs return, over tables named as stored."""


def _rows(start: str, end: str) -> str:
    return f"""
rows AS (
  SELECT *, CAST(round(CAST(cost AS DECIMAL(38,6)), 2) AS DECIMAL(18,2)) AS c
  FROM daily_usage WHERE usage_date BETWEEN DATE '{start}' AND DATE '{end}'
),
pd AS (SELECT project_id, usage_date, CAST(sum(c) AS DECIMAL(18,2)) AS cost FROM rows GROUP BY ALL),
peaks AS (SELECT project_id, max(cost) AS peak, CAST(sum(cost) AS DECIMAL(18,2)) AS total_cost FROM pd GROUP BY ALL)"""


PROJECT_DAILY_COSTS_SQL = """
SELECT project_id, usage_date, CAST(sum(CAST(cost AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS cost
FROM daily_usage GROUP BY ALL"""

ACCOUNT_DAILY_COSTS_SQL = """
SELECT billing_account_id, usage_date, CAST(sum(CAST(cost AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS cost
FROM daily_usage WHERE billing_account_id IS NOT NULL AND billing_account_id <> '' GROUP BY ALL"""

ACCOUNT_PROJECT_DAILY_COSTS_SQL = """
SELECT billing_account_id, usage_date, project_id, CAST(sum(CAST(cost AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS cost
FROM daily_usage WHERE billing_account_id IS NOT NULL AND billing_account_id <> '' GROUP BY ALL"""

FILTER_USAGE_SQL = """
SELECT * FROM daily_usage
WHERE usage_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31' AND service_description = 'Object Storage'"""

FLAG_COSTLY_DAYS_SQL = f"""WITH {_rows('0001-01-01', '9999-12-31')}
SELECT project_id, usage_date, cost, cost > 100 AS costly FROM pd"""

QUALIFYING_PROJECTS_SQL = f"""WITH {_rows('0001-01-01', '9999-12-31')}
SELECT pd.project_id, pd.usage_date, pd.cost FROM pd JOIN peaks USING (project_id) WHERE peaks.peak >= 100"""

USAGE_KPIS_SQL = f"""WITH {_rows('2025-07-01', '2025-12-31')}
SELECT CAST(coalesce(sum(total_cost), 0) AS DECIMAL(18,2)) AS total_cost, CAST(count(*) AS BIGINT) AS project_count
FROM peaks WHERE peak >= 50"""

TOP_PROJECTS_SQL = f"""WITH {_rows('2025-07-01', '2025-12-31')}
SELECT CAST(row_number() OVER (ORDER BY total_cost DESC, project_id) AS INTEGER) AS rank, project_id, total_cost
FROM peaks WHERE peak >= 0 ORDER BY total_cost DESC, project_id LIMIT 10"""

TOP_PROJECTS_ON_DAY_SQL = f"""WITH {_rows('2025-07-01', '2025-12-31')},
v AS (
  SELECT p.project_id, CAST(coalesce(d.cost, 0) AS DECIMAL(18,2)) AS day_cost
  FROM peaks p LEFT JOIN pd d ON d.project_id = p.project_id AND d.usage_date = DATE '2025-12-15'
  WHERE p.peak >= 0
)
SELECT CAST(row_number() OVER (ORDER BY day_cost DESC, project_id) AS INTEGER) AS rank, project_id, day_cost
FROM v ORDER BY day_cost DESC, project_id LIMIT 10"""

USAGE_SHEET_SQL = f"""WITH {_rows('2025-12-01', '2025-12-31')},
firsts AS (
  SELECT project_id, arg_min(currency, (usage_date, billing_account_id IS NULL, billing_account_id,
                                        currency IS NULL, currency)) AS currency
  FROM rows GROUP BY project_id
),
cal AS (SELECT CAST(d AS DATE) AS usage_date FROM range(DATE '2025-12-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d))
SELECT p.project_id, cal.usage_date, CAST(coalesce(pd.cost, 0) AS DECIMAL(18,2)) AS cost, p.total_cost, f.currency
FROM peaks p JOIN firsts f USING (project_id) CROSS JOIN cal
LEFT JOIN pd ON pd.project_id = p.project_id AND pd.usage_date = cal.usage_date
WHERE p.peak >= 0"""

TREND_TOP_N_OTHER_SQL = f"""WITH {_rows('2025-07-01', '2025-12-31')},
top AS (SELECT project_id FROM peaks WHERE peak >= 0 ORDER BY total_cost DESC, project_id LIMIT 10),
many AS (SELECT count(*) > 10 AS many FROM peaks WHERE peak >= 0),
day_total AS (
  SELECT pd.usage_date, sum(pd.cost) AS total FROM pd JOIN peaks USING (project_id)
  WHERE greatest(peaks.peak, 0) >= 0 GROUP BY pd.usage_date
),
top_rows AS (SELECT pd.* FROM pd JOIN top USING (project_id)),
other AS (
  SELECT t.usage_date, 'Other' AS series,
         CAST(t.total - coalesce((SELECT sum(cost) FROM top_rows r WHERE r.usage_date = t.usage_date), 0)
              AS DECIMAL(18,2)) AS cost
  FROM day_total t
)
SELECT usage_date, project_id AS series, cost FROM top_rows WHERE cost <> 0
UNION ALL
SELECT usage_date, series, cost FROM other, many WHERE many.many AND cost > 0.01"""

ENRICH_PROJECTS_SQL = """
WITH pairs AS (SELECT DISTINCT project_id, billing_account_id FROM daily_usage),
pi AS (SELECT project_id, min((customer_name IS NULL, customer_name, sales_rep IS NULL, sales_rep)) AS p FROM project_info GROUP BY project_id)
SELECT pairs.project_id, pairs.billing_account_id,
       CASE WHEN a.billing_account_id IS NULL THEN 'Unknown' ELSE a.display_name END AS billing_name,
       CASE WHEN pi.project_id IS NULL THEN 'Unknown' ELSE pi.p[2] END AS customer_name,
       CASE WHEN pi.project_id IS NULL THEN 'Unknown' ELSE pi.p[4] END AS sales_rep
FROM pairs LEFT JOIN billing_accounts a ON a.billing_account_id = pairs.billing_account_id
LEFT JOIN pi ON pi.project_id = pairs.project_id"""

REPORT_TOTALS_RECONCILE_SQL = f"""WITH {_rows('2025-07-01', '2025-12-31')},
r AS (SELECT usage_date, CAST(sum(c) AS DECIMAL(18,2)) AS rollup_total FROM rows GROUP BY usage_date),
s AS (
  SELECT usage_date, sum(cost) AS summary_total FROM pd JOIN peaks USING (project_id)
  WHERE peak >= 0 GROUP BY usage_date
),
t AS (
  SELECT usage_date, sum(cost) AS trend_total FROM pd JOIN peaks USING (project_id)
  WHERE greatest(peak, 0) >= 0 GROUP BY usage_date
)
SELECT r.usage_date, r.rollup_total,
       CAST(coalesce(s.summary_total, 0) AS DECIMAL(18,2)) AS summary_total,
       CAST(coalesce(t.trend_total, 0) AS DECIMAL(18,2)) AS trend_total,
       r.rollup_total = coalesce(s.summary_total, 0) AND r.rollup_total = coalesce(t.trend_total, 0) AS agree
FROM r LEFT JOIN s USING (usage_date) LEFT JOIN t USING (usage_date)"""

USAGE_TREND_LONG_SQL = f"""WITH {_rows('2025-07-01', '2025-12-31')}
SELECT pd.usage_date, pd.project_id, pd.cost FROM pd JOIN peaks USING (project_id) WHERE greatest(peak, 0) >= 0"""

EXPORT_ACCOUNTS_SQL = """
SELECT billing_account_id, display_name, coalesce(strftime(last_updated, '%Y-%m-%d %H:%M:%S'), '-') AS last_updated
FROM billing_accounts"""


def _summary(rows_cte: str, names: bool) -> str:
    cols = ("CASE WHEN pi.project_id IS NULL THEN 'Unknown' ELSE pi.p[2] END AS customer_name, "
            "CASE WHEN pi.project_id IS NULL THEN 'Unknown' ELSE pi.p[4] END AS sales_rep, ") if names else ""
    joins = ("LEFT JOIN (SELECT project_id, min((customer_name IS NULL, customer_name, sales_rep IS NULL, sales_rep)) AS p FROM project_info "
             "GROUP BY project_id) pi ON pi.project_id = s.project_id") if names else ""
    tail = ", s.total_cost AS cost" if names else ""
    return f"""WITH {rows_cte},
firsts AS (
  SELECT project_id,
         arg_min((billing_account_id, currency), (usage_date, billing_account_id IS NULL, billing_account_id,
                                                  currency IS NULL, currency)) AS f
  FROM rows GROUP BY project_id
),
s AS (
  SELECT p.project_id, f.f[1] AS billing_account_id, f.f[2] AS currency,
         (SELECT map_from_entries(list((strftime(d.usage_date, '%Y-%m-%d'), d.cost)))
          FROM pd d WHERE d.project_id = p.project_id) AS daily_costs,
         p.total_cost
  FROM peaks p JOIN firsts f USING (project_id) WHERE p.peak >= 0
)
SELECT s.project_id, s.billing_account_id,
       CASE WHEN a.billing_account_id IS NULL THEN 'Unknown' ELSE a.display_name END AS billing_name,
       {cols}s.currency, s.daily_costs, s.total_cost{tail}
FROM s LEFT JOIN billing_accounts a ON a.billing_account_id = s.billing_account_id {joins}"""


def _trend(rows_cte: str) -> str:
    return f"""WITH {rows_cte},
q AS (SELECT pd.*, greatest(peaks.peak, 0) >= 0 AS ok FROM pd JOIN peaks USING (project_id)),
cur AS (
  SELECT usage_date, arg_min(currency, (billing_account_id IS NULL, billing_account_id, currency IS NULL, currency))
         AS currency
  FROM rows GROUP BY usage_date
)
SELECT q.usage_date, cur.currency,
       map_from_entries(list((q.project_id, q.cost)) FILTER (WHERE q.ok)) AS project_costs,
       CAST(coalesce(sum(q.cost) FILTER (WHERE q.ok), 0) AS DECIMAL(18,2)) AS cost
FROM q JOIN cur USING (usage_date) GROUP BY q.usage_date, cur.currency"""


_EXPORT_DAY = "CAST(timezone('America/Los_Angeles', usage_start_time) AS DATE)"


def _export_rows(by_account: bool) -> str:
    acct = "billing_account_id" if by_account else "CAST(NULL AS VARCHAR)"
    keys = "project.id, billing_account_id, usage_date, currency" if by_account else "project.id, usage_date, currency"
    return f"""
rows AS (
  SELECT project.id AS project_id, {acct} AS billing_account_id, {_EXPORT_DAY} AS usage_date, currency,
         CAST(round(sum(CAST(cost AS DECIMAL(38,6))), 2) AS DECIMAL(18,2)) AS c
  FROM billing_export
  WHERE project.id IS NOT NULL AND partition_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31' + 5
    AND {_EXPORT_DAY} BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
  GROUP BY {keys}
),
pd AS (SELECT project_id, usage_date, CAST(sum(c) AS DECIMAL(18,2)) AS cost FROM rows GROUP BY ALL),
peaks AS (SELECT project_id, max(cost) AS peak, CAST(sum(cost) AS DECIMAL(18,2)) AS total_cost FROM pd GROUP BY ALL)"""


USAGE_SUMMARY_SQL = _summary(_rows("2025-07-01", "2025-12-31"), names=True)
USAGE_TREND_SQL = _trend(_rows("2025-07-01", "2025-12-31"))
USAGE_SUMMARY_FROM_EXPORT_SQL = _summary(_export_rows(True), names=False)
USAGE_TREND_FROM_EXPORT_SQL = _trend(_export_rows(False))

SERVICE_DAILY_COSTS_SQL = """
SELECT service_description, usage_date, CAST(sum(CAST(cost AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS cost,
       count(DISTINCT project_id) AS projects
FROM daily_usage WHERE usage_date BETWEEN DATE '2025-07-01' AND DATE '2025-12-31' GROUP BY ALL"""

DEDUPE_PROJECT_INFO_SQL = """
SELECT project_id, p[2] AS customer_name, p[4] AS sales_rep
FROM (SELECT project_id, min((customer_name IS NULL, customer_name, sales_rep IS NULL, sales_rep)) AS p FROM project_info GROUP BY project_id)"""

CUSTOMER_MONTHLY_COSTS_SQL = f"""WITH {_rows('0001-01-01', '9999-12-31')},
owners AS (
  SELECT * FROM project_info
  QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY customer_name NULLS LAST, sales_rep NULLS LAST) = 1
)
SELECT CAST(date_trunc('month', usage_date) AS DATE) AS usage_month,
       CASE WHEN o.project_id IS NULL THEN 'Unknown' ELSE customer_name END AS customer,
       CASE WHEN o.project_id IS NULL THEN 'Unknown' ELSE sales_rep END AS rep,
       currency, count(DISTINCT r.project_id) AS projects, CAST(sum(c) AS DECIMAL(18,2)) AS cost
FROM rows r LEFT JOIN owners o ON r.project_id = o.project_id GROUP BY ALL"""

DAILY_DIGEST_SQL = """
WITH d AS (SELECT DATE '2025-12-31' AS day),
u AS (
  SELECT project_id, service_description, day - usage_date AS age, CAST(round(CAST(cost AS DECIMAL(38,6)), 2) AS DECIMAL(18,2)) AS c
  FROM daily_usage, d WHERE day - usage_date IN (0, 1, 7)
),
tops AS (
  SELECT project_id, service_description FROM u WHERE age = 0 AND service_description IS NOT NULL
  GROUP BY project_id, service_description
  QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY sum(c) DESC, service_description) = 1
),
open AS (
  SELECT project_id, count(*) AS n FROM alert_incidents, d WHERE status = 'pending' AND usage_date = CAST(day AS VARCHAR) GROUP BY 1
),
projects AS (SELECT project_id FROM u UNION SELECT project_id FROM open)
SELECT p.project_id, day, CAST(coalesce(sum(c) FILTER (age = 0), 0) AS DECIMAL(18,2)), CAST(coalesce(sum(c) FILTER (age = 1), 0) AS DECIMAL(18,2)),
       CAST(coalesce(sum(c) FILTER (age = 7), 0) AS DECIMAL(18,2)), any_value(t.service_description), coalesce(any_value(o.n), 0)
FROM projects p CROSS JOIN d LEFT JOIN u USING (project_id) LEFT JOIN tops t USING (project_id) LEFT JOIN open o USING (project_id)
WHERE p.project_id <> '' GROUP BY ALL"""
