"""Retention, renewal and concentration summaries in DuckDB SQL, stated
independently of the Spark jobs in `partners.py` and used by the tests to check
them. The lifecycle report's rows come from the view `lifecycle_report`."""

from __future__ import annotations

from contractlens.plans.daily_sql import DAILY_CTES

CONTRACT_RENEWAL_RATE_MONTHLY_SQL = """WITH ended AS (
    SELECT DISTINCT CAST(date_trunc('month', contract_end) AS DATE) AS month, contract_id, sub_status, is_churn
    FROM lifecycle_report
    WHERE status IN ('Expired', 'Cancelled') AND contract_id IS NOT NULL AND contract_end IS NOT NULL
),
counts AS (
    SELECT month, count(DISTINCT contract_id) AS n_ended,
           count(DISTINCT contract_id) FILTER (sub_status = 'Renewed') AS n_renewed,
           count(DISTINCT contract_id) FILTER (sub_status = 'Converted to Evergreen') AS n_converted,
           count(DISTINCT contract_id) FILTER (is_churn) AS n_churned
    FROM ended GROUP BY month
)
SELECT *, (n_renewed + n_converted) / nullif(n_renewed + n_converted + n_churned, 0) AS renewal_rate FROM counts"""

PARTNER_RETENTION_COHORTS_SQL = """WITH cohort AS (
    SELECT account_id, date_trunc('month', min(effective_start)) AS cohort_month
    FROM lifecycle_report WHERE is_net_new GROUP BY account_id HAVING min(effective_start) IS NOT NULL
),
month_ends AS (
    SELECT cohort_month, n_accounts, CAST(unnest(range(0, 600)) AS BIGINT) AS months_since
    FROM (SELECT cohort_month, count(*) AS n_accounts FROM cohort GROUP BY 1)
),
grid AS (
    SELECT *, last_day(CAST(cohort_month + to_months(CAST(months_since AS INTEGER)) AS DATE)) AS day FROM month_ends
),
retained AS (
    SELECT g.cohort_month, g.months_since, count(DISTINCT c.account_id) AS n
    FROM grid g JOIN cohort c USING (cohort_month)
    JOIN lifecycle_report r ON r.account_id = c.account_id AND r.effective_start <= g.day AND coalesce(r.contract_end >= g.day, true)
    GROUP BY 1, 2
)
SELECT CAST(cohort_month AS DATE) AS cohort_month, months_since, n_accounts, coalesce(n, 0) AS n_retained,
       coalesce(n, 0) / n_accounts AS retention
FROM grid LEFT JOIN retained USING (cohort_month, months_since)
WHERE day <= (SELECT max(CAST(snapshot_ts AS DATE)) FROM crm_account_hist)"""

PARTNER_CONCENTRATION_DAILY_SQL = f"""WITH {DAILY_CTES},
members AS (
    SELECT snapshot_date, coalesce(nullif(parent_id, ''), account_id) AS group_id, account_id, contract_id
    FROM report WHERE contract_id IS NOT NULL
),
sizes AS (
    SELECT snapshot_date, group_id, count(DISTINCT account_id) FILTER (account_id <> group_id) AS n_children,
           count(DISTINCT contract_id) AS n_contracts
    FROM members GROUP BY 1, 2
),
shares AS (
    SELECT sizes.*, n_contracts / total AS share
    FROM sizes JOIN (SELECT snapshot_date, count(DISTINCT contract_id) AS total FROM members GROUP BY 1) USING (snapshot_date)
)
SELECT snapshot_date, group_id, (SELECT min(name) FROM crm_account WHERE id = group_id) AS group_name, n_children, n_contracts, share,
       1 + (SELECT count(*) FROM shares o WHERE o.snapshot_date = s.snapshot_date AND o.n_contracts > s.n_contracts) AS size_rank,
       (SELECT sum(share) FROM shares o WHERE o.snapshot_date = s.snapshot_date AND o.n_contracts >= s.n_contracts) AS top_share
FROM shares s"""

RENEWALS_DUE_DAILY_SQL = f"""WITH {DAILY_CTES},
due AS (
    SELECT DISTINCT snapshot_date, contract_id, account_id, account_name, owner_name, billing_type, contract_end,
           CAST(contract_end - snapshot_date AS BIGINT) AS days_left
    FROM report WHERE status = 'Activated' AND contract_end BETWEEN snapshot_date AND snapshot_date + 90
)
SELECT *,
       EXISTS (SELECT 1 FROM crm_contract_hist n
               WHERE CAST(n.snapshot_ts AS DATE) = due.snapshot_date AND n.accountid = due.account_id AND n.id <> due.contract_id
                 AND try_cast(left(n.startdate, 10) AS DATE) > due.snapshot_date
                 AND n.status NOT IN ('Cancelled', 'Expired')) AS has_next_contract,
       EXISTS (SELECT 1 FROM report p
               WHERE p.account_id = due.account_id AND p.snapshot_date = due.snapshot_date AND p.contract_id IS NULL) AS has_pending_order
FROM due"""

ORDER_TO_CONTRACT_LAG_SQL = """WITH activated AS (
    SELECT opportunityid, contract_id, try_cast(left(activateddate, 10) AS DATE) AS order_date
    FROM crm_order WHERE status = 'Activated' AND type = 'New'
),
won AS (
    SELECT id AS opportunity_id, accountid AS account_id, try_cast(left(closedate, 10) AS DATE) AS close_date,
           (SELECT min(order_date) FROM activated a WHERE a.opportunityid = o.id) AS order_date
    FROM crm_opportunity o
    WHERE type = 'New Business' AND stagename IN ('Closed Won', 'Closed Won-Finance')
      AND accountid IN (SELECT id FROM crm_account WHERE partner_type = 'MSP' AND test_account = false)
),
started AS (
    SELECT *, (SELECT min(try_cast(left(c.startdate, 10) AS DATE)) FROM activated a JOIN crm_contract c ON c.id = a.contract_id
               WHERE a.opportunityid = won.opportunity_id AND a.order_date = won.order_date) AS contract_start
    FROM won
)
SELECT opportunity_id, account_id, close_date, order_date, contract_start,
       CAST(order_date - close_date AS BIGINT) AS close_to_order_days,
       CAST(contract_start - order_date AS BIGINT) AS order_to_start_days
FROM started"""

CONTRACT_LOSS_ALERTS_SQL = """WITH losses AS (
    SELECT id, snapshot_ts, accountid, status, sub_status FROM crm_contract_hist h
    WHERE test_account = 'false'
      AND (status = 'Cancelled' AND sub_status IN ('Terminated via API', 'Termination', 'Refunded', 'Collections',
               'Master Contract Cancelled', 'Non-renewal', 'Suspended Via API', '')
           OR status = 'Expired' AND sub_status IN ('Non-renewal', ''))
      AND snapshot_ts > (SELECT min(snapshot_ts) FROM crm_contract_hist a WHERE a.id = h.id AND a.status = 'Activated')
),
firsts AS (SELECT DISTINCT * FROM losses WHERE snapshot_ts = (SELECT min(snapshot_ts) FROM losses o WHERE o.id = losses.id))
SELECT f.id AS contract_id, f.accountid AS account_id, f.snapshot_ts AS lost_at, f.status, f.sub_status,
       a.name AS account_name, u.name AS owner_name
FROM firsts f
JOIN (SELECT DISTINCT id, name, ownerid FROM crm_account WHERE partner_type = 'MSP') a ON a.id = f.accountid
LEFT JOIN (SELECT DISTINCT id, name FROM crm_user) u ON u.id = a.ownerid"""
