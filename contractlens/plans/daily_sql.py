"""The daily current-contract report and its steps in DuckDB SQL.

A second, independent statement of what the Spark jobs in `daily.py` compute,
used by the tests to check them. Every constant is one complete query over
views named after the tables.
"""

from __future__ import annotations

from contractlens.plans.lifecycle_sql import FIRST_ORDERS_CTE, VALID_OVERRIDES_CTE, lenient

DAILY_COLUMNS_SQL = (
    "snapshot_date, contract_id, account_id, status, contract_start, contract_end, cancellation_date,"
    " created_at, currency, payment_method, payment_terms, contract_name, parent_id, account_name,"
    " external_account_id, owner_name, billing_type, geo, partner_consultant,"
    " partner_consultant_assigned_date, partner_subtype, usage_tier, partner_tier, order_id, contract_rank"
)


def _days(table: str) -> str:
    return (
        f"SELECT *, CAST(snapshot_ts AS DATE) AS snapshot_date, CAST(load_ts AS DATE) AS load_date"
        f" FROM {table}"
    )


DAILY_CTES = f"""
{VALID_OVERRIDES_CTE},
{FIRST_ORDERS_CTE},
ch AS ({_days('crm_contract_hist')}),
ah AS ({_days('crm_account_hist')}),
uh AS ({_days('crm_user_hist')}),
oh AS ({_days('crm_order_hist')}),
ph AS ({_days('crm_opportunity_hist')}),
ek AS (
    SELECT ch.*,
           CASE WHEN ch.enddate IS NULL OR ch.enddate = '' THEN DATE '2100-01-01'
                WHEN f.override_date IS NOT NULL THEN f.override_date
                ELSE {lenient('ch.enddate')} END AS end_key,
           coalesce({lenient("nullif(ch.startdate, '')")} <= ch.load_date
                    AND {lenient('ch.createddate')} <= ch.load_date, false) AS eligible
    FROM ch
    LEFT JOIN (SELECT record_id, override_date FROM ovr WHERE override_kind = 'end_date') f
           ON f.record_id = ch.accountid
    WHERE ch.sub_status <> 'Converted to Evergreen'
),
gm AS (
    SELECT accountid, snapshot_date, status, max(end_key) AS max_end, count(*) AS n_rows
    FROM ek WHERE eligible GROUP BY accountid, snapshot_date, status
),
le AS (
    SELECT ek.*, CASE WHEN ek.eligible THEN gm.max_end END AS max_end,
           coalesce(ek.enddate IS NULL OR ek.enddate = ''
                    OR (ek.eligible AND {lenient('ek.enddate')} = gm.max_end), false) AS latest
    FROM ek LEFT JOIN gm
      ON gm.accountid = ek.accountid AND gm.snapshot_date = ek.snapshot_date AND gm.status = ek.status
),
acc_day AS (
    SELECT a.id AS acc_id, a.snapshot_date AS acc_day, a.parentid AS parent_id,
           a.name AS account_name, a.nebula_account_id AS external_account_id,
           a.mspbillingtype AS account_billing, a.geo, a.partner_consultant,
           a.partner_consultant_assigned_date, a.msp_type AS partner_subtype,
           a.dynamicusage_tier AS usage_tier, a.partner_tier1 AS partner_tier, u.name AS owner_name
    FROM ah a LEFT JOIN uh u ON u.id = a.ownerid AND u.snapshot_date = a.snapshot_date
    WHERE a.partner_type = 'MSP'
),
grace AS (
    SELECT *, CAST(CAST({lenient("coalesce(nullif(date_of_cancellation, ''), nullif(enddate, ''))")}
                        + INTERVAL 2 MONTH AS DATE) AS DATE) AS grace_until
    FROM ch
),
cand AS (
    SELECT le.*, ad.*, fo.order_id, right(le.name, 8) AS cno,
           CAST(CAST({lenient("coalesce(nullif(le.date_of_cancellation, ''), nullif(le.enddate, ''))")}
                     + INTERVAL 2 MONTH AS DATE) AS TIMESTAMP) AS grace_ts
    FROM le
    JOIN acc_day ad ON ad.acc_id = le.accountid AND ad.acc_day = le.snapshot_date
    LEFT JOIN fo ON fo.contract_id = le.id
    WHERE le.latest AND le.test_account = 'false'
      AND {lenient('le.createddate')} <= le.load_date
),
cur AS (
    SELECT DISTINCT snapshot_date, id AS contract_id, accountid AS account_id, status,
           {lenient('startdate')} AS contract_start, {lenient('enddate')} AS contract_end,
           {lenient('date_of_cancellation')} AS cancellation_date, createddate AS created_at,
           currencyisocode AS currency, paymentmethod AS payment_method, paymentterms AS payment_terms,
           name AS contract_name, parent_id, account_name, external_account_id, owner_name,
           coalesce(nullif(mspbillingtype, ''), account_billing) AS billing_type, geo,
           partner_consultant, partner_consultant_assigned_date, partner_subtype, usage_tier,
           partner_tier, order_id, CAST(1 AS BIGINT) AS contract_rank
    FROM (
        SELECT *, dense_rank() OVER (PARTITION BY accountid, load_date ORDER BY cno DESC NULLS FIRST) AS r
        FROM cand
        WHERE status = 'Activated'
           OR (status IN ('Cancelled', 'Expired') AND load_ts <= grace_ts)
    ) WHERE r = 1
),
pend AS (
    SELECT o.snapshot_date, CAST(NULL AS VARCHAR) AS contract_id, o.accountid AS account_id,
           CAST(NULL AS VARCHAR) AS status, {lenient('o.effectivedate')} AS contract_start,
           CAST(NULL AS DATE) AS contract_end, CAST(NULL AS DATE) AS cancellation_date,
           CAST(NULL AS VARCHAR) AS created_at, o.currencyisocode AS currency,
           o.payment_method, o.sbqq__paymentterm AS payment_terms,
           CAST(NULL AS VARCHAR) AS contract_name, ad.parent_id, ad.account_name,
           ad.external_account_id, ad.owner_name,
           coalesce(nullif(o.msp_billing_type, ''), ad.account_billing) AS billing_type, ad.geo,
           ad.partner_consultant, ad.partner_consultant_assigned_date, ad.partner_subtype,
           ad.usage_tier, ad.partner_tier, o.id AS order_id, CAST(1 AS BIGINT) AS contract_rank
    FROM oh o
    JOIN ph p ON p.id = o.opportunityid AND p.snapshot_date = o.snapshot_date
    JOIN acc_day ad ON ad.acc_id = o.accountid AND ad.acc_day = o.snapshot_date
    WHERE p.type = 'New Business' AND p.stagename IN ('Closed Won', 'Closed Won-Finance')
      AND o.status = 'Activated'
      AND {lenient('o.effectivedate')} > {lenient('p.closedate')}
      AND {lenient('o.effectivedate')} > DATE '2021-01-31'
      AND o.snapshot_date < {lenient('o.effectivedate')}
),
report AS (
    SELECT {DAILY_COLUMNS_SQL} FROM cur
    UNION ALL
    SELECT {DAILY_COLUMNS_SQL} FROM pend
)"""


def _daily(select: str) -> str:
    return f"WITH {DAILY_CTES}\n{select}"


ELIGIBLE_CONTRACT_SNAPSHOTS_SQL = _daily(
    f"SELECT id AS contract_id, accountid AS account_id, snapshot_date, load_date, status, sub_status,"
    f" {lenient('createddate')} AS created_day FROM ch"
    f" WHERE sub_status <> 'Converted to Evergreen' AND test_account = 'false'"
    f" AND {lenient('createddate')} <= load_date"
)
STATUS_GROUP_MAX_END_SQL = _daily(
    "SELECT accountid AS account_id, snapshot_date, status, max_end, n_rows FROM gm"
)
LATEST_ENDING_CONTRACTS_SQL = _daily(
    f"SELECT DISTINCT id AS contract_id, accountid AS account_id, snapshot_date, status,"
    f" {lenient('enddate')} AS end_date, max_end FROM le WHERE latest"
)
RETAIN_WITHIN_GRACE_SQL = _daily(
    "SELECT id AS contract_id, snapshot_date, load_ts, status,"
    " CASE WHEN status IN ('Cancelled', 'Expired') THEN grace_until END AS grace_until FROM grace"
    " WHERE status = 'Activated'"
    " OR (status IN ('Cancelled', 'Expired') AND load_ts <= CAST(grace_until AS TIMESTAMP))"
)
ALIGN_SNAPSHOTS_SQL = _daily(
    "SELECT c.id AS contract_id, c.accountid AS account_id, c.snapshot_date, ad.parent_id,"
    " ad.account_name, ad.external_account_id, ad.owner_name, ad.geo, ad.partner_consultant,"
    " ad.partner_consultant_assigned_date, ad.partner_subtype, ad.usage_tier, ad.partner_tier"
    " FROM ch c JOIN acc_day ad ON ad.acc_id = c.accountid AND ad.acc_day = c.snapshot_date"
)
RESOLVE_BILLING_TYPE_SQL = _daily(
    "SELECT c.id AS contract_id, c.accountid AS account_id, c.snapshot_date,"
    " c.mspbillingtype AS contract_billing, a.mspbillingtype AS account_billing,"
    " coalesce(nullif(c.mspbillingtype, ''), a.mspbillingtype) AS billing_type"
    " FROM ch c JOIN ah a ON a.id = c.accountid AND a.snapshot_date = c.snapshot_date"
)
CURRENT_CONTRACT_PER_DAY_SQL = _daily(f"SELECT {DAILY_COLUMNS_SQL} FROM cur")
PENDING_ORDERS_DAILY_SQL = _daily(f"SELECT {DAILY_COLUMNS_SQL} FROM pend")
DAILY_CURRENT_CONTRACT_REPORT_SQL = _daily("SELECT * FROM report")
MONTH_END_CONTRACT_REPORT_SQL = _daily(
    "SELECT * FROM report WHERE snapshot_date = last_day(snapshot_date)"
    " OR date_trunc('month', snapshot_date) = date_trunc('month', current_date)"
)
SORTED_DAILY_REPORT_SQL = _daily(
    "SELECT * FROM report ORDER BY snapshot_date DESC NULLS FIRST, created_at DESC NULLS FIRST"
)
