"""The report summaries in DuckDB SQL, stated independently of the Spark jobs
in `marts.py` and used by the tests to check them.

Summaries of the lifecycle report read its rows from the view `lifecycle_report`, or
those of its earlier steps from `labelled_rows` and `sequenced_rows`."""

from __future__ import annotations

from contractlens.plans.daily_sql import DAILY_CTES


def _lifecycle(extra_ctes: str, select: str) -> str:
    return f"WITH {extra_ctes}\n{select}" if extra_ctes else select


def _daily(extra_ctes: str, select: str) -> str:
    return f"WITH {DAILY_CTES}{extra_ctes}\n{select}"


EVENTS_CTE = """
ev AS (
    SELECT CAST(date_trunc('month', effective_start) AS DATE) AS month, account_id, geo,
           partner_tier, account_class, 'new' AS kind
    FROM lifecycle_report WHERE is_net_new
    UNION ALL
    SELECT CAST(date_trunc('month', contract_end) AS DATE) AS month, account_id, geo,
           partner_tier, account_class, 'churn' AS kind
    FROM lifecycle_report WHERE is_churn
)"""

NET_NEW_ACCOUNTS_BY_MONTH_SQL = _lifecycle(
    "",
    "SELECT CAST(date_trunc('month', effective_start) AS DATE) AS month,"
    " count(DISTINCT account_id) AS n_accounts, count(*) AS n_rows"
    " FROM lifecycle_report WHERE is_net_new GROUP BY 1",
)
CHURNED_ACCOUNTS_BY_MONTH_SQL = _lifecycle(
    "",
    "SELECT CAST(date_trunc('month', contract_end) AS DATE) AS month,"
    " count(DISTINCT account_id) AS n_accounts, count(*) AS n_rows"
    " FROM lifecycle_report WHERE is_churn GROUP BY 1",
)
NET_NEW_CHURN_BY_SEGMENT_SQL = _lifecycle(
    EVENTS_CTE,
    "SELECT month, geo, partner_tier, account_class,"
    " count(DISTINCT CASE WHEN kind = 'new' THEN account_id END) AS n_net_new,"
    " count(DISTINCT CASE WHEN kind = 'churn' THEN account_id END) AS n_churn"
    " FROM ev WHERE month IS NOT NULL GROUP BY 1, 2, 3, 4",
)
NET_PARTNER_GROWTH_MONTHLY_SQL = _lifecycle(
    EVENTS_CTE
    + """,
m AS (
    SELECT month,
           count(DISTINCT CASE WHEN kind = 'new' THEN account_id END) AS new_accounts,
           count(DISTINCT CASE WHEN kind = 'churn' THEN account_id END) AS churned_accounts
    FROM ev WHERE month IS NOT NULL GROUP BY month
)""",
    "SELECT month, new_accounts, churned_accounts, new_accounts - churned_accounts AS net_change,"
    " CAST(sum(new_accounts - churned_accounts) OVER (ORDER BY month ROWS UNBOUNDED PRECEDING)"
    " AS BIGINT) AS cumulative_net FROM m",
)
ACCOUNT_TENURE_SQL = _lifecycle(
    "",
    "SELECT account_id, min(effective_start) AS first_start, max(contract_end) AS last_end,"
    " bool_or(contract_id IS NOT NULL AND contract_end IS NULL) AS has_open_contract,"
    " count(DISTINCT contract_id) AS n_contracts,"
    " count(*) FILTER (WHERE is_net_new) AS n_net_new,"
    " count(*) FILTER (WHERE is_churn) AS n_churn,"
    " CAST(date_diff('day', min(effective_start), max(contract_end)) AS BIGINT) AS tenure_days"
    " FROM lifecycle_report GROUP BY account_id",
)
REACTIVATED_ACCOUNTS_SQL = _lifecycle(
    "",
    "SELECT account_id, contract_id, order_id, contract_no, effective_start, previous_end, gap_days"
    " FROM labelled_rows WHERE is_net_new AND contract_rank > 1 AND gap_days >= 90",
)
# Follows the links back one row at a time with a recursive walk.
EVERGREEN_CHAIN_ORIGIN_SQL = _lifecycle(
    """
pos AS (
    SELECT *, row_number() OVER (
        PARTITION BY account_id ORDER BY contract_no ASC NULLS LAST, contract_id ASC NULLS LAST,
        order_id ASC NULLS LAST, opportunity_id ASC NULLS LAST, partner_subtype ASC NULLS LAST,
        partner_tier ASC NULLS LAST, geo ASC NULLS LAST) AS p
    FROM sequenced_rows WHERE contract_id IS NOT NULL
),
walk AS (
    SELECT account_id, p AS start_p, p AS cur_p FROM pos
    UNION ALL
    SELECT w.account_id, w.start_p, w.cur_p - 1
    FROM walk w JOIN pos r ON r.account_id = w.account_id AND r.p = w.cur_p
    WHERE r.previous_sub_status = 'Converted to Evergreen' AND w.cur_p > 1
),
origin AS (SELECT account_id, start_p, min(cur_p) AS origin_p FROM walk GROUP BY 1, 2)""",
    "SELECT s.account_id, s.contract_id, s.order_id, CAST(s.p - o.origin_p AS BIGINT) AS chain_length,"
    " r.contract_id AS origin_contract_id, r.effective_start AS origin_start"
    " FROM pos s JOIN origin o ON o.account_id = s.account_id AND o.start_p = s.p"
    " JOIN pos r ON r.account_id = s.account_id AND r.p = o.origin_p",
).replace("WITH ", "WITH RECURSIVE ", 1)

ACTIVE_ACCOUNTS_DAILY_SQL = _daily(
    "",
    "SELECT snapshot_date,"
    " count(DISTINCT CASE WHEN contract_id IS NOT NULL THEN account_id END) AS n_accounts,"
    " count(DISTINCT CASE WHEN contract_id IS NOT NULL AND status = 'Activated' THEN account_id END)"
    " AS n_activated,"
    " count(DISTINCT CASE WHEN contract_id IS NULL THEN account_id END) AS n_pending_accounts,"
    " count(*) AS n_rows FROM report GROUP BY snapshot_date",
)
OWNER_BOOK_DAILY_SQL = _daily(
    "",
    "SELECT snapshot_date, owner_name, count(DISTINCT account_id) AS n_accounts,"
    " count(DISTINCT contract_id) AS n_contracts FROM report WHERE contract_id IS NOT NULL GROUP BY 1, 2",
)
BILLING_TYPE_MIX_DAILY_SQL = _daily(
    """,
cr AS (SELECT * FROM report WHERE contract_id IS NOT NULL),
tot AS (SELECT snapshot_date, count(DISTINCT account_id) AS n FROM cr GROUP BY 1)""",
    "SELECT cr.snapshot_date, cr.billing_type, count(DISTINCT cr.account_id) AS n_accounts,"
    " CAST(count(DISTINCT cr.account_id) AS DOUBLE) / any_value(tot.n) AS share"
    " FROM cr JOIN tot ON tot.snapshot_date = cr.snapshot_date GROUP BY 1, 2",
)
STRATEGIC_PARENT_ROLLUP_SQL = _daily(
    "",
    "SELECT parent_id, snapshot_date, count(DISTINCT account_id) AS n_child_accounts,"
    " count(DISTINCT contract_id) AS n_contracts,"
    " coalesce(parent_id IN (SELECT record_id FROM ovr WHERE override_kind = 'strategic_parent'), false)"
    " AS is_strategic"
    " FROM report WHERE contract_id IS NOT NULL AND parent_id <> '' GROUP BY 1, 2",
)
PENDING_AND_CONTRACT_OVERLAP_SQL = _daily(
    "",
    "SELECT account_id, snapshot_date,"
    " list_sort(list(DISTINCT contract_id) FILTER (WHERE contract_id IS NOT NULL)) AS contract_ids,"
    " coalesce(list_sort(list(DISTINCT order_id) FILTER (WHERE contract_id IS NULL AND order_id IS NOT NULL)),"
    " CAST([] AS VARCHAR[])) AS order_ids"
    " FROM report GROUP BY 1, 2"
    " HAVING count(contract_id) > 0 AND count(*) FILTER (WHERE contract_id IS NULL) > 0",
)
PENDING_ORDER_BACKLOG_DAILY_SQL = _daily(
    "",
    "SELECT snapshot_date, currency, count(DISTINCT order_id) AS n_orders,"
    " count(DISTINCT account_id) AS n_accounts, min(contract_start) AS first_start,"
    " max(contract_start) AS last_start FROM pend GROUP BY 1, 2",
)
CURRENT_CONTRACT_CHANGES_SQL = _daily(
    """,
sets AS (
    SELECT account_id, snapshot_date, list_sort(list(DISTINCT contract_id)) AS ids
    FROM report WHERE contract_id IS NOT NULL GROUP BY 1, 2
),
w AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY account_id ORDER BY snapshot_date) AS prev_day,
           lag(ids) OVER (PARTITION BY account_id ORDER BY snapshot_date) AS prev_ids
    FROM sets
)""",
    "SELECT account_id, snapshot_date, prev_day AS previous_date, prev_ids AS previous_contract_ids,"
    " ids AS contract_ids, CASE WHEN prev_day IS NULL THEN 'first' ELSE 'changed' END AS change_kind"
    " FROM w WHERE prev_day IS NULL OR prev_ids <> ids",
)
