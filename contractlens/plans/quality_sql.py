"""The data-quality and lookup jobs in DuckDB SQL, stated independently of
the Spark jobs in `quality.py` and used by the tests to check them."""

from __future__ import annotations

from pyspark.sql.types import StringType

from contractlens.plans.lifecycle_sql import lenient
from contractlens.sources import schemas

# Date columns checked per table: (table, columns, has snapshot days).
DATE_COLUMNS = [
    ("crm_contract", ["startdate", "enddate", "date_of_cancellation", "createddate"], False),
    ("crm_contract_hist", ["startdate", "enddate", "date_of_cancellation", "createddate"], True),
    ("crm_opportunity", ["closedate", "createddate"], False),
    ("crm_opportunity_hist", ["closedate"], True),
    ("crm_order", ["activateddate", "effectivedate"], False),
    ("crm_order_hist", ["effectivedate"], True),
]


def _bad_dates(table: str, column: str, dated: bool) -> str:
    day = "CAST(snapshot_ts AS DATE)" if dated else "CAST(NULL AS DATE)"
    return (
        f"SELECT '{table}' AS table_name, id, {day} AS snapshot_date, '{column}' AS column_name,"
        f" {column} AS value FROM {table}"
        f" WHERE {column} IS NOT NULL AND {column} <> '' AND {lenient(column)} IS NULL"
    )


MALFORMED_DATE_QUARANTINE_SQL = (
    "SELECT table_name, id, snapshot_date, column_name, value, count(*) AS n_rows FROM ("
    + "\nUNION ALL\n".join(_bad_dates(t, c, d) for t, cols, d in DATE_COLUMNS for c in cols)
    + ") GROUP BY ALL"
)


def _profile(table: str, column: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,"
        f" count(*) FILTER (WHERE {column} IS NULL) AS n_null,"
        f" count(*) FILTER (WHERE {column} = '') AS n_empty,"
        rf" count(*) FILTER (WHERE regexp_matches({column}, '^[ \t\n]+$')) AS n_space,"
        rf" count(*) FILTER (WHERE regexp_matches({column}, '^[ \t\n]|[ \t\n]$')"
        rf" AND NOT regexp_matches({column}, '^[ \t\n]+$')) AS n_padded"
        f" FROM {table}"
    )


BLANK_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile(t, f.name)
    for t, s in schemas.ALL_TABLES.items()
    for f in s.fields
    if isinstance(f.dataType, StringType)
)

DUPLICATE_CONTRACT_NUMBERS_SQL = """
SELECT accountid AS account_id, right(name, 8) AS contract_no, count(DISTINCT id) AS n_contracts,
       list_sort(list(DISTINCT id)) AS contract_ids
FROM crm_contract WHERE name IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT id) >= 2
"""

ACCOUNT_OWNER_ROLES_SQL = """
SELECT o.id AS opportunity_id, o.accountid AS account_id, a.ownerid AS account_owner_id,
       ua.name AS account_owner_name, o.ownerid AS deal_owner_id, ud.name AS deal_owner_name,
       a.ownerid <> o.ownerid AS owners_differ
FROM crm_opportunity o
LEFT JOIN crm_account a ON a.id = o.accountid
LEFT JOIN crm_user ua ON ua.id = a.ownerid
LEFT JOIN crm_user ud ON ud.id = o.ownerid
"""

PARENT_ACCOUNT_LOOKUP_SQL = """
SELECT a.id AS account_id, nullif(a.parentid, '') AS parent_id, p.name AS parent_name,
       CASE WHEN nullif(a.parentid, '') IS NULL THEN NULL ELSE p.id IS NOT NULL END AS parent_found
FROM crm_account a LEFT JOIN crm_account p ON p.id = nullif(a.parentid, '')
"""

SAME_DAY_JOIN_COVERAGE_SQL = """
WITH c AS (SELECT accountid, CAST(snapshot_ts AS DATE) AS snapshot_date FROM crm_contract_hist),
a AS (SELECT DISTINCT id, CAST(snapshot_ts AS DATE) AS snapshot_date FROM crm_account_hist),
m AS (
    SELECT c.snapshot_date,
           EXISTS (SELECT 1 FROM a WHERE a.id = c.accountid AND a.snapshot_date = c.snapshot_date) AS hit
    FROM c
)
SELECT snapshot_date, count(*) AS n_rows, count(*) FILTER (WHERE hit) AS n_matched,
       count(*) FILTER (WHERE NOT hit) AS n_unmatched
FROM m GROUP BY snapshot_date
"""

TYPED_CURRENT_CONTRACTS_SQL = f"""
SELECT id AS contract_id, accountid AS account_id, right(name, 8) AS contract_no, status, sub_status,
       nullif(mspbillingtype, '') AS billing_type, {lenient('startdate')} AS start_date,
       {lenient('enddate')} AS end_date, {lenient('date_of_cancellation')} AS cancellation_date,
       CASE WHEN regexp_matches(createddate, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN try_strptime(substr(createddate, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS created_at,
       sbqq__opportunity AS opportunity_id
FROM crm_contract
"""

TYPED_CONTRACT_SNAPSHOTS_SQL = f"""
SELECT id AS contract_id, accountid AS account_id, CAST(snapshot_ts AS DATE) AS snapshot_date,
       CAST(load_ts AS DATE) AS load_date, snapshot_ts, load_ts, right(name, 8) AS contract_no,
       status, sub_status, {lenient('startdate')} AS start_date, {lenient('enddate')} AS end_date,
       {lenient('date_of_cancellation')} AS cancellation_date, {lenient('createddate')} AS created_date,
       CASE test_account WHEN 'true' THEN true WHEN 'false' THEN false END AS is_test
FROM crm_contract_hist
"""

# Walks up one parent at a time, remembering the accounts visited.
ULTIMATE_PARENT_ACCOUNT_SQL = """
WITH RECURSIVE acc AS (SELECT id, nullif(parentid, '') AS parent FROM crm_account),
walk AS (
    SELECT a.id AS start_id, a.id AS cur, 0 AS depth, [a.id] AS visited,
           CASE WHEN a.parent IS NULL THEN 'root'
                WHEN a.parent NOT IN (SELECT id FROM acc) THEN 'missing_parent'
                WHEN a.parent = a.id THEN 'cycle'
                ELSE 'active' END AS status
    FROM acc a
    UNION ALL
    SELECT w.start_id, p.id, w.depth + 1, list_append(w.visited, p.id),
           CASE WHEN p.parent IS NULL THEN 'resolved'
                WHEN p.parent NOT IN (SELECT id FROM acc) THEN 'missing_parent'
                WHEN list_contains(list_append(w.visited, p.id), p.parent) THEN 'cycle'
                ELSE 'active' END
    FROM walk w JOIN acc c ON c.id = w.cur JOIN acc p ON p.id = c.parent
    WHERE w.status = 'active'
)
SELECT start_id AS account_id, CASE WHEN status <> 'cycle' THEN cur END AS root_id,
       CASE WHEN status <> 'cycle' THEN CAST(depth AS BIGINT) END AS depth, status
FROM walk WHERE status <> 'active'
"""
