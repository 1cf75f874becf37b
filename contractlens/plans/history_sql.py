"""The snapshot-history jobs in DuckDB SQL, stated independently of the Spark
jobs in `history.py` and used by the tests to check them."""

from __future__ import annotations

from contractlens.sources import schemas

HISTORY_NAMES = list(schemas.HISTORY_TABLES)


def _day_state(table: str) -> str:
    return (
        f"SELECT DISTINCT * EXCLUDE (r) FROM ("
        f" SELECT *, CAST(snapshot_ts AS DATE) AS snapshot_date,"
        f" rank() OVER (PARTITION BY id, CAST(snapshot_ts AS DATE) ORDER BY snapshot_ts DESC) AS r"
        f" FROM {table}) WHERE r = 1"
    )


def _intervals(table: str, tracked: list[str], key_alias: str) -> str:
    changed = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in tracked)
    cols = ", ".join(tracked)
    return f"""
WITH s AS ({_day_state(table)}),
x AS (
    SELECT id, snapshot_date, {cols},
           CASE WHEN lag(snapshot_date) OVER w IS NULL OR {changed} THEN 1 ELSE 0 END AS nw
    FROM s WINDOW w AS (PARTITION BY id ORDER BY snapshot_date)
),
y AS (SELECT *, sum(nw) OVER (PARTITION BY id ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING) AS run FROM x)
SELECT id AS {key_alias}, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to,
       count(*) AS n_days, {cols}
FROM y GROUP BY id, run, {cols}
"""


CONTRACT_SNAPSHOT_INTERVALS_SQL = _intervals(
    "crm_contract_hist",
    ["status", "sub_status", "startdate", "enddate", "date_of_cancellation", "mspbillingtype"],
    "contract_id",
)
ACCOUNT_ATTRIBUTE_INTERVALS_SQL = _intervals(
    "crm_account_hist",
    ["partner_type", "msp_type", "dynamicusage_tier", "partner_tier1", "geo", "ownerid", "parentid"],
    "account_id",
)

TIER_RANK = "CASE {x} WHEN 'Registered' THEN 1 WHEN 'Silver' THEN 2 WHEN 'Gold' THEN 3 WHEN 'Platinum' THEN 4 END"

PARTNER_TIER_MOVES_SQL = f"""
WITH s AS ({_day_state('crm_account_hist')}),
x AS (
    SELECT id, snapshot_date, partner_tier1 AS new_tier,
           lag(partner_tier1) OVER w AS old_tier, lag(snapshot_date) OVER w AS prev_day
    FROM s WINDOW w AS (PARTITION BY id ORDER BY snapshot_date)
),
r AS (
    SELECT *, {TIER_RANK.format(x='old_tier')} AS ro, {TIER_RANK.format(x='new_tier')} AS rn
    FROM x WHERE prev_day IS NOT NULL AND old_tier IS DISTINCT FROM new_tier
)
SELECT id AS account_id, snapshot_date AS change_date, old_tier, new_tier,
       CASE WHEN rn > ro THEN 'up' WHEN rn < ro THEN 'down' ELSE 'other' END AS direction
FROM r
"""

CONTRACT_STATUS_TRANSITIONS_SQL = f"""
WITH s AS ({_day_state('crm_contract_hist')}),
x AS (
    SELECT id, snapshot_date, status, lag(status) OVER w AS prev_status,
           lag(snapshot_date) OVER w AS prev_day
    FROM s WINDOW w AS (PARTITION BY id ORDER BY snapshot_date)
)
SELECT CAST(date_trunc('month', snapshot_date) AS DATE) AS month, prev_status AS from_status,
       status AS to_status, count(DISTINCT id) AS n_contracts, count(*) AS n_transitions
FROM x WHERE prev_day IS NOT NULL AND prev_status IS DISTINCT FROM status
GROUP BY 1, 2, 3
"""

LATEST_STATE_CTE = """
latest AS (
    SELECT DISTINCT * EXCLUDE (r), CAST(snapshot_ts AS DATE) AS last_snapshot_date FROM (
        SELECT *, rank() OVER (PARTITION BY id ORDER BY snapshot_ts DESC) AS r FROM crm_contract_hist
    ) WHERE r = 1
)"""

LATEST_SNAPSHOT_STATE_SQL = f"WITH {LATEST_STATE_CTE}\nSELECT * FROM latest"

DRIFT_COLUMNS = [
    "accountid", "name", "status", "sub_status", "mspbillingtype", "startdate", "enddate",
    "date_of_cancellation", "createddate",
]
_DRIFT_LIST = ", ".join(f"CASE WHEN c.{x} IS DISTINCT FROM l.{x} THEN '{x}' END" for x in DRIFT_COLUMNS)

CURRENT_VS_SNAPSHOT_DRIFT_SQL = f"""
WITH {LATEST_STATE_CTE},
d AS (
    SELECT coalesce(c.id, l.id) AS contract_id, c.id IS NOT NULL AS in_current,
           l.id IS NOT NULL AS in_history,
           CASE WHEN c.id IS NOT NULL AND l.id IS NOT NULL
                THEN list_filter([{_DRIFT_LIST}], lambda x: x IS NOT NULL)
                ELSE CAST([] AS VARCHAR[]) END AS changed_columns
    FROM crm_contract c FULL OUTER JOIN latest l ON c.id = l.id
)
SELECT * FROM d WHERE NOT (in_current AND in_history) OR len(changed_columns) > 0
"""

LOAD_CLOCK_SKEW_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(snapshot_ts AS DATE) AS snapshot_date,"
    f" CAST(load_ts AS DATE) AS load_date,"
    f" CAST(date_diff('day', CAST(snapshot_ts AS DATE), CAST(load_ts AS DATE)) AS INTEGER) AS day_lag,"
    f" count(*) AS n_rows, count(DISTINCT id) AS n_ids FROM {t} GROUP BY 2, 3"
    for t in HISTORY_NAMES
)

# Brute force: every calendar day between a record's first and last day.
SNAPSHOT_DAY_GAPS_SQL = (
    "WITH d AS ("
    + "\nUNION ALL\n".join(
        f"SELECT DISTINCT '{t}' AS t, id, CAST(snapshot_ts AS DATE) AS day FROM {t}" for t in HISTORY_NAMES
    )
    + """),
b AS (SELECT t, id, min(day) AS lo, max(day) AS hi FROM d GROUP BY t, id),
cal AS (
    SELECT t, id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b
),
td AS (SELECT DISTINCT t, day FROM d)
SELECT cal.t AS table_name, cal.id, cal.day AS missing_date,
       EXISTS (SELECT 1 FROM td WHERE td.t = cal.t AND td.day = cal.day) AS table_has_day
FROM cal
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.t = cal.t AND d.id = cal.id AND d.day = cal.day)
"""
)



def _key_audit(table: str) -> str:
    cols = ", ".join(schemas.HISTORY_TABLES[table].fieldNames())
    return (
        f"SELECT '{table}' AS table_name, id, CAST(snapshot_ts AS DATE) AS snapshot_date,"
        f" CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct, count(*) > 1 AS has_conflict"
        f" FROM (SELECT {cols}, count(*) AS n FROM {table} GROUP BY {cols})"
        f" GROUP BY id, CAST(snapshot_ts AS DATE) HAVING sum(n) > 1"
    )


SNAPSHOT_KEY_AUDIT_SQL = "\nUNION ALL\n".join(_key_audit(t) for t in HISTORY_NAMES)

DISTINCT_CONTRACT_SNAPSHOTS_SQL = "SELECT DISTINCT * FROM crm_contract_hist"
