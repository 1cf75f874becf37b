"""First orders and manual corrections in DuckDB SQL over the raw CRM tables, stated
independently of the Spark jobs and used by the tests to check them. The other steps of
the lifecycle report are tested on hand-worked tables."""

from __future__ import annotations


def lenient(x: str) -> str:
    """SQL for the date in the first 10 characters of `x`, else NULL."""
    return (
        f"(CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime(substr({x}, 1, 10), '%Y-%m-%d') AS DATE) END)"
    )


VALID_OVERRIDES_CTE = """
ovr AS (
    SELECT override_kind, record_id, override_date FROM (
        SELECT *, count(*) OVER (PARTITION BY override_kind, record_id) AS n_same FROM crm_override
    ) WHERE n_same = 1 AND record_id IS NOT NULL
      AND override_kind IN ('strategic_parent', 'effective_start', 'end_date', 'force_net_new')
      AND CASE WHEN override_kind IN ('effective_start', 'end_date') THEN override_date IS NOT NULL
               ELSE override_date IS NULL END
)"""

# A group without any readable day has no earliest one, and all its orders stay.
FIRST_ORDERS_CTE = f"""
activations AS (
    SELECT accountid AS account_id, contract_id, id AS order_id, {lenient('activateddate')} AS activated_date
    FROM crm_order
    WHERE type = 'New' AND status = 'Activated'
      AND accountid IN (SELECT id FROM crm_account WHERE NOT test_account AND partner_type = 'MSP')
),
fo AS (
    FROM activations
    QUALIFY activated_date IS NOT DISTINCT FROM min(activated_date) OVER (PARTITION BY account_id, contract_id)
)"""

FIRST_ACTIVATED_ORDER_SQL = f"WITH {FIRST_ORDERS_CTE}\nSELECT * FROM fo"

APPLY_OVERRIDES_SQL = """
SELECT o.override_kind, o.record_id, o.override_date,
       CASE WHEN o.override_kind = 'force_net_new'
            THEN o.record_id IN (SELECT id FROM crm_contract WHERE id IS NOT NULL)
            ELSE o.record_id IN (SELECT id FROM crm_account WHERE id IS NOT NULL) END
         IS TRUE AS target_found,
       coalesce(o.record_id IS NOT NULL
         AND o.override_kind IN ('strategic_parent', 'effective_start', 'end_date', 'force_net_new')
         AND CASE WHEN o.override_kind IN ('effective_start', 'end_date') THEN o.override_date IS NOT NULL
                  ELSE o.override_date IS NULL END
         AND count(*) OVER (PARTITION BY o.override_kind, o.record_id) = 1, false) AS is_valid
FROM crm_override o
"""
