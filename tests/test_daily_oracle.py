"""The daily report jobs agree with their SQL statement on the sample tables."""

import pytest

from contractlens.plans import daily as dl
from contractlens.plans import daily_sql as sql
from oracle import assert_same_rows

CASES = {
    "eligible_contract_snapshots": (dl.eligible_contract_snapshots, sql.ELIGIBLE_CONTRACT_SNAPSHOTS_SQL),
    "status_group_max_end": (dl.status_group_max_end, sql.STATUS_GROUP_MAX_END_SQL),
    "latest_ending_contracts": (dl.latest_ending_contracts, sql.LATEST_ENDING_CONTRACTS_SQL),
    "retain_within_grace": (dl.retain_within_grace, sql.RETAIN_WITHIN_GRACE_SQL),
    "align_snapshots": (dl.align_snapshots, sql.ALIGN_SNAPSHOTS_SQL),
    "resolve_billing_type": (dl.resolve_billing_type, sql.RESOLVE_BILLING_TYPE_SQL),
    "current_contract_per_day": (dl.current_contract_per_day, sql.CURRENT_CONTRACT_PER_DAY_SQL),
    "pending_orders_daily": (dl.pending_orders_daily, sql.PENDING_ORDERS_DAILY_SQL),
    "daily_current_contract_report": (dl.daily_current_contract_report, sql.DAILY_CURRENT_CONTRACT_REPORT_SQL),
    "month_end_contract_report": (dl.month_end_contract_report, sql.MONTH_END_CONTRACT_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_sql(spark, request, name, where):
    location = request.getfixturevalue(where)
    job, statement = CASES[name]
    assert_same_rows(job(spark, location), location, statement)
