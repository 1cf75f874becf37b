"""Summaries, history audits and quality jobs agree with their SQL statement."""

import pytest

from contractlens.plans import history, lifecycle, marts, quality
from contractlens.plans import history_sql as hsql
from contractlens.plans import lifecycle_sql as lsql
from contractlens.plans import marts_sql as msql
from contractlens.plans import quality_sql as qsql
from oracle import assert_same_rows

CASES = {
    "net_new_accounts_by_month": (marts.net_new_accounts_by_month, msql.NET_NEW_ACCOUNTS_BY_MONTH_SQL),
    "churned_accounts_by_month": (marts.churned_accounts_by_month, msql.CHURNED_ACCOUNTS_BY_MONTH_SQL),
    "net_new_churn_by_segment": (marts.net_new_churn_by_segment, msql.NET_NEW_CHURN_BY_SEGMENT_SQL),
    "net_partner_growth_monthly": (marts.net_partner_growth_monthly, msql.NET_PARTNER_GROWTH_MONTHLY_SQL),
    "account_tenure": (marts.account_tenure, msql.ACCOUNT_TENURE_SQL),
    "reactivated_accounts": (marts.reactivated_accounts, msql.REACTIVATED_ACCOUNTS_SQL),
    "evergreen_chain_origin": (marts.evergreen_chain_origin, msql.EVERGREEN_CHAIN_ORIGIN_SQL),
    "active_accounts_daily": (marts.active_accounts_daily, msql.ACTIVE_ACCOUNTS_DAILY_SQL),
    "owner_book_daily": (marts.owner_book_daily, msql.OWNER_BOOK_DAILY_SQL),
    "billing_type_mix_daily": (marts.billing_type_mix_daily, msql.BILLING_TYPE_MIX_DAILY_SQL),
    "strategic_parent_rollup": (marts.strategic_parent_rollup, msql.STRATEGIC_PARENT_ROLLUP_SQL),
    "pending_and_contract_overlap": (marts.pending_and_contract_overlap, msql.PENDING_AND_CONTRACT_OVERLAP_SQL),
    "pending_order_backlog_daily": (marts.pending_order_backlog_daily, msql.PENDING_ORDER_BACKLOG_DAILY_SQL),
    "current_contract_changes": (marts.current_contract_changes, msql.CURRENT_CONTRACT_CHANGES_SQL),
    "contract_snapshot_intervals": (history.contract_snapshot_intervals, hsql.CONTRACT_SNAPSHOT_INTERVALS_SQL),
    "account_attribute_intervals": (history.account_attribute_intervals, hsql.ACCOUNT_ATTRIBUTE_INTERVALS_SQL),
    "partner_tier_moves": (history.partner_tier_moves, hsql.PARTNER_TIER_MOVES_SQL),
    "contract_status_transitions": (history.contract_status_transitions, hsql.CONTRACT_STATUS_TRANSITIONS_SQL),
    "latest_snapshot_state": (history.latest_snapshot_state, hsql.LATEST_SNAPSHOT_STATE_SQL),
    "current_vs_snapshot_drift": (history.current_vs_snapshot_drift, hsql.CURRENT_VS_SNAPSHOT_DRIFT_SQL),
    "load_clock_skew": (history.load_clock_skew, hsql.LOAD_CLOCK_SKEW_SQL),
    "snapshot_day_gaps": (history.snapshot_day_gaps, hsql.SNAPSHOT_DAY_GAPS_SQL),
    "snapshot_key_audit": (history.snapshot_key_audit, hsql.SNAPSHOT_KEY_AUDIT_SQL),
    "first_activated_order": (lifecycle.first_activated_order, lsql.FIRST_ACTIVATED_ORDER_SQL),
    "apply_overrides": (quality.apply_overrides, lsql.APPLY_OVERRIDES_SQL),
    "malformed_date_quarantine": (quality.malformed_date_quarantine, qsql.MALFORMED_DATE_QUARANTINE_SQL),
    "blank_null_profile": (quality.blank_null_profile, qsql.BLANK_NULL_PROFILE_SQL),
    "duplicate_contract_numbers": (quality.duplicate_contract_numbers, qsql.DUPLICATE_CONTRACT_NUMBERS_SQL),
    "account_owner_roles": (quality.account_owner_roles, qsql.ACCOUNT_OWNER_ROLES_SQL),
    "parent_account_lookup": (quality.parent_account_lookup, qsql.PARENT_ACCOUNT_LOOKUP_SQL),
    "same_day_join_coverage": (quality.same_day_join_coverage, qsql.SAME_DAY_JOIN_COVERAGE_SQL),
    "typed_current_contracts": (quality.typed_current_contracts, qsql.TYPED_CURRENT_CONTRACTS_SQL),
    "typed_contract_snapshots": (quality.typed_contract_snapshots, qsql.TYPED_CONTRACT_SNAPSHOTS_SQL),
    "ultimate_parent_account": (quality.ultimate_parent_account, qsql.ULTIMATE_PARENT_ACCOUNT_SQL),
}


def lifecycle_rows(spark, location):
    """What summaries of the lifecycle report start from."""
    plan = lifecycle.plan(spark, location)
    return {"lifecycle_report": plan.report, "labelled_rows": plan.labelled, "sequenced_rows": plan.sequenced}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_sql(spark, request, name, where):
    location = request.getfixturevalue(where)
    job, statement = CASES[name]
    views = {name: rows for name, rows in lifecycle_rows(spark, location).items() if name in statement}
    assert_same_rows(job(spark, location), location, statement, **views)
