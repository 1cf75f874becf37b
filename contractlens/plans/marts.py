"""Jobs that summarise the two reports: monthly new business and churn,
account tenure, daily activity, owner books, parent rollups and backlogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contractlens.operators import metrics as mt
from contractlens.operators import overrides as ov
from contractlens.plans import daily, lifecycle
from contractlens.sources.tables import Tables


def net_new_accounts_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Distinct accounts winning new business per month."""
    return mt.net_new_accounts_by_month(lifecycle.plan(spark, location).report)


def churned_accounts_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Distinct churned accounts per month of the contract end."""
    return mt.churned_accounts_by_month(lifecycle.plan(spark, location).report)


def net_new_churn_by_segment(spark: SparkSession, location: str) -> DataFrame:
    """Monthly new and churned accounts by geo, tier and account class."""
    return mt.net_new_churn_by_segment(lifecycle.plan(spark, location).report)


def net_partner_growth_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Net partner growth per month with a running total."""
    return mt.net_partner_growth_monthly(lifecycle.plan(spark, location).report)


def account_tenure(spark: SparkSession, location: str) -> DataFrame:
    """Per partner account: first start, last end, counts and tenure."""
    return mt.account_tenure(lifecycle.plan(spark, location).report)


def reactivated_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Win-back contracts after a coverage gap."""
    return mt.reactivated_accounts(lifecycle.plan(spark, location).labelled)


def evergreen_chain_origin(spark: SparkSession, location: str) -> DataFrame:
    """The contract that began each chain of evergreen conversions."""
    return mt.evergreen_chain_origin(lifecycle.plan(spark, location).sequenced)


def active_accounts_daily(spark: SparkSession, location: str) -> DataFrame:
    """Accounts with a current, an activated and a pending contract per day."""
    return mt.active_accounts_daily(daily.plan(spark, location).report)


def approx_active_accounts_daily(spark: SparkSession, location: str) -> DataFrame:
    """Approximate accounts with a current contract per day."""
    return mt.approx_active_accounts_daily(daily.plan(spark, location).report)


def owner_book_daily(spark: SparkSession, location: str) -> DataFrame:
    """Each owner's accounts and current contracts per day."""
    return mt.owner_book_daily(daily.plan(spark, location).report)


def billing_type_mix_daily(spark: SparkSession, location: str) -> DataFrame:
    """Accounts with a current contract per day and billing type."""
    return mt.billing_type_mix_daily(daily.plan(spark, location).report)


def strategic_parent_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Children and current contracts beneath each parent per day."""
    p = daily.plan(spark, location)
    return mt.strategic_parent_rollup(p.report, ov.override_ids(p.t.override, ov.STRATEGIC_PARENT))


def pending_and_contract_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Account-days with both a current contract and a pending order."""
    return mt.pending_and_contract_overlap(daily.plan(spark, location).report)


def pending_order_backlog_daily(spark: SparkSession, location: str) -> DataFrame:
    """Backlog of signed orders not yet in effect per day and currency."""
    return mt.pending_order_backlog_daily(daily.plan(spark, location).pending)


def current_contract_changes(spark: SparkSession, location: str) -> DataFrame:
    """Days on which an account's current contract changed."""
    return mt.current_contract_changes(daily.plan(spark, location).report)


def approx_contract_term_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate contract term quantiles per status."""
    return mt.approx_contract_term_quantiles(Tables(spark, location).contract)
