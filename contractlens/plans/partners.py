"""Jobs on partner retention, renewals and concentration, and on how the two
reports relate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractlens.operators import daily as dl
from contractlens.operators import partners as pt
from contractlens.plans import daily, lifecycle
from contractlens.plans.daily import days_to_rebuild, restricted
from contractlens.rules import DEFAULT_RULES
from contractlens.session import shared_dir
from contractlens.sources.tables import Tables


def contract_renewal_rate_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Per month, the share of ending contracts that were renewed or converted."""
    return pt.contract_renewal_rate_monthly(lifecycle.plan(spark, location).report)


def partner_retention_cohorts(spark: SparkSession, location: str, as_of: dt.date | None = None) -> DataFrame:
    """Retention of the partners won in each month, up to `as_of` (the latest
    account snapshot when not given)."""
    p = lifecycle.plan(spark, location)
    as_of = as_of or p.t.account_hist.agg(F.max("snapshot_date")).first()[0]
    return pt.partner_retention_cohorts(p.report, as_of)


def lifecycle_restatements(spark: SparkSession, location: str, day: dt.date | None = None) -> DataFrame:
    """New-business and churn labels that changed since `day` (the first contract
    snapshot when not given)."""
    present, past = Tables(spark, location), Tables(spark, location)
    day = day or present.contract_hist.agg(F.min("snapshot_date")).first()[0]
    past.__dict__["contract"] = pt.contracts_on_day(present.contract, present.contract_hist, day)
    return pt.lifecycle_restatements(lifecycle.LifecyclePlan(present).report, lifecycle.LifecyclePlan(past).report)


def partner_concentration_daily(spark: SparkSession, location: str) -> DataFrame:
    """Share of current contracts held by each master partner with its children."""
    p = daily.plan(spark, location)
    return pt.partner_concentration_daily(p.report, p.t.account)


def renewals_due_daily(spark: SparkSession, location: str) -> DataFrame:
    """Active contracts that end within 90 days, and what follows them."""
    p = daily.plan(spark, location)
    return pt.renewals_due_daily(p.report, p.t.contract_hist)


def order_to_contract_lag(spark: SparkSession, location: str) -> DataFrame:
    """Days from a deal's close to its first order and to its contract's start."""
    t = Tables(spark, location)
    return pt.order_to_contract_lag(t.opportunity, t.account, t.order, t.contract)


def report_mismatch_reasons(spark: SparkSession, location: str) -> DataFrame:
    """Accounts active in only one of the two reports on the daily report's latest
    day, and the step at which the other lost them."""
    tables = Tables(spark, location)
    day = daily.DailyPlan(tables).report.agg(F.max("snapshot_date")).first()[0]
    return mismatch_reasons(tables, day)


def mismatch_reasons(tables: Tables, day: dt.date) -> DataFrame:
    cut = restricted(tables, days_to_rebuild(tables, [day]), [day])
    life, current = lifecycle.LifecyclePlan(tables), daily.DailyPlan(cut)
    shared_dir(tables.spark)
    # The report and the steps below read the same sequenced rows, worked out once.
    life.__dict__["sequenced"] = life.sequenced.checkpoint()
    # The steps ask for these few accounts again and again.
    accounts = pt.active_in_one_report(life.report, current.report, day).checkpoint()
    active, today = F.col("status") == DEFAULT_RULES.active_status, F.col("snapshot_date") == F.lit(day)

    def live(contracts: DataFrame) -> DataFrame:
        return contracts.where(active).select(F.col("accountid").alias("account_id"), F.col("id").alias("contract_id"))

    snapshots = cut.contract_hist.where(today)
    no_lifecycle = pt.lost_at(
        accounts.where("in_daily"),
        ("crm_contract", live(tables.contract)),
        [("reportable_contracts", life.reportable), ("billable_partner_rows", life.billable)],
        "dates",
    )
    no_daily = pt.lost_at(
        accounts.where("in_lifecycle"),
        ("crm_contract_hist", live(snapshots)),
        [
            ("eligible_contract_snapshots", dl.eligible_contract_snapshots(snapshots)),
            ("latest_ending_contracts", dl.latest_ending_contracts(snapshots, tables.override)),
            ("align_snapshots", dl.align_snapshots(snapshots, tables.account_hist.where(today), tables.user_hist.where(today))),
        ],
        "contract_number",
    )
    return no_lifecycle.unionByName(no_daily)
