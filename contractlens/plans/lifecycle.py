"""Lifecycle report jobs.

`LifecyclePlan` wires the lifecycle operators over one set of tables and keeps
each intermediate DataFrame, so every step can be run and inspected on its own.
The module-level functions take (spark, location) and return one step's rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractlens.operators import lifecycle as lc
from contractlens.operators import orders as od
from contractlens.rules import DEFAULT_RULES, Rules
from contractlens.sources.sinks import store_root, stored_table
from contractlens.sources.tables import Tables, check_unique_ids

LIFECYCLE_CURRENT_TABLES = ("crm_contract", "crm_opportunity", "crm_account", "crm_user", "crm_order")


class LifecyclePlan:
    def __init__(self, tables: Tables, rules: Rules = DEFAULT_RULES):
        self.t = tables
        self.rules = rules

    @cached_property
    def first_orders(self) -> DataFrame:
        return od.first_activated_order(self.t.order, self.t.account, self.rules)

    @cached_property
    def effective_dates(self) -> DataFrame:
        return lc.contract_effective_dates(self.t.contract, self.t.opportunity, self.rules)

    @cached_property
    def reportable(self) -> DataFrame:
        return lc.reportable_contracts(self.t.contract, self.t.opportunity, self.t.account, self.rules)

    @cached_property
    def enriched(self) -> DataFrame:
        return lc.enrich_contracts(
            self.t.contract, self.t.opportunity, self.t.account, self.t.user, self.first_orders, self.rules
        )

    @cached_property
    def uncontracted(self) -> DataFrame:
        return od.uncontracted_orders(self.t.opportunity, self.t.order, self.t.account, self.t.user, self.rules)

    @cached_property
    def base(self) -> DataFrame:
        return lc.all_partner_contracts(self.enriched, self.uncontracted)

    @cached_property
    def first_populated(self) -> DataFrame:
        return lc.first_populated_snapshot(self.t.account_hist)

    @cached_property
    def attributes(self) -> DataFrame:
        return lc.attributes_on_date(self.base, self.t.account_hist)

    @cached_property
    def resolved(self) -> DataFrame:
        subtype = lc.resolve_partner_subtype(self.attributes, self.first_populated)
        return lc.resolve_partner_tier(subtype, self.rules)

    @cached_property
    def details(self) -> DataFrame:
        return lc.detail_rows(self.base, self.t.account_hist, self.rules)

    @cached_property
    def sequenced(self) -> DataFrame:
        return lc.sequence_details(self.details, self.rules)

    @cached_property
    def billable(self) -> DataFrame:
        return lc.billable_partner_rows(self.sequenced, self.rules)

    @cached_property
    def labelled(self) -> DataFrame:
        return lc.label_rows(self.billable, self.t.override, self.rules)

    @cached_property
    def report(self) -> DataFrame:
        return lc.classify_account(self.labelled, self.t.account, self.t.override, self.rules)


def plan(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> LifecyclePlan:
    return LifecyclePlan(Tables(spark, location), rules)


def first_activated_order(spark: SparkSession, location: str) -> DataFrame:
    """Earliest activated new orders per account and contract."""
    return plan(spark, location).first_orders


def contract_effective_dates(spark: SparkSession, location: str) -> DataFrame:
    """Effective start, start and end of every contract."""
    return plan(spark, location).effective_dates


def reportable_contracts(spark: SparkSession, location: str) -> DataFrame:
    """Contracts the lifecycle report considers."""
    return plan(spark, location).reportable


def enrich_contracts(spark: SparkSession, location: str) -> DataFrame:
    """The contract branch of the lifecycle rows."""
    return plan(spark, location).enriched


def uncontracted_orders(spark: SparkSession, location: str) -> DataFrame:
    """Won new-business orders without a contract."""
    return plan(spark, location).uncontracted


def all_partner_contracts(spark: SparkSession, location: str) -> DataFrame:
    """The lifecycle report's base rows."""
    return plan(spark, location).base


def first_populated_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Each account's first snapshot day with subtype and usage tier filled."""
    return plan(spark, location).first_populated


def attributes_on_date(spark: SparkSession, location: str) -> DataFrame:
    """Account attributes on the effective and start days of each row."""
    return plan(spark, location).attributes


def resolve_partner_subtype(spark: SparkSession, location: str) -> DataFrame:
    """The partner subtype chosen for each lifecycle row."""
    return plan(spark, location).resolved.select(
        "account_id", "contract_id", "order_id", "contract_no", "effective_start",
        "partner_subtype", "first_usage_tier",
    )


def resolve_partner_tier(spark: SparkSession, location: str) -> DataFrame:
    """The partner tier chosen for each lifecycle row."""
    return plan(spark, location).resolved.select(
        "account_id", "contract_id", "order_id", "contract_no", "effective_start",
        "partner_subtype", "partner_tier",
    )


def contract_sequence(spark: SparkSession, location: str) -> DataFrame:
    """Rank and previous effective start of each detail row."""
    return plan(spark, location).sequenced.select(
        "account_id", "contract_id", "order_id", "opportunity_id", "contract_no",
        "effective_start", "contract_rank", "previous_effective_start",
    )


def previous_contract_end(spark: SparkSession, location: str) -> DataFrame:
    """End of the previous contract, skipping a converted one."""
    return plan(spark, location).sequenced.select(
        "account_id", "contract_id", "order_id", "opportunity_id", "contract_no",
        "previous_sub_status", "contract_end", "previous_end",
    )


def coverage_gap(spark: SparkSession, location: str) -> DataFrame:
    """Days without coverage before each row, and whether it is a reactivation."""
    rules = DEFAULT_RULES
    df = lc.with_gap(plan(spark, location).sequenced)
    return df.select(
        "account_id", "contract_id", "order_id", "opportunity_id", "contract_no",
        "effective_start", "previous_end", "gap_days",
        F.coalesce(F.col("gap_days") >= rules.reactivation_gap_days, F.lit(False)).alias("is_reactivation"),
    )


def fill_from_next(spark: SparkSession, location: str) -> DataFrame:
    """Tier and geo filled from the next row by effective start."""
    return plan(spark, location).sequenced.select(
        "account_id", "contract_id", "order_id", "opportunity_id", "contract_no",
        "effective_start", "next_partner_tier", "next_geo",
        F.coalesce("partner_tier", "next_partner_tier").alias("filled_tier"),
        F.coalesce("geo", "next_geo").alias("filled_geo"),
    )


def sequenced_contract_details(spark: SparkSession, location: str) -> DataFrame:
    """All detail rows with every sequence column, before the billing filter."""
    return plan(spark, location).sequenced.select(*lc.SEQUENCED_COLUMNS)


def billable_partner_rows(spark: SparkSession, location: str) -> DataFrame:
    """Detail rows of billable partner accounts."""
    return plan(spark, location).billable.select(*lc.SEQUENCED_COLUMNS)


def flag_net_new(spark: SparkSession, location: str) -> DataFrame:
    """The net-new decision of each billable row."""
    return plan(spark, location).labelled.select(
        "account_id", "contract_id", "order_id", "opportunity_id", "contract_no",
        "contract_rank", "sub_status", "is_net_new",
    )


def flag_churn(spark: SparkSession, location: str) -> DataFrame:
    """The churn decision of each billable row."""
    return plan(spark, location).labelled.select(
        "account_id", "contract_id", "order_id", "opportunity_id", "contract_no",
        "status", "sub_status", "is_churn",
    )


def restate_effective_start(spark: SparkSession, location: str) -> DataFrame:
    """The reported effective start of each billable row."""
    return plan(spark, location).labelled.select(
        "account_id", "contract_id", "order_id", "opportunity_id", "contract_no",
        "effective_start", "reported_start",
    )


def classify_account(spark: SparkSession, location: str) -> DataFrame:
    """The final lifecycle rows with parent name and account class."""
    return plan(spark, location).report


def contract_lifecycle_report(spark: SparkSession, location: str, store: str | None = None) -> DataFrame:
    """The lifecycle report: every partner contract and contract-less won
    order labelled net-new and/or churn, with partner attributes.

    Current tables are checked for repeated ids first; repeats are logged,
    since they would multiply report rows. The report is written as the newest
    version of the table at `store` and returned as stored."""
    tables = Tables(spark, location)
    check_unique_ids(tables, LIFECYCLE_CURRENT_TABLES)
    return stored_table(LifecyclePlan(tables).report, store or store_root(spark, location, "lifecycle_report"))
