"""Contract lifecycle operators: which contracts are new business, which are
churn, and what type, tier and region the partner had when it signed.

The chain runs in this order, each step a DataFrame-to-DataFrame function:

1. `contract_effective_dates`, `reportable_contracts`, `enrich_contracts` -
   one row per reportable contract (and per first order), with names and dates;
2. `all_partner_contracts` - adds the previous contract's sub-status, then
   appends contract-less won orders;
3. `attributes_on_date`, `resolve_partner_subtype`, `resolve_partner_tier` -
   account attributes read from the daily account snapshots;
4. `sequence_details` - rank, previous start, previous end and the next
   row's tier and geo within each account;
5. `billable_partner_rows`, `label_rows`, `classify_account` - the billing
   filter (after ranking, so hidden rows still use up ranks), the net-new and
   churn rules, restated starts, and the account class.

The ordered steps within an account (previous sub-status, rank, previous and
next rows) use `within_group`, which spreads a large account over many
tasks instead of giving each account one task: one partner account can hold
a large share of all contracts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contractlens.functions import blank_to_null, contract_no, days_between, lenient_date, same_month
from contractlens.operators import overrides as ov
from contractlens.operators.sequence import within_group
from contractlens.rules import DEFAULT_RULES, Rules

BASE_COLUMNS = [
    "account_id", "parent_id", "partner_type", "opportunity_id", "order_id",
    "account_owner_name", "opportunity_owner_name", "contract_id", "contract_no",
    "status", "sub_status", "billing_type", "effective_start", "contract_start", "contract_end",
]
DETAIL_COLUMNS = BASE_COLUMNS + ["previous_sub_status", "partner_subtype", "partner_tier", "geo"]
SEQUENCED_COLUMNS = DETAIL_COLUMNS + [
    "contract_rank", "previous_effective_start", "previous_end", "next_partner_tier", "next_geo",
]
REPORT_COLUMNS = [
    "account_id", "parent_id", "opportunity_id", "order_id", "contract_id", "effective_start",
    "contract_start", "contract_end", "billing_type", "status", "sub_status",
    "account_owner_name", "opportunity_owner_name", "partner_tier", "geo", "is_net_new",
    "is_churn", "partner_subtype", "parent_name", "account_class",
]
# Tie-breakers after the sort key, so that lag and lead are repeatable.
TIE_BREAKERS = ["contract_id", "order_id", "opportunity_id", "partner_subtype", "partner_tier", "geo"]


def _with_deal(contracts: DataFrame, opportunities: DataFrame) -> DataFrame:
    deals = opportunities.select(
        F.col("id").alias("_deal_id"),
        F.col("name").alias("_deal_name"),
        F.col("stagename").alias("_deal_stage"),
        F.col("closedate").alias("_deal_close"),
        F.col("po").alias("_deal_po"),
        F.col("ownerid").alias("_deal_owner"),
    )
    return contracts.join(deals, F.col("sbqq__opportunity") == F.col("_deal_id"), "left")


def _contract_dates(rules: Rules) -> dict[str, Column]:
    """Effective start, start and end of a contract joined to its deal."""
    start_t = blank_to_null("startdate")
    close_t = blank_to_null("_deal_close")
    chosen = (
        F.when(F.col("_deal_name").like(rules.evergreen_migration_pattern), F.coalesce(start_t, close_t))
        .when(F.col("_deal_stage").isin(*rules.won_stages), F.coalesce(close_t, start_t))
        .otherwise(start_t)
    )
    end_t = F.coalesce(blank_to_null("date_of_cancellation"), blank_to_null("enddate"))
    return {
        "effective_start": lenient_date(chosen),
        "contract_start": lenient_date("startdate"),
        "contract_end": lenient_date(end_t),
    }


def contract_effective_dates(contracts: DataFrame, opportunities: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each contract's effective start (its deal's close date or its own start),
    start, and end preferring the cancellation date."""
    d = _contract_dates(rules)
    return _with_deal(contracts, opportunities).select(
        F.col("id").alias("contract_id"),
        F.col("accountid").alias("account_id"),
        F.col("_deal_id").alias("opportunity_id"),
        d["effective_start"].alias("effective_start"),
        d["contract_start"].alias("contract_start"),
        d["contract_end"].alias("contract_end"),
    )


def _reportable(contracts: DataFrame, opportunities: DataFrame, accounts: DataFrame, rules: Rules) -> DataFrame:
    acc = accounts.select(
        F.col("id").alias("_acc_id"),
        F.col("test_account").alias("_acc_test"),
        F.col("parentid").alias("_acc_parent"),
        F.col("partner_type").alias("_acc_partner_type"),
        F.col("ownerid").alias("_acc_owner"),
    )
    end_t = F.coalesce(blank_to_null("date_of_cancellation"), blank_to_null("enddate"))
    keep = (
        ((F.col("_acc_test") == F.lit(False)) | F.col("_acc_test").isNull())
        & (~F.lower("_deal_po").like(rules.usage_po_pattern) | F.col("_deal_po").isNull())
        & (end_t.isNull() | (lenient_date(end_t) >= F.lit(rules.contract_end_cutoff)))
    )
    return (
        _with_deal(contracts, opportunities)
        .join(acc, F.col("accountid") == F.col("_acc_id"), "left")
        .where(keep)
    )


def reportable_contracts(
    contracts: DataFrame, opportunities: DataFrame, accounts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Contracts the lifecycle report considers: not of a test account, not a
    usage purchase order, and not ended before the end cut-off."""
    return _reportable(contracts, opportunities, accounts, rules).select(
        F.col("id").alias("contract_id"),
        F.col("accountid").alias("account_id"),
        _contract_dates(rules)["contract_end"].alias("contract_end"),
    )


def _names(users: DataFrame, prefix: str) -> DataFrame:
    return users.select(F.col("id").alias(f"_{prefix}_uid"), F.col("name").alias(f"_{prefix}_uname"))


def enrich_contracts(
    contracts: DataFrame,
    opportunities: DataFrame,
    accounts: DataFrame,
    users: DataFrame,
    first_orders: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reportable contracts with deal, account, owner names and first order;
    the contract branch of the lifecycle rows (15 base columns, distinct)."""
    fo = first_orders.select(F.col("contract_id").alias("_fo_contract"), F.col("order_id").alias("_fo_order"))
    d = _contract_dates(rules)
    joined = (
        _reportable(contracts, opportunities, accounts, rules)
        .join(_names(users, "acc"), F.col("_acc_owner") == F.col("_acc_uid"), "left")
        .join(_names(users, "deal"), F.col("_deal_owner") == F.col("_deal_uid"), "left")
        .join(fo, F.col("id") == F.col("_fo_contract"), "left")
    )
    return joined.select(
        F.col("accountid").alias("account_id"),
        blank_to_null("_acc_parent").alias("parent_id"),
        F.col("_acc_partner_type").alias("partner_type"),
        F.col("_deal_id").alias("opportunity_id"),
        F.col("_fo_order").alias("order_id"),
        F.col("_acc_uname").alias("account_owner_name"),
        F.col("_deal_uname").alias("opportunity_owner_name"),
        F.col("id").alias("contract_id"),
        contract_no("name", rules.contract_no_length).alias("contract_no"),
        "status",
        "sub_status",
        F.col("mspbillingtype").alias("billing_type"),
        d["effective_start"].alias("effective_start"),
        d["contract_start"].alias("contract_start"),
        d["contract_end"].alias("contract_end"),
    ).distinct()


def all_partner_contracts(enriched: DataFrame, uncontracted: DataFrame) -> DataFrame:
    """Enriched contracts with the previous contract's sub-status in
    contract-number order, followed by the contract-less won orders."""
    contracts = within_group(
        enriched, "account_id", ["contract_no", "contract_id", "order_id", "opportunity_id"],
        shifts={"previous_sub_status": ("sub_status", 1)},
    )
    orders = uncontracted.withColumn("previous_sub_status", F.lit(None).cast("string"))
    return contracts.unionByName(orders)


def first_populated_snapshot(account_hist: DataFrame) -> DataFrame:
    """Per account, the snapshot rows of the first day on which both the
    partner subtype and the usage tier were filled in. Differing and repeated
    rows of that day all stay."""
    filled = account_hist.where(
        (F.col("msp_type") != "") & (F.col("dynamicusage_tier") != "")
    ).select(
        F.col("id").alias("account_id"),
        "snapshot_date",
        F.col("msp_type").alias("partner_subtype"),
        F.col("dynamicusage_tier").alias("usage_tier"),
    )
    w = Window.partitionBy("account_id").orderBy("snapshot_date")
    return filled.withColumn("_r", F.dense_rank().over(w)).where("_r = 1").drop("_r")


def attributes_on_date(base: DataFrame, account_hist: DataFrame, collapse: bool = True) -> DataFrame:
    """Account attributes on the exact day each row took effect (by the load
    clock) and on its start day (by the snapshot clock). No match gives NULLs,
    several give one row each; identical rows then collapse (unless
    `collapse` is off, for callers that deduplicate later anyway)."""
    eff = account_hist.select(
        F.col("id").alias("account_id"),
        F.col("load_date").alias("effective_start"),
        F.col("msp_type").alias("eff_subtype"),
        F.col("dynamicusage_tier").alias("eff_usage_tier"),
        F.col("partner_tier1").alias("eff_partner_tier"),
        "geo",
    )
    start = account_hist.select(
        F.col("id").alias("account_id"),
        F.col("snapshot_date").alias("contract_start"),
        F.col("msp_type").alias("start_subtype"),
    )
    rows = (
        base.join(eff, ["account_id", "effective_start"], "left")
        .join(start, ["account_id", "contract_start"], "left")
        .select(*BASE_COLUMNS, "previous_sub_status", "eff_subtype", "eff_usage_tier",
                "eff_partner_tier", "geo", "start_subtype")
    )
    return rows.distinct() if collapse else rows


def resolve_partner_subtype(attributes: DataFrame, first_populated: DataFrame) -> DataFrame:
    """Adds partner_subtype (first populated value, else the value on the
    effective day, else the value on the start day) and first_usage_tier.
    Several first-populated rows give one row each."""
    fp = first_populated.select(
        "account_id",
        F.col("partner_subtype").alias("_fp_subtype"),
        F.col("usage_tier").alias("first_usage_tier"),
    )
    return (
        attributes.join(fp, "account_id", "left")
        .withColumn(
            "partner_subtype",
            F.coalesce(blank_to_null("_fp_subtype"), blank_to_null("eff_subtype"), F.col("start_subtype")),
        )
        .drop("_fp_subtype")
    )


def resolve_partner_tier(resolved: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Adds partner_tier: the usage tier (or the default child tier) for child
    partners, otherwise the partner tier on the effective day."""
    is_child = F.lower("partner_subtype").like(rules.child_subtype_pattern)
    tier = F.when(
        is_child, F.coalesce(blank_to_null("first_usage_tier"), F.lit(rules.default_child_tier))
    ).otherwise(F.col("eff_partner_tier"))
    return resolved.withColumn("partner_tier", tier)


def detail_rows(base: DataFrame, account_hist: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The lifecycle detail rows: base columns plus partner subtype, tier and
    geo, identical rows collapsed.

    The first-populated rows are reduced to their distinct values first, and
    the attribute rows are not collapsed on their own: every step in between
    works row by row, so deduplicating the detail rows once at the end gives
    the same rows. The dedupe shuffles on all columns, not on the account,
    so a large account does not land in one task."""
    fp = first_populated_snapshot(account_hist).select("account_id", "partner_subtype", "usage_tier").distinct()
    attrs = attributes_on_date(base, account_hist, collapse=False)
    tiered = resolve_partner_tier(resolve_partner_subtype(attrs, fp), rules)
    return tiered.select(*DETAIL_COLUMNS).distinct()


def sequence_details(details: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Adds every sequence column to the detail rows, within each account:

    * contract_rank - dense rank by contract number, NULL last, no tie-breaker;
    * previous_effective_start - effective start of the previous row;
    * previous_end - end of the previous row, or of the row two back when the
      previous one was converted to evergreen;
    * next_partner_tier, next_geo - tier and geo of the next row by effective
      start.

    Two ordered passes (by contract number, then by effective start), each
    balanced across tasks however large an account is."""
    by_no = within_group(
        details.select(*DETAIL_COLUMNS), "account_id", ["contract_no", *TIE_BREAKERS],
        dense_rank="contract_rank",
        shifts={
            "previous_effective_start": ("effective_start", 1),
            "_end_1": ("contract_end", 1),
            "_end_2": ("contract_end", 2),
        },
    )
    by_start = within_group(
        by_no, "account_id", ["effective_start", *TIE_BREAKERS],
        shifts={"next_partner_tier": ("partner_tier", -1), "next_geo": ("geo", -1)},
    )
    converted = F.col("previous_sub_status") == rules.converted_sub_status
    return by_start.select(
        *DETAIL_COLUMNS,
        "contract_rank",
        "previous_effective_start",
        F.when(converted, F.col("_end_2")).otherwise(F.col("_end_1")).alias("previous_end"),
        "next_partner_tier",
        "next_geo",
    )


def billable_partner_rows(sequenced: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows of partner accounts billed by usage or upfront. Runs after the
    windows, so rows it drops have already used up their ranks."""
    return sequenced.where(
        F.col("billing_type").isin(*rules.billable_types) & (F.col("partner_type") == rules.partner_type)
    )


def with_gap(df: DataFrame) -> DataFrame:
    return df.withColumn("gap_days", days_between("previous_end", "effective_start"))


def net_new_rule(rules: Rules, forced: Column) -> Column:
    """The seven ordered net-new rules; the first match wins and a condition
    that is NULL does not match."""
    sub = F.col("sub_status")
    rank = F.col("contract_rank")
    converted = F.col("previous_sub_status") == rules.converted_sub_status
    not_migration = sub.isNotNull() & (sub != rules.migration_sub_status)
    return (
        F.when((F.col("status") == rules.cancelled_status) & same_month("effective_start", "contract_end"), False)
        .when(sub.isin(*rules.channel_moves), False)
        .when((rank == 1) & not_migration, True)
        .when((rank == 1) & F.col("contract_id").isNull(), True)
        .when((F.col("gap_days") >= rules.reactivation_gap_days) & sub.isNotNull(), True)
        .when((rank == 2) & converted & sub.isNotNull(), True)
        .when(forced & not_migration, True)
        .otherwise(False)
    )


def churn_rule(rules: Rules) -> Column:
    """A cancellation or expiry for a churn reason that spans months."""
    sub = F.col("sub_status")
    status = F.col("status")
    spans = (
        F.col("effective_start").isNotNull()
        & F.col("contract_end").isNotNull()
        & ~same_month("effective_start", "contract_end")
    )
    reason = ((status == rules.cancelled_status) & sub.isin(*rules.cancelled_churn_reasons)) | (
        (status == rules.expired_status) & sub.isin(*rules.expired_churn_reasons)
    )
    return F.coalesce(spans & reason, F.lit(False))


def restated_start(rules: Rules) -> Column:
    """The reported effective start: a converted contract's successor reports
    its predecessor's start; otherwise an account correction applies."""
    converted = (F.col("contract_rank") > 1) & (F.col("previous_sub_status") == rules.converted_sub_status)
    return (
        F.when(converted, F.coalesce("previous_effective_start", "effective_start"))
        .when(F.col("_start_override").isNotNull(), F.col("_start_override"))
        .otherwise(F.col("effective_start"))
    )


def label_rows(billable: DataFrame, overrides: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Adds gap_days, is_net_new, is_churn and reported_start to billable rows.

    The rules read the original effective start; only reported_start is
    restated. Corrections are small, checked-size broadcast lookups."""
    forced = ov.override_ids(overrides, ov.FORCE_NET_NEW).select(
        F.col("record_id").alias("_forced_id"), F.lit(True).alias("_forced")
    )
    starts = ov.override_dates(overrides, ov.EFFECTIVE_START).select(
        F.col("record_id").alias("_start_acc"), F.col("override_date").alias("_start_override")
    )
    df = (
        with_gap(billable)
        .join(forced, F.col("contract_id") == F.col("_forced_id"), "left")
        .join(starts, F.col("account_id") == F.col("_start_acc"), "left")
    )
    return df.select(
        *SEQUENCED_COLUMNS,
        "gap_days",
        "_start_override",
        net_new_rule(rules, F.coalesce(F.col("_forced"), F.lit(False))).alias("is_net_new"),
        churn_rule(rules).alias("is_churn"),
    ).withColumn("reported_start", restated_start(rules)).drop("_start_override")


def classify_account(labelled: DataFrame, accounts: DataFrame, overrides: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The final lifecycle rows: the parent's current name and the account
    class, Strategic or Direct, never NULL."""
    parents = accounts.select(F.col("id").alias("_parent_id"), F.col("name").alias("parent_name"))
    strategic = ov.override_ids(overrides, ov.STRATEGIC_PARENT).select(
        F.col("record_id").alias("_sp_id"), F.lit(True).alias("_strategic_parent")
    )
    sub = F.col("partner_subtype")
    account_class = (
        F.when(sub.isin(*rules.strategic_subtypes), F.lit(rules.strategic_class))
        .when(sub.isin(*rules.direct_subtypes), F.lit(rules.direct_class))
        .when(F.col("_strategic_parent"), F.lit(rules.strategic_class))
        .otherwise(F.lit(rules.direct_class))
    )
    df = (
        labelled.join(parents, F.col("parent_id") == F.col("_parent_id"), "left")
        .join(strategic, F.col("parent_id") == F.col("_sp_id"), "left")
    )
    return df.select(
        "account_id", "parent_id", "opportunity_id", "order_id", "contract_id",
        F.col("reported_start").alias("effective_start"),
        "contract_start", "contract_end", "billing_type", "status", "sub_status",
        "account_owner_name", "opportunity_owner_name",
        F.coalesce("partner_tier", "next_partner_tier").alias("partner_tier"),
        F.coalesce("geo", "next_geo").alias("geo"),
        "is_net_new", "is_churn", "partner_subtype", "parent_name",
        account_class.alias("account_class"),
    )
