"""Aggregates over the two reports: monthly new business and churn, daily
activity, owner books, parent rollups, backlogs and changes of the current
contract.

Each is one grouped aggregation. Spark combines per task before the shuffle,
so a hot account or day costs one partial row per task. Distinct counts are
exact unless the name says approximate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contractlens.functions import days_between, first_of_month, lenient_date
from contractlens.operators.sequence import within_group
from contractlens.operators.lifecycle import TIE_BREAKERS
from contractlens.rules import DEFAULT_RULES, Rules


def _count_distinct_where(cond: Column, c: str) -> Column:
    return F.count_distinct(F.when(cond, F.col(c)))


def net_new_accounts_by_month(report: DataFrame) -> DataFrame:
    """Distinct accounts winning new business per month of the reported start."""
    return (
        report.where("is_net_new")
        .groupBy(first_of_month("effective_start").alias("month"))
        .agg(F.count_distinct("account_id").alias("n_accounts"), F.count(F.lit(1)).alias("n_rows"))
    )


def churned_accounts_by_month(report: DataFrame) -> DataFrame:
    """Distinct accounts that churned per month of the contract end."""
    return (
        report.where("is_churn")
        .groupBy(first_of_month("contract_end").alias("month"))
        .agg(F.count_distinct("account_id").alias("n_accounts"), F.count(F.lit(1)).alias("n_rows"))
    )


def lifecycle_events(report: DataFrame) -> DataFrame:
    """One row per net-new event (dated by the reported start) and per churn
    event (dated by the contract end); undated events are left out."""
    new = report.where("is_net_new").select(
        first_of_month("effective_start").alias("month"), "account_id", "geo", "partner_tier",
        "account_class", F.lit("new").alias("kind"),
    )
    churn = report.where("is_churn").select(
        first_of_month("contract_end").alias("month"), "account_id", "geo", "partner_tier",
        "account_class", F.lit("churn").alias("kind"),
    )
    return new.unionByName(churn).where(F.col("month").isNotNull())


def net_new_churn_by_segment(report: DataFrame) -> DataFrame:
    is_new = F.col("kind") == "new"
    return lifecycle_events(report).groupBy("month", "geo", "partner_tier", "account_class").agg(
        _count_distinct_where(is_new, "account_id").alias("n_net_new"),
        _count_distinct_where(~is_new, "account_id").alias("n_churn"),
    )


def net_partner_growth_monthly(report: DataFrame) -> DataFrame:
    """Distinct new minus distinct churned accounts per month, with a running
    total. The running total is a window over one row per month, a table
    whose size is the number of months, not the data."""
    is_new = F.col("kind") == "new"
    monthly = lifecycle_events(report).groupBy("month").agg(
        _count_distinct_where(is_new, "account_id").alias("new_accounts"),
        _count_distinct_where(~is_new, "account_id").alias("churned_accounts"),
    ).withColumn("net_change", F.col("new_accounts") - F.col("churned_accounts"))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("cumulative_net", F.sum("net_change").over(running))


def account_tenure(report: DataFrame) -> DataFrame:
    """Per account: first start, last end, open contracts, counts, tenure."""
    open_contract = F.col("contract_id").isNotNull() & F.col("contract_end").isNull()
    agg = report.groupBy("account_id").agg(
        F.min("effective_start").alias("first_start"),
        F.max("contract_end").alias("last_end"),
        F.max(open_contract).alias("has_open_contract"),
        F.count_distinct("contract_id").alias("n_contracts"),
        F.count(F.when(F.col("is_net_new"), 1)).alias("n_net_new"),
        F.count(F.when(F.col("is_churn"), 1)).alias("n_churn"),
    )
    return agg.withColumn("tenure_days", days_between("first_start", "last_end"))


def reactivated_accounts(labelled: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Net-new rows after a coverage gap of the reactivation length or more."""
    return labelled.where(
        F.col("is_net_new") & (F.col("contract_rank") > 1) & (F.col("gap_days") >= rules.reactivation_gap_days)
    ).select("account_id", "contract_id", "order_id", "contract_no", "effective_start", "previous_end", "gap_days")


def _contract_rows(daily: DataFrame) -> DataFrame:
    return daily.where(F.col("contract_id").isNotNull())


def active_accounts_daily(daily: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    has_contract = F.col("contract_id").isNotNull()
    return daily.groupBy("snapshot_date").agg(
        _count_distinct_where(has_contract, "account_id").alias("n_accounts"),
        _count_distinct_where(has_contract & (F.col("status") == rules.active_status), "account_id").alias("n_activated"),
        _count_distinct_where(~has_contract, "account_id").alias("n_pending_accounts"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_active_accounts_daily(daily: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct accounts with a current contract per day, by HyperLogLog++
    sketches that merge per task: memory per day is fixed, whatever the
    number of accounts. `rsd` is the relative standard deviation."""
    return _contract_rows(daily).groupBy("snapshot_date").agg(
        F.approx_count_distinct("account_id", rsd).cast("double").alias("approx_accounts"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def owner_book_daily(daily: DataFrame) -> DataFrame:
    return _contract_rows(daily).groupBy("snapshot_date", "owner_name").agg(
        F.count_distinct("account_id").alias("n_accounts"),
        F.count_distinct("contract_id").alias("n_contracts"),
    )


def billing_type_mix_daily(daily: DataFrame) -> DataFrame:
    rows = _contract_rows(daily)
    per_type = rows.groupBy("snapshot_date", "billing_type").agg(F.count_distinct("account_id").alias("n_accounts"))
    per_day = rows.groupBy("snapshot_date").agg(F.count_distinct("account_id").alias("_day_accounts"))
    return per_type.join(per_day, "snapshot_date").select(
        "snapshot_date", "billing_type", "n_accounts",
        (F.col("n_accounts") / F.col("_day_accounts")).alias("share"),
    )


def strategic_parent_rollup(daily: DataFrame, strategic_ids: DataFrame) -> DataFrame:
    """Per parent and day, child accounts and current contracts beneath it.
    `strategic_ids` holds the record_id of each valid strategic parent."""
    rows = _contract_rows(daily).where(F.col("parent_id") != "")
    agg = rows.groupBy("parent_id", "snapshot_date").agg(
        F.count_distinct("account_id").alias("n_child_accounts"),
        F.count_distinct("contract_id").alias("n_contracts"),
    )
    flags = strategic_ids.select(F.col("record_id").alias("_sp"), F.lit(True).alias("_strategic"))
    return agg.join(flags, F.col("parent_id") == F.col("_sp"), "left").select(
        "parent_id", "snapshot_date", "n_child_accounts", "n_contracts",
        F.coalesce("_strategic", F.lit(False)).alias("is_strategic"),
    )


def pending_and_contract_overlap(daily: DataFrame) -> DataFrame:
    """Account-days with both a current contract and a pending order."""
    pending = F.col("contract_id").isNull()
    agg = daily.groupBy("account_id", "snapshot_date").agg(
        F.array_sort(F.collect_set("contract_id")).alias("contract_ids"),
        F.array_sort(F.collect_set(F.when(pending, F.col("order_id")))).alias("order_ids"),
        F.count(F.when(pending, 1)).alias("_n_pending"),
    )
    return agg.where((F.size("contract_ids") > 0) & (F.col("_n_pending") > 0)).drop("_n_pending")


def pending_order_backlog_daily(pending: DataFrame) -> DataFrame:
    return pending.groupBy("snapshot_date", "currency").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.count_distinct("account_id").alias("n_accounts"),
        F.min("contract_start").alias("first_start"),
        F.max("contract_start").alias("last_start"),
    )


def current_contract_changes(daily: DataFrame) -> DataFrame:
    """Days on which an account's set of current contracts differs from its
    previous present day, with both sets."""
    day_sets = _contract_rows(daily).groupBy("account_id", "snapshot_date").agg(
        F.array_sort(F.collect_set("contract_id")).alias("contract_ids")
    )
    w = Window.partitionBy("account_id").orderBy("snapshot_date")
    with_prev = day_sets.select(
        "account_id", "snapshot_date",
        F.lag("snapshot_date").over(w).alias("previous_date"),
        F.lag("contract_ids").over(w).alias("previous_contract_ids"),
        "contract_ids",
    )
    return with_prev.where(
        F.col("previous_date").isNull() | (F.col("previous_contract_ids") != F.col("contract_ids"))
    ).withColumn("change_kind", F.when(F.col("previous_date").isNull(), "first").otherwise("changed"))


def approx_contract_term_quantiles(contracts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate term-length quartiles and 90th percentile per status.

    Uses Spark's mergeable quantile summaries: each returned value is an
    observed term whose rank is within n/accuracy of the exact rank."""
    terms = contracts.select(
        "status", days_between(lenient_date("startdate"), lenient_date("enddate")).alias("term_days")
    ).where(F.col("term_days").isNotNull())
    q = F.percentile_approx("term_days", [0.25, 0.5, 0.75, 0.9], accuracy)
    return terms.groupBy("status").agg(F.count(F.lit(1)).alias("n_contracts"), q.alias("_q")).select(
        "status", "n_contracts",
        *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(["q25", "q50", "q75", "q90"])],
    )


def evergreen_chain_origin(sequenced: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Traces each contract back through consecutive conversions to evergreen.

    A row continues the chain of the row before it when its previous
    sub-status is a conversion. Numbering the chains with a running count of
    chain starts turns "follow links back" into one ordered pass; the origin
    is the chain's first row, found by a per-chain aggregate that is joined
    back. The running count may number an account's chains from 0 instead of
    1 (when its first row is itself a conversion); only the grouping matters.
    Both steps stay balanced when one account holds many contracts."""
    rows = sequenced.where(F.col("contract_id").isNotNull()).select(
        "account_id", "contract_id", "order_id", "contract_no", "effective_start", "previous_sub_status",
        *[c for c in TIE_BREAKERS if c not in ("contract_id", "order_id")],
    )
    converted = F.coalesce(F.col("previous_sub_status") == rules.converted_sub_status, F.lit(False))
    chained = within_group(
        rows, "account_id", ["contract_no", *TIE_BREAKERS],
        position="_pos",
        running_sums={"_chain": F.when(converted, 0).otherwise(1).cast("long")},
    )
    origins = chained.groupBy(F.col("account_id").alias("_origin_account"), F.col("_chain").alias("_origin_chain")).agg(
        F.min("_pos").alias("_origin_pos"),
        F.min_by(F.struct("contract_id", "effective_start"), "_pos").alias("_origin"),
    )
    same_chain = chained["account_id"].eqNullSafe(origins["_origin_account"]) & (
        chained["_chain"] == origins["_origin_chain"]
    )
    return chained.join(origins, same_chain).select(
        "account_id", "contract_id", "order_id",
        (F.col("_pos") - F.col("_origin_pos")).cast("long").alias("chain_length"),
        F.col("_origin.contract_id").alias("origin_contract_id"),
        F.col("_origin.effective_start").alias("origin_start"),
    )