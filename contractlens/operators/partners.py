"""How partners stay, renew and concentrate, told from the two reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contractlens.functions import blank_to_null, days_between, first_of_month, lenient_date
from contractlens.operators.relational import asc_last, top_with_ties
from contractlens.rules import DEFAULT_RULES, Rules


def _ever(condition: Column) -> Column:
    """Aggregate: true if the condition held in any row (NULL does not hold)."""
    return F.max(F.coalesce(condition, F.lit(False)))


def contract_renewal_rate_monthly(report: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per month, the contracts that ended and how: renewed, converted to evergreen
    or churned. The rate leaves out other endings, such as channel moves. Contracts
    are collapsed first, so repeated report rows count once."""
    ended = report.where(
        F.col("status").isin(rules.expired_status, rules.cancelled_status)
        & F.col("contract_id").isNotNull() & F.col("contract_end").isNotNull()
    )
    contracts = ended.groupBy(first_of_month("contract_end").alias("month"), "contract_id").agg(
        _ever(F.col("sub_status") == rules.renewed_sub_status).alias("renewed"),
        _ever(F.col("sub_status") == rules.converted_sub_status).alias("converted"),
        _ever(F.col("is_churn")).alias("churned"),
    )
    kept = F.col("n_renewed") + F.col("n_converted")
    return contracts.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_ended"),
        F.count_if("renewed").alias("n_renewed"),
        F.count_if("converted").alias("n_converted"),
        F.count_if("churned").alias("n_churned"),
    ).withColumn("renewal_rate", F.try_divide(kept, kept + F.col("n_churned")))


def _last_full_month(day: Column) -> Column:
    """The first day of the latest month that is over by the end of `day`."""
    return F.add_months(first_of_month(F.date_add(day, 1)), -1)


def partner_retention_cohorts(report: DataFrame, as_of: dt.date) -> DataFrame:
    """For the accounts won in each month, how many were under contract on the last
    day of that month and of every later one up to `as_of`.

    Each report row is spread over the month ends it covers, so the rows grow with
    the months of a contract, never with pairs of contracts."""
    won = report.where("is_net_new").groupBy("account_id").agg(F.min("effective_start").alias("won_on"))
    cohorts = won.where("won_on is not null").select("account_id", first_of_month("won_on").alias("cohort_month"))
    last = _last_full_month(F.lit(as_of))
    first = F.greatest("cohort_month", first_of_month("effective_start"))
    until = F.least(last, _last_full_month(F.col("contract_end")))
    covered = (
        report.where("effective_start is not null").join(cohorts, "account_id")
        .select("cohort_month", "account_id", F.explode(_months(first, until)).alias("month"))
        .distinct()
        .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("n_retained"))
    )
    grid = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("n_accounts")).select(
        "cohort_month", "n_accounts", F.explode(_months(F.col("cohort_month"), last)).alias("month")
    )
    retained = F.coalesce("n_retained", F.lit(0))
    return grid.join(covered, ["cohort_month", "month"], "left").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("long").alias("months_since"),
        "n_accounts",
        retained.alias("n_retained"),
        (retained / F.col("n_accounts")).alias("retention"),
    )


def _months(first: Column, last: Column) -> Column:
    """The months from `first` to `last`; NULL if there are none."""
    return F.when(first <= last, F.sequence(first, last, F.expr("interval 1 month")))


def label_months(report: DataFrame) -> DataFrame:
    """The months in which a record (a contract, or an order without one) counts as
    new business and as churn."""
    return report.groupBy(F.coalesce("contract_id", "order_id").alias("record_id")).agg(
        F.min("account_id").alias("account_id"),
        first_of_month(F.min(F.when(F.col("is_net_new"), F.col("effective_start")))).alias("net_new_month"),
        first_of_month(F.min(F.when(F.col("is_churn"), F.col("contract_end")))).alias("churn_month"),
    )


def lifecycle_restatements(report: DataFrame, earlier: DataFrame) -> DataFrame:
    """Records whose new-business or churn month differs between two versions of the
    lifecycle report."""
    old = label_months(earlier).select(
        "record_id", F.col("account_id").alias("_old_account"),
        F.col("net_new_month").alias("old_net_new_month"), F.col("churn_month").alias("old_churn_month"),
    )
    same = F.col("old_net_new_month").eqNullSafe(F.col("net_new_month")) & F.col("old_churn_month").eqNullSafe(F.col("churn_month"))
    return label_months(report).join(old, "record_id", "full").where(~same).select(
        "record_id", F.coalesce("account_id", "_old_account").alias("account_id"),
        "old_net_new_month", "net_new_month", "old_churn_month", "churn_month",
    )


def contracts_on_day(contracts: DataFrame, contract_hist: DataFrame, day: dt.date) -> DataFrame:
    """The contract table as it was on a snapshot day: the last snapshot of each id.
    Snapshots don't hold the deal, which is taken from the present table."""
    deals = contracts.groupBy("id").agg(F.max("sbqq__opportunity").alias("sbqq__opportunity"))
    fields = [c for c in contracts.columns if c not in ("id", "sbqq__opportunity")]
    that_day = contract_hist.where(F.col("snapshot_date") == F.lit(day))
    last = that_day.groupBy("id").agg(F.max(F.struct("snapshot_ts", *fields)).alias("row"))
    return last.select("id", "row.*").join(deals, "id", "left").select(*contracts.columns)


def partner_concentration_daily(daily: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per snapshot day, the share of current contracts held by each master partner
    with its children, ranked by size. Only one row a group and day is ranked."""
    group = F.coalesce(blank_to_null("parent_id"), F.col("account_id"))
    rows = daily.where("contract_id is not null").select("snapshot_date", group.alias("group_id"), "account_id", "contract_id")
    groups = rows.groupBy("snapshot_date", "group_id").agg(
        F.count_distinct(F.when(F.col("account_id") != F.col("group_id"), F.col("account_id"))).alias("n_children"),
        F.count_distinct("contract_id").alias("n_contracts"),
    )
    days = rows.groupBy("snapshot_date").agg(F.count_distinct("contract_id").alias("_total"))
    names = accounts.groupBy(F.col("id").alias("group_id")).agg(F.min("name").alias("group_name"))
    by_size = Window.partitionBy("snapshot_date").orderBy(F.desc("n_contracts"))
    return groups.join(days, "snapshot_date").join(names, "group_id", "left").select(
        "snapshot_date", "group_id", "group_name", "n_children", "n_contracts",
        (F.col("n_contracts") / F.col("_total")).alias("share"),
        F.rank().over(by_size).cast("long").alias("size_rank"),
        (F.sum("n_contracts").over(by_size) / F.col("_total")).alias("top_share"),
    )


def renewals_due_daily(daily: DataFrame, contract_hist: DataFrame, rules: Rules = DEFAULT_RULES, days: int = 90) -> DataFrame:
    """Per snapshot day, the active contracts that end within `days` days, with
    whether the account has a contract that starts later, or a pending order."""
    left = days_between("snapshot_date", "contract_end")
    due = daily.where((F.col("status") == rules.active_status) & left.between(0, days)).select(
        "snapshot_date", "contract_id", "account_id", "account_name", "owner_name", "billing_type", "contract_end",
        left.alias("days_left"),
    ).distinct()
    # The least and greatest id tell whether an account has one besides the contract due.
    upcoming = contract_hist.where(
        (lenient_date("startdate") > F.col("snapshot_date")) & ~F.col("status").isin(rules.cancelled_status, rules.expired_status)
    ).groupBy(F.col("accountid").alias("account_id"), "snapshot_date").agg(F.min("id").alias("_least"), F.max("id").alias("_greatest"))
    pending = daily.where("contract_id is null").select("account_id", "snapshot_date", F.lit(True).alias("_pending")).distinct()
    another = (F.col("_least") != F.col("contract_id")) | (F.col("_greatest") != F.col("contract_id"))
    key = ["account_id", "snapshot_date"]
    return due.join(upcoming, key, "left").join(pending, key, "left").select(
        *due.columns,
        F.coalesce(another, F.lit(False)).alias("has_next_contract"),
        F.coalesce("_pending", F.lit(False)).alias("has_pending_order"),
    )


def order_to_contract_lag(
    opportunities: DataFrame, accounts: DataFrame, orders: DataFrame, contracts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per won new-business deal of a partner, the days from its close to its first
    activated order, and from there to the start of that order's contract."""
    partners = accounts.where((F.col("partner_type") == rules.partner_type) & ~F.col("test_account")).select(F.col("id").alias("accountid"))
    deals = (
        opportunities.where((F.col("type") == rules.new_business_type) & F.col("stagename").isin(*rules.won_stages))
        .join(partners, "accountid", "left_semi")
        .select(F.col("id").alias("opportunity_id"), F.col("accountid").alias("account_id"), lenient_date("closedate").alias("close_date"))
    )
    activated = orders.where((F.col("status") == rules.active_status) & (F.col("type") == rules.first_order_type)).select(
        F.col("opportunityid").alias("opportunity_id"), "contract_id", lenient_date("activateddate").alias("order_date")
    ).where("opportunity_id is not null and order_date is not null")
    starts = contracts.select(F.col("id").alias("contract_id"), lenient_date("startdate").alias("contract_start"))
    first = top_with_ties(activated, ["opportunity_id"], asc_last("order_date")).join(starts, "contract_id", "left")
    steps = first.groupBy("opportunity_id").agg(F.min("order_date").alias("order_date"), F.min("contract_start").alias("contract_start"))
    return deals.join(steps, "opportunity_id", "left").select(
        "opportunity_id", "account_id", "close_date", "order_date", "contract_start",
        days_between("close_date", "order_date").alias("close_to_order_days"),
        days_between("order_date", "contract_start").alias("order_to_start_days"),
    )


def lost_at(accounts: DataFrame, start: tuple[str, DataFrame], steps: Sequence[tuple[str, DataFrame]], otherwise: str) -> DataFrame:
    """Follows contracts through the steps of a report. `start` and `steps` name the
    table or step and give its `contract_id`s (with `account_id` for the start).
    Per account, `dropped_by` is the first that leaves none of its contracts."""
    names = [start[0], *(name for name, _ in steps), otherwise]
    ids = start[1].select("account_id", "contract_id").distinct().join(accounts, "account_id", "left_semi").withColumn("passed", F.lit(1))
    for i, (_, rows) in enumerate(steps, start=1):
        held = rows.select("contract_id", F.lit(True).alias("_held")).distinct()
        passed = F.when((F.col("passed") == i) & F.col("_held"), i + 1).otherwise(F.col("passed"))
        ids = ids.join(held, "contract_id", "left").withColumn("passed", passed).drop("_held")
    best = ids.groupBy("account_id").agg(F.max("passed").alias("passed"))
    dropped_by = F.array(*map(F.lit, names))[F.coalesce("passed", F.lit(0))]
    return accounts.join(best, "account_id", "left").select(*accounts.columns, dropped_by.alias("dropped_by"))


def active_in_one_report(lifecycle: DataFrame, daily: DataFrame, day: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Accounts active on `day` in exactly one of the two reports."""
    active = F.col("status") == rules.active_status
    ends_later = F.col("contract_end").isNull() | (F.col("contract_end") >= F.lit(day))
    running = lifecycle.where(active & (F.col("effective_start") <= F.lit(day)) & ends_later)
    present = daily.where(active & (F.col("snapshot_date") == F.lit(day)))
    both = present.select("account_id", F.lit(True).alias("daily")).unionByName(running.select("account_id", F.lit(False).alias("daily")))
    sides = both.groupBy("account_id").agg(F.bool_or("daily").alias("in_daily"), F.bool_or(~F.col("daily")).alias("in_lifecycle"))
    return sides.where("in_daily <> in_lifecycle")
