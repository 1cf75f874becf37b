"""Daily current-contract operators over contract snapshots.

For each account and day the report picks the account's current contract:
among unconverted, non-test, already-created snapshots that end last within
their (account, day, status) - or are open-ended - and are still live or
within the grace period, the one with the highest contract number per load
day.

Scale notes. One account can hold a large share of a day's contracts, so no step
gathers an account-day whole. Of contracts that end on the same day only those with
the highest number can win; a dense rank filtered to 1, planned with a group limit
before its shuffle, leaves just these. The latest end is a partial aggregate, joined
to the few rows left. The winner per load day is found by such a rank again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contractlens.functions import at_midnight, blank_to_null, contract_no, grace_deadline, is_blank, lenient_date
from contractlens.operators import overrides as ov
from contractlens.operators.orders import account_day_attributes, daily_row
from contractlens.operators.relational import desc_first, top_with_ties
from contractlens.rules import DEFAULT_RULES, Rules


def unconverted(rules: Rules) -> Column:
    """Sub-status present and not a conversion to evergreen ('' passes)."""
    sub = F.col("sub_status")
    return sub.isNotNull() & (sub != rules.converted_sub_status)


def created_day() -> Column:
    return lenient_date("createddate")


def created_by_load_day() -> Column:
    """The record existed by the load day (a missing creation day fails)."""
    return created_day().isNotNull() & (created_day() <= F.col("load_date"))


def eligible_snapshot(rules: Rules) -> Column:
    """A snapshot the daily report may use: unconverted, test flag exactly
    'false', and not back-filled after the load day."""
    return unconverted(rules) & (F.col("test_account") == "false") & created_by_load_day()


def eligible_contract_snapshots(contract_hist: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return contract_hist.where(eligible_snapshot(rules)).select(
        F.col("id").alias("contract_id"),
        F.col("accountid").alias("account_id"),
        "snapshot_date",
        "load_date",
        "status",
        "sub_status",
        created_day().alias("created_day"),
    )


def in_end_group(rules: Rules) -> Column:
    """Counts toward its group's latest end: unconverted, started and created
    by the load day. Test contracts count."""
    start = lenient_date(blank_to_null("startdate"))
    return unconverted(rules) & (start <= F.col("load_date")) & created_by_load_day()


def with_end_key(contract_hist: DataFrame, overrides: DataFrame, rules: Rules) -> DataFrame:
    """Adds `_end_key`: the open-end date for an open-ended contract, else the
    account's end-date correction if any, else the end date."""
    fixes = ov.override_dates(overrides, ov.END_DATE).select(
        F.col("record_id").alias("_fix_acc"), F.col("override_date").alias("_end_fix")
    )
    key = (
        F.when(is_blank("enddate"), F.lit(rules.open_end_date))
        .when(F.col("_end_fix").isNotNull(), F.col("_end_fix"))
        .otherwise(lenient_date("enddate"))
    )
    return (
        contract_hist.join(fixes, F.col("accountid") == F.col("_fix_acc"), "left")
        .withColumn("_end_key", key)
        .drop("_fix_acc", "_end_fix")
    )


GROUP_KEYS = ["accountid", "snapshot_date", "status"]


def status_group_max_end(contract_hist: DataFrame, overrides: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per (account, snapshot day, status), the latest end among counted rows
    (open-ended counts as the open-end date), and how many rows counted."""
    counted = with_end_key(contract_hist, overrides, rules).where(in_end_group(rules))
    return counted.groupBy(*GROUP_KEYS).agg(
        F.max("_end_key").alias("max_end"), F.count(F.lit(1)).alias("n_rows")
    ).select(F.col("accountid").alias("account_id"), "snapshot_date", "status", "max_end", "n_rows")


# Map key standing for a NULL status, which a map cannot hold.
NULL_STATUS = "\u0000"


def with_eligibility(contract_hist: DataFrame, overrides: DataFrame, rules: Rules) -> DataFrame:
    """Unconverted snapshots with `_end_key` and `_eligible` (the row counts toward
    its group's latest end)."""
    return with_end_key(contract_hist.where(unconverted(rules)), overrides, rules).withColumn(
        "_eligible", F.coalesce(in_end_group(rules), F.lit(False))
    )


def with_latest_end(rows: DataFrame, counted: DataFrame) -> DataFrame:
    """Adds to `rows` the `max_end` of their group in `counted` (NULL for rows outside
    the group) and `_latest` (the row survives: it is open-ended, or counted and
    ending on the maximum). Both come from `with_eligibility`.

    The maxima are aggregated per (account, day, status) - partially, per
    task - and then packed per (account, day) into a map with one entry per
    status. The join back is therefore keyed by (account, day), the key of
    the same-day account join that follows, so both joins share one shuffle."""
    status_key = F.coalesce(F.col("status"), F.lit(NULL_STATUS))
    per_status = (
        counted.where("_eligible")
        .groupBy("accountid", "snapshot_date", status_key.alias("_status"))
        .agg(F.max("_end_key").alias("_max"))
    )
    per_day = per_status.groupBy("accountid", "snapshot_date").agg(
        F.map_from_entries(F.collect_list(F.struct("_status", "_max"))).alias("_maxima")
    )
    joined = rows.join(per_day, ["accountid", "snapshot_date"], "left")
    group_max = F.try_element_at(F.col("_maxima"), status_key)
    max_end = F.when(F.col("_eligible"), group_max)
    latest = is_blank("enddate") | (F.col("_eligible") & (lenient_date("enddate") == group_max))
    return joined.withColumns(
        {"max_end": max_end, "_latest": F.coalesce(latest, F.lit(False))}
    ).drop("_maxima", "_end_key")


def contenders(rows: DataFrame, rules: Rules) -> DataFrame:
    """The snapshots with the highest contract number among those of an account, day
    and status that end on the same day. The others can't be current: whatever
    drops the highest drops them too."""
    alike = ["accountid", "snapshot_date", "load_date", "status", "_eligible", "_open", "_end"]
    marked = rows.withColumns({
        "_no": contract_no("name", rules.contract_no_length), "_open": is_blank("enddate"), "_end": lenient_date("enddate"),
    })
    return top_with_ties(marked, alike, desc_first("_no")).drop("_open", "_end")


def latest_ending_contracts(contract_hist: DataFrame, overrides: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Snapshots that end last within their account, day and status, plus
    every open-ended one (even one not yet started)."""
    rows = with_eligibility(contract_hist, overrides, rules)
    return (
        with_latest_end(rows, rows)
        .where("_latest")
        .select(
            F.col("id").alias("contract_id"),
            F.col("accountid").alias("account_id"),
            "snapshot_date",
            "status",
            lenient_date("enddate").alias("end_date"),
            "max_end",
        )
        .distinct()
    )


def grace_until(rules: Rules) -> Column:
    end_t = F.coalesce(blank_to_null("date_of_cancellation"), blank_to_null("enddate"))
    return grace_deadline(lenient_date(end_t), rules.grace_months)


def within_grace(rules: Rules) -> Column:
    """Live, or cancelled/expired with the load clock at or before midnight at
    the start of the grace deadline. No usable date drops the row."""
    ended = F.col("status").isin(rules.cancelled_status, rules.expired_status)
    in_grace = F.col("load_ts") <= at_midnight(grace_until(rules))
    return F.coalesce((F.col("status") == rules.active_status) | (ended & in_grace), F.lit(False))


def retain_within_grace(contract_hist: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    ended = F.col("status").isin(rules.cancelled_status, rules.expired_status)
    return contract_hist.where(within_grace(rules)).select(
        F.col("id").alias("contract_id"),
        "snapshot_date",
        "load_ts",
        "status",
        F.when(ended, grace_until(rules)).alias("grace_until"),
    )


def align_snapshots(contract_hist: DataFrame, account_hist: DataFrame, user_hist: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each contract snapshot with its partner account's and owner's snapshots
    of the same snapshot day; non-partner or missing accounts drop the row."""
    accounts = account_day_attributes(account_hist, user_hist, rules)
    contracts = contract_hist.select(
        F.col("id").alias("contract_id"), F.col("accountid").alias("account_id"), "snapshot_date"
    )
    return contracts.join(accounts, ["account_id", "snapshot_date"]).select(
        "contract_id", "account_id", "snapshot_date", "parent_id", "account_name",
        "external_account_id", "owner_name", "geo", "partner_consultant",
        "partner_consultant_assigned_date", "partner_subtype", "usage_tier", "partner_tier",
    )


def billing_type(own: str, account: str) -> Column:
    """A record's own billing type when non-blank, else its account's."""
    return F.coalesce(blank_to_null(own), F.col(account))


def resolve_billing_type(contract_hist: DataFrame, account_hist: DataFrame) -> DataFrame:
    contracts = contract_hist.select(
        F.col("id").alias("contract_id"),
        F.col("accountid").alias("account_id"),
        "snapshot_date",
        F.col("mspbillingtype").alias("contract_billing"),
    )
    accounts = account_hist.select(
        F.col("id").alias("account_id"), "snapshot_date", F.col("mspbillingtype").alias("account_billing")
    )
    return contracts.join(accounts, ["account_id", "snapshot_date"]).select(
        "contract_id", "account_id", "snapshot_date", "contract_billing", "account_billing",
        billing_type("contract_billing", "account_billing").alias("billing_type"),
    )


def current_contract_per_day(
    contract_hist: DataFrame,
    account_hist: DataFrame,
    user_hist: DataFrame,
    first_orders: DataFrame,
    overrides: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Each partner account's current contract per snapshot day.

    Candidates pass the latest-end, eligibility and grace filters - the latest
    end is computed before the test and grace filters, so a dropped row can
    still eliminate its siblings. Within (account, load day) the highest
    contract number wins, NULL counted highest, ties kept. Identical rows
    collapse."""
    rows = with_eligibility(contract_hist, overrides, rules)
    candidates = (
        with_latest_end(contenders(rows.where(eligible_snapshot(rules) & within_grace(rules)), rules), rows)
        .where("_latest")
        .select(
            F.col("id").alias("contract_id"),
            F.col("accountid").alias("account_id"),
            "snapshot_date",
            "load_date",
            "status",
            "startdate",
            "enddate",
            "date_of_cancellation",
            "createddate",
            "currencyisocode",
            "paymentmethod",
            "paymentterms",
            "name",
            "_no",
            F.col("mspbillingtype").alias("_contract_billing"),
        )
    )
    aligned = candidates.join(
        account_day_attributes(account_hist, user_hist, rules), ["account_id", "snapshot_date"]
    )
    ranked = top_with_ties(aligned, ["account_id", "load_date"], desc_first("_no"))
    # The first-order lookup never removes a row and the rank reads only
    # contract numbers, so joining it after ranking gives the same rows while
    # only the winners are looked up.
    fo = first_orders.select(F.col("contract_id").alias("_fo_contract"), "order_id")
    winners = ranked.join(fo, F.col("contract_id") == F.col("_fo_contract"), "left")
    return winners.select(
        *daily_row(
            {
                "snapshot_date": "snapshot_date",
                "contract_id": "contract_id",
                "account_id": "account_id",
                "status": "status",
                "contract_start": lenient_date("startdate"),
                "contract_end": lenient_date("enddate"),
                "cancellation_date": lenient_date("date_of_cancellation"),
                "created_at": "createddate",
                "currency": "currencyisocode",
                "payment_method": "paymentmethod",
                "payment_terms": "paymentterms",
                "contract_name": "name",
                "parent_id": "parent_id",
                "account_name": "account_name",
                "external_account_id": "external_account_id",
                "owner_name": "owner_name",
                "billing_type": billing_type("_contract_billing", "account_billing"),
                "geo": "geo",
                "partner_consultant": "partner_consultant",
                "partner_consultant_assigned_date": "partner_consultant_assigned_date",
                "partner_subtype": "partner_subtype",
                "usage_tier": "usage_tier",
                "partner_tier": "partner_tier",
                "order_id": "order_id",
                "contract_rank": F.lit(1),
            }
        )
    ).distinct()


def month_end_days(df: DataFrame, as_of) -> DataFrame:
    """Keeps month-end snapshot days and every day of the month of `as_of`."""
    d = F.col("snapshot_date")
    return df.where((d == F.last_day(d)) | (F.trunc(d, "month") == F.trunc(F.lit(as_of), "month")))
