"""Order operators: first orders of contracts, contract-less won orders, and
signed orders that have not yet taken effect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractlens.functions import blank_to_null, is_blank, lenient_date
from contractlens.operators.relational import asc_last, top_with_ties
from contractlens.rules import DEFAULT_RULES, Rules


def first_activated_order(orders: DataFrame, accounts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per (account, contract id), the activated new orders with the earliest
    activation day, among partner accounts whose test flag is false.

    The contract id is grouped exactly as stored: '' is its own group and all
    NULL ids form one group. Ties all stay; a group whose dates are all NULL
    keeps every order. Columns: account_id, contract_id, order_id,
    activated_date."""
    partners = accounts.where(
        (F.col("partner_type") == rules.partner_type) & (F.col("test_account") == F.lit(False))
    ).select(F.col("id").alias("accountid"))
    candidates = (
        orders.where(
            (F.col("status") == rules.active_status) & (F.col("type") == rules.first_order_type)
        )
        .join(partners, "accountid")
        .select(
            F.col("accountid").alias("account_id"),
            "contract_id",
            F.col("id").alias("order_id"),
            lenient_date("activateddate").alias("activated_date"),
        )
    )
    return top_with_ties(candidates, ["account_id", "contract_id"], asc_last("activated_date"))


def _user_names(users: DataFrame, alias: str) -> DataFrame:
    return users.select(F.col("id").alias(f"{alias}_id"), F.col("name").alias(alias))


def uncontracted_orders(
    opportunities: DataFrame,
    orders: DataFrame,
    accounts: DataFrame,
    users: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Won new-business deals of partner accounts whose activated order has no
    contract and takes effect after the close date and the order cut-off.

    Returns the 15 lifecycle base columns; the contract columns are NULL, the
    effective start is the activation day and the contract start the order's
    effective date."""
    deals = opportunities.where(
        (F.col("type") == rules.new_business_type) & F.col("stagename").isin(*rules.won_stages)
    ).select(
        F.col("id").alias("opportunity_id"),
        F.col("accountid").alias("account_id"),
        F.col("ownerid").alias("deal_owner"),
        lenient_date("closedate").alias("close_date"),
    )
    partner_accounts = accounts.where(F.col("partner_type") == rules.partner_type).select(
        F.col("id").alias("account_id"),
        blank_to_null("parentid").alias("parent_id"),
        "partner_type",
        F.col("ownerid").alias("account_owner"),
        blank_to_null("mspbillingtype").alias("billing_type"),
    )
    active_orders = orders.where(
        (F.col("status") == rules.active_status) & is_blank("contract_id")
    ).select(
        F.col("opportunityid").alias("opportunity_id"),
        F.col("id").alias("order_id"),
        lenient_date("activateddate").alias("effective_start"),
        lenient_date("effectivedate").alias("contract_start"),
    )
    joined = (
        deals.join(partner_accounts, "account_id")
        .join(active_orders, "opportunity_id")
        .where(
            (F.col("contract_start") > F.col("close_date"))
            & (F.col("contract_start") > F.lit(rules.order_effective_cutoff))
        )
        .join(_user_names(users, "account_owner_name"), F.col("account_owner") == F.col("account_owner_name_id"), "left")
        .join(_user_names(users, "opportunity_owner_name"), F.col("deal_owner") == F.col("opportunity_owner_name_id"), "left")
    )
    null_s = F.lit(None).cast("string")
    return joined.select(
        "account_id", "parent_id", "partner_type", "opportunity_id", "order_id",
        "account_owner_name", "opportunity_owner_name",
        null_s.alias("contract_id"), null_s.alias("contract_no"), null_s.alias("status"),
        null_s.alias("sub_status"), "billing_type", "effective_start", "contract_start",
        F.lit(None).cast("date").alias("contract_end"),
    )


DAILY_COLUMNS = [
    ("snapshot_date", "date"), ("contract_id", "string"), ("account_id", "string"),
    ("status", "string"), ("contract_start", "date"), ("contract_end", "date"),
    ("cancellation_date", "date"), ("created_at", "string"), ("currency", "string"),
    ("payment_method", "string"), ("payment_terms", "string"), ("contract_name", "string"),
    ("parent_id", "string"), ("account_name", "string"), ("external_account_id", "string"),
    ("owner_name", "string"), ("billing_type", "string"), ("geo", "string"),
    ("partner_consultant", "string"), ("partner_consultant_assigned_date", "string"),
    ("partner_subtype", "string"), ("usage_tier", "string"), ("partner_tier", "string"),
    ("order_id", "string"), ("contract_rank", "bigint"),
]


def daily_row(exprs: dict[str, object]) -> list:
    """The daily report's 25 columns in order; a column not given is a typed NULL."""
    out = []
    for name, typ in DAILY_COLUMNS:
        e = exprs.get(name)
        if e is None:
            e = F.lit(None)
        elif isinstance(e, str):
            e = F.col(e)
        out.append(e.cast(typ).alias(name))
    return out


def account_day_attributes(account_hist: DataFrame, user_hist: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Partner account snapshots with their owner's name on the same snapshot
    day (NULL when the owner has no snapshot that day). Keyed by
    (account_id, snapshot_date); repeated snapshots stay repeated."""
    acc = account_hist.where(F.col("partner_type") == rules.partner_type).select(
        F.col("id").alias("account_id"),
        "snapshot_date",
        F.col("ownerid").alias("_owner"),
        F.col("parentid").alias("parent_id"),
        F.col("name").alias("account_name"),
        F.col("nebula_account_id").alias("external_account_id"),
        F.col("mspbillingtype").alias("account_billing"),
        "geo",
        "partner_consultant",
        "partner_consultant_assigned_date",
        F.col("msp_type").alias("partner_subtype"),
        F.col("dynamicusage_tier").alias("usage_tier"),
        F.col("partner_tier1").alias("partner_tier"),
    )
    owners = user_hist.select(
        F.col("id").alias("_owner_id"), F.col("snapshot_date").alias("_owner_day"), F.col("name").alias("owner_name")
    )
    return acc.join(
        owners,
        (F.col("_owner") == F.col("_owner_id")) & (F.col("snapshot_date") == F.col("_owner_day")),
        "left",
    ).drop("_owner", "_owner_id", "_owner_day")


def pending_orders_daily(
    order_hist: DataFrame,
    opportunity_hist: DataFrame,
    account_hist: DataFrame,
    user_hist: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """For each snapshot day, activated orders on won new-business partner
    deals whose effective date is still ahead, in the daily report's columns.

    Deal, account and owner are all read from the same snapshot day as the
    order. No contract or test check applies."""
    orders = order_hist.where(F.col("status") == rules.active_status).select(
        F.col("id").alias("order_id"),
        "snapshot_date",
        F.col("accountid").alias("account_id"),
        F.col("opportunityid").alias("_deal"),
        lenient_date("effectivedate").alias("contract_start"),
        F.col("currencyisocode").alias("currency"),
        "payment_method",
        F.col("sbqq__paymentterm").alias("payment_terms"),
        F.col("msp_billing_type").alias("_order_billing"),
    ).where(
        (F.col("contract_start") > F.col("snapshot_date"))
        & (F.col("contract_start") > F.lit(rules.order_effective_cutoff))
    )
    deals = opportunity_hist.where(
        (F.col("type") == rules.new_business_type) & F.col("stagename").isin(*rules.won_stages)
    ).select(
        F.col("id").alias("_deal"),
        F.col("snapshot_date"),
        lenient_date("closedate").alias("_close_date"),
    )
    joined = (
        orders.join(deals, ["_deal", "snapshot_date"])
        .where(F.col("contract_start") > F.col("_close_date"))
        .join(account_day_attributes(account_hist, user_hist, rules), ["account_id", "snapshot_date"])
    )
    return joined.select(
        *daily_row(
            {
                "snapshot_date": "snapshot_date",
                "account_id": "account_id",
                "contract_start": "contract_start",
                "currency": "currency",
                "payment_method": "payment_method",
                "payment_terms": "payment_terms",
                "parent_id": "parent_id",
                "account_name": "account_name",
                "external_account_id": "external_account_id",
                "owner_name": "owner_name",
                "billing_type": F.coalesce(blank_to_null("_order_billing"), F.col("account_billing")),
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
    )
