"""Alerts on lost contracts, from contract snapshots in any order of arrival.

A contract is lost at its first cancelled or expired snapshot with a churn reason
after it was live. What decides this - when it was first live, and its losses - can
be kept per batch and put together later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampNTZType

from contractlens.rules import DEFAULT_RULES, Rules

SIGHTINGS = StructType([
    StructField("contract_id", StringType()), StructField("seen_at", TimestampNTZType()), StructField("live", BooleanType()),
    *[StructField(name, StringType()) for name in ("account_id", "status", "sub_status")],
])

# An alert as put into the outbox, with the micro-batch that brought it.
ALERTS = StructType([
    *[StructField(name, StringType()) for name in ("contract_id", "account_id")], StructField("lost_at", TimestampNTZType()),
    *[StructField(name, StringType()) for name in ("status", "sub_status", "account_name", "owner_name")], StructField("batch_id", LongType()),
])


def is_loss(rules: Rules) -> Column:
    cancelled = (F.col("status") == rules.cancelled_status) & F.col("sub_status").isin(*rules.cancelled_churn_reasons)
    expired = (F.col("status") == rules.expired_status) & F.col("sub_status").isin(*rules.expired_churn_reasons)
    return (F.col("test_account") == "false") & (cancelled | expired)


def contract_sightings(snapshots: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """When each contract was first live among `snapshots`, and all its losses."""
    contract, account = F.col("id").alias("contract_id"), F.col("accountid").alias("account_id")
    live = snapshots.where(F.col("status") == rules.active_status).groupBy(contract).agg(
        F.min("snapshot_ts").alias("seen_at"), F.lit(True).alias("live")
    )
    losses = snapshots.where(is_loss(rules)).select(
        contract, F.col("snapshot_ts").alias("seen_at"), F.lit(False).alias("live"), account, "status", "sub_status"
    )
    return losses.unionByName(live, allowMissingColumns=True).select(*SIGHTINGS.fieldNames())


def contract_loss_alerts(sightings: DataFrame, accounts: DataFrame, users: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per lost contract of a partner, with the account's owner to alert."""
    live = sightings.where("live").groupBy("contract_id").agg(F.min("seen_at").alias("live_from"))
    first = (
        sightings.where("not live").join(live, "contract_id").where("seen_at > live_from")
        .groupBy("contract_id").agg(F.min(F.struct("seen_at", "account_id", "status", "sub_status")).alias("loss"))
        .select("contract_id", "loss.*")
    )
    partners = accounts.where(F.col("partner_type") == rules.partner_type).groupBy(F.col("id").alias("account_id")).agg(
        F.min(F.struct("name", "ownerid")).alias("account")
    )
    owners = users.groupBy(F.col("id").alias("_owner")).agg(F.min("name").alias("owner_name"))
    return first.join(partners, "account_id").join(owners, F.col("account.ownerid") == F.col("_owner"), "left").select(
        "contract_id", "account_id", F.col("seen_at").alias("lost_at"), "status", "sub_status",
        F.col("account.name").alias("account_name"), "owner_name",
    )
