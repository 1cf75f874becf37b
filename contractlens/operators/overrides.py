"""Manual corrections to the reports.

The correction table holds one row per (kind, record). Four kinds exist:

* `strategic_parent` - an account whose children are classed Strategic;
* `effective_start`  - an account whose reported effective start is fixed;
* `end_date`         - an account whose latest contract end is fixed;
* `force_net_new`    - a contract that is always new business.

A row is used only when it is valid: the kind is known, the date is present
exactly for the dated kinds, and no other row shares its kind and record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


STRATEGIC_PARENT = "strategic_parent"
EFFECTIVE_START = "effective_start"
END_DATE = "end_date"
FORCE_NET_NEW = "force_net_new"
DATED_KINDS = (EFFECTIVE_START, END_DATE)
KNOWN_KINDS = (STRATEGIC_PARENT, EFFECTIVE_START, END_DATE, FORCE_NET_NEW)


def with_validity(overrides: DataFrame) -> DataFrame:
    """Adds `is_valid` to every correction row."""
    same_key = Window.partitionBy("override_kind", "record_id")
    dated = F.col("override_kind").isin(*DATED_KINDS)
    date_ok = F.when(dated, F.col("override_date").isNotNull()).otherwise(
        F.col("override_date").isNull()
    )
    valid = (
        F.col("override_kind").isin(*KNOWN_KINDS)
        & F.col("record_id").isNotNull()
        & date_ok
        & (F.count(F.lit(1)).over(same_key) == 1)
    )
    return overrides.withColumn("is_valid", F.coalesce(valid, F.lit(False)))


def valid_overrides(overrides: DataFrame) -> DataFrame:
    return with_validity(overrides).where("is_valid").drop("is_valid")


def override_dates(overrides: DataFrame, kind: str) -> DataFrame:
    """(record_id, override_date) of the valid rows of one dated kind."""
    rows = valid_overrides(overrides).where(F.col("override_kind") == kind)
    return rows.select("record_id", "override_date")


def override_ids(overrides: DataFrame, kind: str) -> DataFrame:
    """record_id of the valid rows of one kind."""
    rows = valid_overrides(overrides).where(F.col("override_kind") == kind)
    return rows.select("record_id").distinct()


def apply_overrides(overrides: DataFrame, accounts: DataFrame, contracts: DataFrame) -> DataFrame:
    """Every correction row with the target it reaches and its validity.

    The large tables are only filtered against the correction ids,
    so they are scanned once and never shuffled."""
    rows = with_validity(overrides)
    ids = rows.select("record_id").distinct()
    found_accounts = accounts.select(F.col("id").alias("record_id")).join(ids, "record_id").distinct()
    found_contracts = contracts.select(F.col("id").alias("record_id")).join(ids, "record_id").distinct()
    acc = found_accounts.withColumn("_in_accounts", F.lit(True))
    con = found_contracts.withColumn("_in_contracts", F.lit(True))
    joined = rows.join(acc, "record_id", "left").join(con, "record_id", "left")
    target = F.when(
        F.col("override_kind") == FORCE_NET_NEW, F.coalesce("_in_contracts", F.lit(False))
    ).otherwise(F.coalesce("_in_accounts", F.lit(False)))
    return joined.select(
        "override_kind", "record_id", "override_date",
        target.alias("target_found"), "is_valid",
    )
