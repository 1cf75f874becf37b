"""Data-quality and lookup jobs over the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractlens.operators import hierarchy as hy
from contractlens.operators import overrides as ov
from contractlens.operators import quality as qa
from contractlens.session import shared_dir
from contractlens.sources import schemas
from contractlens.sources.sinks import overwrite_days, store_root, stored_table
from contractlens.sources.tables import Tables, repeated_keys

# Date columns checked per table: (table, columns, has snapshot days).
DATE_COLUMNS = [
    ("crm_contract", ["startdate", "enddate", "date_of_cancellation", "createddate"], False),
    ("crm_contract_hist", ["startdate", "enddate", "date_of_cancellation", "createddate"], True),
    ("crm_opportunity", ["closedate", "createddate"], False),
    ("crm_opportunity_hist", ["closedate"], True),
    ("crm_order", ["activateddate", "effectivedate"], False),
    ("crm_order_hist", ["effectivedate"], True),
]


def apply_overrides(spark: SparkSession, location: str) -> DataFrame:
    """Every correction row, the record it reaches, and whether it is valid."""
    t = Tables(spark, location)
    return ov.apply_overrides(t.override, t.account, t.contract)


def malformed_date_quarantine(spark: SparkSession, location: str, store: str | None = None) -> DataFrame:
    """Date texts that are neither blank nor a valid ISO date, written to the
    quarantine table at `store`."""
    t = Tables(spark, location)
    frames = [
        qa.malformed_dates(t.history(name) if dated else t.raw(name), name, cols, dated)
        for name, cols, dated in DATE_COLUMNS
    ]
    found = reduce(DataFrame.unionByName, frames)
    return stored_table(found, store or store_root(spark, location, "malformed_dates"))


def blank_null_profile(spark: SparkSession, location: str) -> DataFrame:
    """NULL, empty and white-space counts of every text column."""
    t = Tables(spark, location)
    return reduce(DataFrame.unionByName, [qa.blank_null_profile(t.raw(n), n) for n in schemas.ALL_TABLES])


def duplicate_contract_numbers(spark: SparkSession, location: str) -> DataFrame:
    """Contract numbers shared by several contracts of one account."""
    return qa.duplicate_contract_numbers(Tables(spark, location).contract)


def account_owner_roles(spark: SparkSession, location: str) -> DataFrame:
    """Account owner and deal owner of every deal."""
    t = Tables(spark, location)
    return qa.account_owner_roles(t.opportunity, t.account, t.user)


def parent_account_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Each account's parent and the parent's name."""
    return qa.parent_account_lookup(Tables(spark, location).account)


def same_day_join_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Contract snapshots that find a same-day account snapshot, per day."""
    t = Tables(spark, location)
    return qa.same_day_join_coverage(t.contract_hist, t.account_hist)


def typed_current_contracts(spark: SparkSession, location: str) -> DataFrame:
    """Current contracts with typed columns; a repeated contract id fails."""
    t = Tables(spark, location)
    if not repeated_keys(t.contract).isEmpty():
        raise ValueError("crm_contract holds repeated contract ids")
    return qa.typed_current_contracts(t.contract)


def typed_contract_snapshots(spark: SparkSession, location: str, store: str | None = None) -> DataFrame:
    """Contract snapshots with typed dates, clock days and test flag, written to
    `store` by snapshot day. Returns the days in the input; days that have left it stay
    in the store."""
    typed = qa.typed_contract_snapshots(Tables(spark, location).contract_hist)
    store = store or store_root(spark, location, "typed_contract_snapshots")
    overwrite_days(typed, store)
    days = [r.snapshot_date for r in typed.select("snapshot_date").distinct().collect()]
    return spark.read.schema(typed.schema).parquet(store).where(F.col("snapshot_date").isin(days)).select(*typed.columns)


def ultimate_parent_account(spark: SparkSession, location: str) -> DataFrame:
    """Each account's top ancestor, depth and chain status."""
    shared_dir(spark)
    return hy.ultimate_parent_account(Tables(spark, location).account)
