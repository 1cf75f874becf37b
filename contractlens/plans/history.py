"""Jobs over the daily snapshot tables: validity intervals, tier moves,
status transitions, latest state, drift from the current tables, and audits
of clocks, missing days and repeated keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from contractlens.operators import history as hs
from contractlens.rules import DEFAULT_RULES
from contractlens.sources import schemas
from contractlens.sources.sinks import store_root, stored_table
from contractlens.sources.tables import Tables

CONTRACT_TRACKED = ["status", "sub_status", "startdate", "enddate", "date_of_cancellation", "mspbillingtype"]
ACCOUNT_TRACKED = ["partner_type", "msp_type", "dynamicusage_tier", "partner_tier1", "geo", "ownerid", "parentid"]
DRIFT_COLUMNS = [
    "accountid", "name", "status", "sub_status", "mspbillingtype", "startdate", "enddate",
    "date_of_cancellation", "createddate",
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def contract_snapshot_intervals(spark: SparkSession, location: str) -> DataFrame:
    """Validity intervals of contract snapshots."""
    return hs.validity_intervals(Tables(spark, location).contract_hist, "id", CONTRACT_TRACKED, "contract_id")


def account_attribute_intervals(spark: SparkSession, location: str) -> DataFrame:
    """Validity intervals of account attributes."""
    return hs.validity_intervals(Tables(spark, location).account_hist, "id", ACCOUNT_TRACKED, "account_id")


def partner_tier_moves(spark: SparkSession, location: str) -> DataFrame:
    """Changes of partner tier, up or down."""
    return hs.partner_tier_moves(Tables(spark, location).account_hist, DEFAULT_RULES.tier_order)


def contract_status_transitions(spark: SparkSession, location: str) -> DataFrame:
    """Monthly counts of contract status changes."""
    return hs.contract_status_transitions(Tables(spark, location).contract_hist)


def latest_snapshot_state(spark: SparkSession, location: str) -> DataFrame:
    """Every contract's most recent snapshot."""
    raw = schemas.CONTRACT_HIST.fieldNames()
    return hs.latest_snapshot_state(Tables(spark, location).contract_hist, raw)


def current_vs_snapshot_drift(spark: SparkSession, location: str) -> DataFrame:
    """Contracts whose current row disagrees with their latest snapshot."""
    t = Tables(spark, location)
    latest = hs.latest_snapshot_state(t.contract_hist, schemas.CONTRACT_HIST.fieldNames())
    return hs.snapshot_drift(t.contract, latest, DRIFT_COLUMNS)


def load_clock_skew(spark: SparkSession, location: str) -> DataFrame:
    """Rows per snapshot day and load day, for all five history tables."""
    t = Tables(spark, location)
    return _union([hs.load_clock_skew(t.history(n), n) for n in schemas.HISTORY_TABLES])


def snapshot_day_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Days missing from a record's history between its first and last day."""
    t = Tables(spark, location)
    return _union([hs.snapshot_day_gaps(t.history(n), n) for n in schemas.HISTORY_TABLES])


def snapshot_key_audit(spark: SparkSession, location: str, store: str | None = None) -> DataFrame:
    """History keys held by more than one row, in every history table, written to
    the audit table at `store`."""
    t = Tables(spark, location)
    found = _union([
        hs.snapshot_key_audit(t.history(n), s.fieldNames(), n) for n, s in schemas.HISTORY_TABLES.items()
    ])
    return stored_table(found, store or store_root(spark, location, "snapshot_key_audit"))
