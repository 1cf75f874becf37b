"""Daily current-contract report jobs.

`DailyPlan` wires the daily operators over one set of tables. The report is
the current contract of every partner account per snapshot day, followed by
signed new-business orders that have not yet taken effect.
"""

from __future__ import annotations

import datetime as dt
import logging
from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractlens.operators import daily as dl
from contractlens.operators import orders as od
from contractlens.operators.changes import FINGERPRINT, fingerprints, outdated_days
from contractlens.operators.history import snapshot_key_audit
from contractlens.rules import DEFAULT_RULES, Rules
from contractlens.session import shared_dir
from contractlens.sources import schemas
from contractlens.sources.sinks import has_table, read_partitions, read_table, replace_partitions, store_root, write_table
from contractlens.sources.tables import Tables

log = logging.getLogger(__name__)


class DailyPlan:
    COLUMNS = [name for name, _ in od.DAILY_COLUMNS]

    def __init__(self, tables: Tables, rules: Rules = DEFAULT_RULES):
        self.t = tables
        self.rules = rules

    @cached_property
    def first_orders(self) -> DataFrame:
        return od.first_activated_order(self.t.order, self.t.account, self.rules)

    @cached_property
    def contracts(self) -> DataFrame:
        return dl.current_contract_per_day(
            self.t.contract_hist, self.t.account_hist, self.t.user_hist,
            self.first_orders, self.t.override, self.rules,
        )

    @cached_property
    def pending(self) -> DataFrame:
        return od.pending_orders_daily(
            self.t.order_hist, self.t.opportunity_hist, self.t.account_hist, self.t.user_hist, self.rules
        )

    @cached_property
    def report(self) -> DataFrame:
        return self.contracts.unionByName(self.pending)


def plan(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DailyPlan:
    return DailyPlan(Tables(spark, location), rules)


def eligible_contract_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Contract snapshots the daily report may use."""
    return dl.eligible_contract_snapshots(Tables(spark, location).contract_hist)


def status_group_max_end(spark: SparkSession, location: str) -> DataFrame:
    """Latest end per account, snapshot day and status."""
    t = Tables(spark, location)
    return dl.status_group_max_end(t.contract_hist, t.override)


def latest_ending_contracts(spark: SparkSession, location: str) -> DataFrame:
    """Snapshots that end last in their group, and open-ended ones."""
    t = Tables(spark, location)
    return dl.latest_ending_contracts(t.contract_hist, t.override)


def retain_within_grace(spark: SparkSession, location: str) -> DataFrame:
    """Live snapshots, and ended ones within the grace period."""
    return dl.retain_within_grace(Tables(spark, location).contract_hist)


def align_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Contract snapshots with same-day partner account and owner snapshots."""
    t = Tables(spark, location)
    return dl.align_snapshots(t.contract_hist, t.account_hist, t.user_hist)


def resolve_billing_type(spark: SparkSession, location: str) -> DataFrame:
    """Contract billing type with the account's as fallback."""
    t = Tables(spark, location)
    return dl.resolve_billing_type(t.contract_hist, t.account_hist)


def current_contract_per_day(spark: SparkSession, location: str) -> DataFrame:
    """Each partner account's current contract per snapshot day."""
    return plan(spark, location).contracts


def pending_orders_daily(spark: SparkSession, location: str) -> DataFrame:
    """Signed new-business orders not yet in effect, per snapshot day."""
    return plan(spark, location).pending


def snapshot_days(tables: Tables) -> list[dt.date]:
    """Every snapshot day of the contract and order histories (a list of
    calendar days, small whatever the data size)."""
    days = tables.contract_hist.select("snapshot_date").union(tables.order_hist.select("snapshot_date"))
    return sorted(r[0] for r in days.distinct().collect() if r[0] is not None)


def days_to_rebuild(tables: Tables, days: list[dt.date]) -> list[dt.date]:
    """The snapshot days whose contract rows a rebuild of `days` must read.

    The current contract is ranked per load day, and a load day can span
    two snapshot days, so every snapshot day sharing a load day with the
    requested days is read too (and then dropped from the output)."""
    ch = tables.contract_hist
    load_days = ch.where(F.col("snapshot_date").isin(days)).select("load_date").distinct()
    linked = ch.join(F.broadcast(load_days), "load_date", "left_semi").select("snapshot_date").distinct()
    return sorted(set(days) | {r[0] for r in linked.collect()})


def restricted(tables: Tables, contract_days: list[dt.date], report_days: list[dt.date]) -> Tables:
    """The same tables with the history cut to the days a rebuild reads."""
    out = copy(tables)
    wide = F.col("snapshot_date").isin(contract_days)
    narrow = F.col("snapshot_date").isin(report_days)
    out.__dict__["contract_hist"] = tables.contract_hist.where(wide)
    out.__dict__["account_hist"] = tables.account_hist.where(wide)
    out.__dict__["user_hist"] = tables.user_hist.where(wide)
    out.__dict__["order_hist"] = tables.order_hist.where(narrow)
    out.__dict__["opportunity_hist"] = tables.opportunity_hist.where(narrow)
    return out


def refresh_daily_days(tables: Tables, days: list[dt.date], store: str) -> None:
    """Rebuilds the daily report for `days` and swaps those day partitions."""
    contract_days = days_to_rebuild(tables, days)
    report = DailyPlan(restricted(tables, contract_days, days)).report
    rows = report.where(F.col("snapshot_date").isin(days)).checkpoint()
    replace_partitions(rows, store, "snapshot_date", days)


def _built_from(store: str) -> str:
    """The table that holds the fingerprints a stored report was built from."""
    return f"{store.rstrip('/')}_built_from"


def forget_days(spark: SparkSession, store: str, days: list[dt.date]) -> None:
    """Has the next run of the daily report rebuild `days`, whatever their input."""
    if has_table(spark, _built_from(store)):
        known = read_table(spark, _built_from(store))
        write_table(known.where(~F.coalesce(F.col("snapshot_date").isin(days), F.lit(False))), _built_from(store))


def daily_current_contract_report(spark: SparkSession, location: str, store: str | None = None) -> DataFrame:
    """The daily report: current contracts, then pending orders (a union that
    keeps duplicates), stored at `store` by snapshot day.

    Only days whose input changed since the last run are rebuilt, and a day that lost all
    its rows is emptied. The fingerprints of the input are stored last, so a run that was
    stopped is made up for by the next. Contract snapshot keys held by differing rows are
    logged for the rebuilt days, since they repeat report rows. Returns the report of all
    days in the input."""
    shared_dir(spark)
    store, tables = store or store_root(spark, location, "daily_report"), Tables(spark, location)
    inputs = {name: tables.history(name) for name in schemas.HISTORY_TABLES}
    inputs |= {"crm_order": tables.order, "crm_account": tables.account, "crm_override": tables.override}
    inputs |= {"rules": spark.createDataFrame([(repr(DEFAULT_RULES),)], "rules string")}
    now = fingerprints(inputs).collect()
    before = read_table(spark, _built_from(store)).collect() if has_table(spark, _built_from(store)) else []
    if days := sorted(outdated_days(before, now, "crm_contract_hist")):
        snapshots = tables.contract_hist.where(F.col("snapshot_date").isin(days))
        differing = snapshot_key_audit(snapshots, schemas.CONTRACT_HIST.fieldNames(), "crm_contract_hist").where("has_conflict").count()
        if differing:
            log.warning("%d contract snapshot keys are held by differing rows", differing)
        refresh_daily_days(tables, days, store)
        write_table(spark.createDataFrame(now, FINGERPRINT).coalesce(1), _built_from(store))
    return read_partitions(spark, store, "snapshot_date", {r.snapshot_date for r in now if r.snapshot_date}).select(*DailyPlan.COLUMNS)


def sorted_daily_report(spark: SparkSession, location: str) -> DataFrame:
    """The daily report newest day first, then newest creation first."""
    return plan(spark, location).report.orderBy(
        F.col("snapshot_date").desc_nulls_first(), F.col("created_at").desc_nulls_first()
    )


def month_end_contract_report(spark: SparkSession, location: str, as_of: dt.date | None = None) -> DataFrame:
    """The daily report thinned to month-end days plus the month of `as_of`
    (today when not given)."""
    report = plan(spark, location).report
    return dl.month_end_days(report, as_of if as_of is not None else F.current_date())
