"""Streaming jobs: the history tables are read as streams of files in
arrival order and the stored results kept equal to the batch reports.

Each job runs its stream over every file available now and stops; run again,
it resumes from its checkpoint in the shared folder and handles only new
files. The returned DataFrame reads the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractlens.operators.alerts import ALERTS, SIGHTINGS, contract_loss_alerts, contract_sightings
from contractlens.operators.orders import DAILY_COLUMNS
from contractlens.plans.daily import DailyPlan, days_to_rebuild, refresh_daily_days, restricted
from contractlens.session import shared_dir
from contractlens.sources import schemas
from contractlens.sources.sinks import path_exists, read_batches, replace_partitions, store_root, write_batch
from contractlens.sources.tables import Tables
from contractlens.streaming.snapshots import Arrivals, arrival_stream, run_to_end

PENDING_SOURCES = ["crm_order_hist", "crm_opportunity_hist", "crm_account_hist", "crm_user_hist"]


def _empty_schema() -> str:
    return ", ".join(f"{n} {t}" for n, t in DAILY_COLUMNS)


def stream_snapshot_dedupe(spark: SparkSession, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Contract snapshots as they stream in, each distinct row kept once."""
    shared_dir(spark)
    root, names = store_root(spark, location, "stream-distinct-snapshots"), ["crm_contract_hist"]
    arrivals = Arrivals(spark, f"{root}/arrivals", names)
    stream = arrival_stream(spark, location, names, max_files_per_trigger)
    run_to_end(stream, arrivals.add_new, f"{root}/checkpoint", "stream_snapshot_dedupe")
    return arrivals.rows("crm_contract_hist").select(*schemas.CONTRACT_HIST.fieldNames())


def stream_pending_orders(spark: SparkSession, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The pending-order rows of the daily report, kept current as order,
    deal, account and user snapshots stream in."""
    shared_dir(spark)
    root = store_root(spark, location, "stream-pending-order-rows")
    arrivals, report = Arrivals(spark, f"{root}/arrivals", PENDING_SOURCES), f"{root}/pending"

    def rebuild(batch: DataFrame, batch_id: int) -> None:
        if days := arrivals.add(batch, batch_id):
            rows = DailyPlan(restricted(arrivals.tables(location), days, days)).pending
            replace_partitions(rows.checkpoint(), report, "snapshot_date", days)

    stream = arrival_stream(spark, location, PENDING_SOURCES, max_files_per_trigger)
    run_to_end(stream, rebuild, f"{root}/checkpoint", "stream_pending_orders")
    return _stored_rows(spark, report)


def stream_daily_current_contract(
    spark: SparkSession, location: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The daily report, kept current as the five history tables stream in.

    A batch touching a snapshot day rebuilds that day and every day sharing
    a load day with it, since winners are ranked per load day; late days and
    late partner rows are therefore never lost, and earlier results for the
    rebuilt days are replaced."""
    shared_dir(spark)
    root, names = store_root(spark, location, "stream-daily-contracts"), list(schemas.HISTORY_TABLES)
    arrivals, report = Arrivals(spark, f"{root}/arrivals", names), f"{root}/report"

    def rebuild(batch: DataFrame, batch_id: int) -> None:
        if days := arrivals.add(batch, batch_id):
            tables = arrivals.tables(location)
            refresh_daily_days(tables, days_to_rebuild(tables, days), report)

    stream = arrival_stream(spark, location, names, max_files_per_trigger)
    run_to_end(stream, rebuild, f"{root}/checkpoint", "stream_daily_current_contract")
    return _stored_rows(spark, report)


def stream_contract_loss_alerts(spark: SparkSession, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert for each partner contract lost for a churn reason, as contract
    snapshots stream in. Of each batch only first activations and losses are stored;
    a late day can still bring an alert forward.

    Each micro-batch also puts the alerts for contracts that had none before into the
    outbox, `alert_outbox`, which is what to send."""
    shared_dir(spark)
    root, names = store_root(spark, location, "stream-loss-alerts"), ["crm_contract_hist"]
    tables = Tables(spark, location)

    def alerts(last: int | None = None) -> DataFrame:
        return contract_loss_alerts(read_batches(spark, f"{root}/sightings", SIGHTINGS, last=last), tables.account, tables.user)

    def keep(batch: DataFrame, batch_id: int) -> None:
        write_batch(contract_sightings(batch.select("crm_contract_hist.*")), f"{root}/sightings", batch_id)
        # A replayed batch finds the alerts of its first attempt again and takes its place.
        known = read_batches(spark, f"{root}/outbox", ALERTS, last=batch_id - 1).select("contract_id")
        new = alerts(batch_id).join(known, "contract_id", "left_anti").withColumn("batch_id", F.lit(batch_id).cast("long"))
        write_batch(new, f"{root}/outbox", batch_id)

    stream = arrival_stream(spark, location, names, max_files_per_trigger)
    run_to_end(stream, keep, f"{root}/checkpoint", "stream_contract_loss_alerts")
    return alerts()


def alert_outbox(spark: SparkSession, location: str, after_batch: int = -1) -> DataFrame:
    """The alerts that micro-batches after `after_batch` brought, each contract once for
    good. A sender keeps the highest `batch_id` it has sent and asks for those after it."""
    root = store_root(spark, location, "stream-loss-alerts")
    return read_batches(spark, f"{root}/outbox", ALERTS, first=after_batch + 1)


def _stored_rows(spark: SparkSession, path: str) -> DataFrame:
    """The stored report rows, or no rows when nothing was stored yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], _empty_schema())
    return spark.read.parquet(path).select(*DailyPlan.COLUMNS)
