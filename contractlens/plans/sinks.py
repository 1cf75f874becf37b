"""Jobs that keep stored tables current: the history tables partitioned by
snapshot day, the daily report refreshed day by day, the lifecycle report
refreshed account by account, and the lifecycle report as a named view.

Stored tables live in a folder the caller names, by default inside the
cluster's shared folder (`spark.checkpoint.dir`). The daily report and the
histories are replaced day by day and can always be derived again; the
lifecycle report, which carries rows over, is replaced version by version.
Rerunning a refresh - also after a stop at any point - leaves the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractlens.operators.sizing import parts_for
from contractlens.plans.daily import DailyPlan, forget_days, refresh_daily_days, snapshot_days
from contractlens.plans.lifecycle import LifecyclePlan
from contractlens.session import shared_dir
from contractlens.sources import schemas
from contractlens.sources.sinks import (
    bucketed_table, has_table, publish_view, read_partitions, read_table, read_view, store_root, write_table,
)
from contractlens.sources.tables import Tables, table_path


def ingest_history(history: DataFrame, parts: int) -> DataFrame:
    """The distinct rows of a history table with both clock days, laid out
    by range of (snapshot day, id): identical rows meet in one task, the
    distinct needs no second shuffle, and each task writes few day folders."""
    return history.repartitionByRange(parts, "snapshot_date", "id").dropDuplicates()


def history_partition_ingest(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Writes the five history tables partitioned by snapshot day, each
    distinct row once, replacing only the days present in the input.
    Returns per table and day the input rows, the rows written and the ids."""
    target = target or store_root(spark, location, "history")
    t = Tables(spark, location)
    summaries = []
    for name in schemas.HISTORY_TABLES:
        src = t.history(name)
        parts, out = parts_for(src), table_path(target, name)
        (
            ingest_history(src, parts).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("snapshot_date")
            .parquet(out)
        )
        days_in = src.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("n_input"))
        written = (
            spark.read.parquet(out)
            .join(days_in.select("snapshot_date"), "snapshot_date", "left_semi")
            .select("snapshot_date", "id")
            .repartition(parts, "snapshot_date", "id")
            .groupBy("snapshot_date", "id")
            .agg(F.count(F.lit(1)).alias("_rows"))
            .groupBy("snapshot_date")
            .agg(F.sum("_rows").alias("n_written"), F.count("id").alias("n_ids"))
        )
        summaries.append(
            days_in.join(written, "snapshot_date", "left").select(
                F.lit(name).alias("table_name"), "snapshot_date", "n_input",
                F.coalesce("n_written", F.lit(0)).alias("n_written"),
                F.coalesce("n_ids", F.lit(0)).alias("n_ids"),
            )
        )
    result = summaries[0]
    for s in summaries[1:]:
        result = result.unionByName(s)
    return result


def histories_by_account(spark: SparkSession, location: str, buckets: int, store: str | None = None) -> Tables:
    """Stores the contract and account histories in buckets of (account, snapshot day)
    and returns the tables with these in place of the original ones. Every later join of
    the two on the same day reads matching buckets and shuffles neither, so one shuffle
    here serves all reports. An account with many contracts is spread over its days.

    `buckets` should leave each at a few hundred megabytes. The tables are as of this
    run; run it again after new snapshots have arrived."""
    store = store or store_root(spark, location, "by-account")
    tables = Tables(spark, location)
    for name, account in (("contract_hist", "accountid"), ("account_hist", "id")):
        tables.__dict__[name] = bucketed_table(tables.history(f"crm_{name}"), f"{store}/{name}", buckets, account, "snapshot_date")
    return tables


def daily_report_day_refresh(
    spark: SparkSession,
    location: str,
    days: Iterable[dt.date] | None = None,
    store: str | None = None,
) -> DataFrame:
    """Rebuilds the daily report for the snapshot days `days` (every day in
    the history when not given) and replaces only those days in the stored
    report. Returns the stored rows of those days."""
    shared_dir(spark)
    store = store or store_root(spark, location, "daily_report")
    tables = Tables(spark, location)
    days = sorted(set(days)) if days is not None else snapshot_days(tables)
    forget_days(spark, store, days)
    refresh_daily_days(tables, days, store)
    return read_partitions(spark, store, "snapshot_date", days).select(*DailyPlan.COLUMNS)


def lifecycle_account_refresh(
    spark: SparkSession,
    location: str,
    accounts: Iterable[str] | None = None,
    store: str | None = None,
) -> DataFrame:
    """Recomputes the lifecycle report for whole accounts (every account when
    not given) and puts them in the stored report in place of their earlier rows.
    The new version of the table becomes visible in one step, with the other
    accounts' rows carried over unchanged. Returns the stored rows of the accounts."""
    store = store or store_root(spark, location, "lifecycle_report")
    fresh = LifecyclePlan(Tables(spark, location)).report
    if accounts is None:
        write_table(fresh, store)
        return read_table(spark, store)
    # A condition on values, not a join, reaches the scans through all windows.
    asked = F.coalesce(F.col("account_id").isin(sorted(set(accounts))), F.lit(False))
    rows = fresh.where(F.col("account_id").isin(sorted(set(accounts))))
    if has_table(spark, store):
        rows = rows.unionByName(read_table(spark, store).where(~asked))
    write_table(rows, store)
    return read_table(spark, store).where(asked)


def lifecycle_report_view(spark: SparkSession, location: str, name: str = "contract_lifecycle_report") -> DataFrame:
    """Registers the lifecycle report as the replaceable view `name` and
    returns a read of it. The view stores no rows; `read_view` reads it on the
    tables as they are then."""
    publish_view(LifecyclePlan(Tables(spark, location)).report, name)
    return read_view(spark, name)
