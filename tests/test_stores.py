"""Stored tables: refreshes replace exactly the requested days or accounts and
give the same tables when rerun."""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path

from pyspark.sql import functions as F

from contractlens.operators import sizing
from contractlens.plans import daily, lifecycle, quality, sinks
from contractlens.sources.sinks import has_table, read_table, read_view, replace_partitions, write_table
from contractlens.sources.tables import Tables
from oracle import rows_of_spark


def test_history_ingest_is_distinct_and_rerunnable(spark, odd, tmp_path):
    target = str(tmp_path / "history")
    first = rows_of_spark(sinks.history_partition_ingest(spark, odd, target))
    second = rows_of_spark(sinks.history_partition_ingest(spark, odd, target))
    assert first == second
    t = Tables(spark, odd)
    for name in ["crm_contract_hist", "crm_user_hist"]:
        stored = spark.read.parquet(f"{target}/{name}.parquet")
        raw = t.raw(name)
        assert stored.count() == raw.distinct().count()
        assert "snapshot_date" in stored.columns and "load_date" in stored.columns


def test_day_refresh_replaces_only_requested_days(spark, sf001, tmp_path):
    store = str(tmp_path / "daily")
    full = daily.daily_current_contract_report(spark, sf001)
    sinks.daily_report_day_refresh(spark, sf001, store=store)
    assert rows_of_spark(spark.read.parquet(store).select(*full.columns)) == rows_of_spark(full)

    # A made-up stale partition for a day with no snapshots must end up empty.
    empty_day = dt.date(2023, 1, 1)
    stale = full.limit(3).withColumn("snapshot_date", F.lit(empty_day))
    replace_partitions(stale.checkpoint(), store, "snapshot_date", [empty_day])
    days = [dt.date(2022, 2, 13), dt.date(2022, 2, 15), empty_day]
    got = sinks.daily_report_day_refresh(spark, sf001, days=days, store=store)
    want = full.where(F.col("snapshot_date").isin(days))
    assert rows_of_spark(got) == rows_of_spark(want)
    again = sinks.daily_report_day_refresh(spark, sf001, days=days, store=store)
    assert rows_of_spark(again) == rows_of_spark(want)
    assert rows_of_spark(spark.read.parquet(store).select(*full.columns)) == rows_of_spark(full)


def test_account_refresh_upserts_whole_accounts(spark, sf001, tmp_path):
    store = str(tmp_path / "lifecycle")
    full = lifecycle.contract_lifecycle_report(spark, sf001)
    sinks.lifecycle_account_refresh(spark, sf001, store=store)
    assert rows_of_spark(read_table(spark, store)) == rows_of_spark(full)

    accounts = [r[0] for r in full.select("account_id").distinct().orderBy("account_id").limit(2).collect()]
    accounts.append("made-up-account")
    got = sinks.lifecycle_account_refresh(spark, sf001, accounts=accounts, store=store)
    assert rows_of_spark(got) == rows_of_spark(full.where(F.col("account_id").isin(accounts)))
    assert rows_of_spark(read_table(spark, store)) == rows_of_spark(full)


def test_a_stopped_write_leaves_the_table_as_it_was(spark, tmp_path):
    store = str(tmp_path / "report")
    assert not has_table(spark, store)
    write_table(spark.range(3), store)
    write_table(spark.range(5), store)
    (tmp_path / "report" / "version=00000002" / "_SUCCESS").unlink()  # as if stopped before the job was finished
    assert read_table(spark, store).count() == 3
    write_table(spark.range(7), store)
    assert read_table(spark, store).count() == 7


def test_reports_are_stored_and_rewritten(spark, odd, tmp_path):
    store = str(tmp_path / "daily")
    full = daily.daily_current_contract_report(spark, odd, store=store)
    rows = rows_of_spark(full)
    other_day = dt.date(2023, 1, 1)  # A made-up day that the report does not produce.
    replace_partitions(full.limit(2).withColumn("snapshot_date", F.lit(other_day)).checkpoint(), store, "snapshot_date", [other_day])
    assert rows_of_spark(daily.daily_current_contract_report(spark, odd, store=store)) == rows
    assert spark.read.parquet(store).where(F.col("snapshot_date") == other_day).count() == 2
    quarantine = quality.malformed_date_quarantine(spark, odd, store=str(tmp_path / "dates"))
    assert rows_of_spark(read_table(spark, str(tmp_path / "dates"))) == rows_of_spark(quarantine)


def test_the_report_view_shows_contracts_added_later(spark, odd, tmp_path):
    for table in Path(odd).glob("crm_*.parquet"):
        shutil.copy(table, tmp_path)
    contracts = tmp_path / "crm_contract.parquet"
    held = spark.read.parquet(f"{odd}/crm_contract.parquet")
    contracts.unlink()
    held.coalesce(1).write.parquet(str(contracts))
    view = sinks.lifecycle_report_view(spark, str(tmp_path), "lifecycle_now")
    before = rows_of_spark(view)
    known = view.where("contract_id is not null").first().contract_id
    added = held.where(F.col("id") == known).withColumn("id", F.lit("made-up-contract"))
    added.write.mode("append").parquet(str(contracts))
    now = read_view(spark, "lifecycle_now")
    assert now.where("contract_id = 'made-up-contract'").count() > 0
    assert sum(rows_of_spark(now).values()) > sum(before.values())


def test_sorted_report_is_in_reading_order(spark, odd):
    keys = [(r.snapshot_date, r.created_at) for r in daily.sorted_daily_report(spark, odd).collect()]
    rank = [(d is None, d or dt.date.min, c is None, c or "") for d, c in keys]
    assert rank and rank == sorted(rank, reverse=True)


def test_ingest_writes_in_parts_of_bounded_size(spark, odd, tmp_path, monkeypatch):
    rows = spark.read.parquet(f"{odd}/crm_contract_hist.parquet").count()
    monkeypatch.setattr(sizing, "ROWS_PER_PART", rows // 20)
    sinks.history_partition_ingest(spark, odd, str(tmp_path))
    files = Path(tmp_path, "crm_contract_hist.parquet").rglob("part-*.parquet")
    assert len({f.name.split("-")[1] for f in files}) >= 18
