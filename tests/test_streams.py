"""Streaming jobs end equal to the batch reports, also when a snapshot day
arrives after later days and files arrive in several micro-batches."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq

import pytest
from pyspark.sql import functions as F

from contractlens.plans import daily, streams
from contractlens.plans.partners_sql import CONTRACT_LOSS_ALERTS_SQL
from contractlens.sources import schemas
from contractlens.sources.sinks import read_batches, write_batch
from contractlens.sources.tables import Tables
from contractlens.streaming import snapshots
from oracle import assert_same_rows, rows_of_spark, rows_of_sql

LATE_DAY = dt.date(2022, 2, 13)
DAYS = [dt.date(2022, 2, 10) + dt.timedelta(days=i) for i in range(8)]


def build_arrivals(source: str, target: str) -> None:
    """Copies the current tables, and writes each history table as one file
    per snapshot day in arrival order, the late day last."""
    os.makedirs(target)
    for name in schemas.CURRENT_TABLES.keys() | {"crm_override"}:
        pq.write_table(pq.read_table(f"{source}/{name}.parquet"), f"{target}/{name}.parquet")
    order = [x for x in DAYS if x != LATE_DAY] + [LATE_DAY]
    for name in schemas.HISTORY_TABLES:
        table = pq.read_table(f"{source}/{name}.parquet")
        day = pc.cast(table["snapshot_ts"], "date32")
        folder = f"{target}/{name}.parquet"
        os.makedirs(folder)
        for i, x in enumerate(order):
            part = table.filter(pc.equal(day, x))
            pq.write_table(part, f"{folder}/part-{i:03d}.parquet")
            time.sleep(0.01)


def test_daily_stream_with_late_day_equals_batch(spark, sf001, tmp_path):
    where = str(tmp_path / "arrivals")
    build_arrivals(sf001, where)
    got = streams.stream_daily_current_contract(spark, where, max_files_per_trigger=6)
    want = daily.daily_current_contract_report(spark, where)
    assert rows_of_spark(got) == rows_of_spark(want)
    assert {r[0] for r in got.select("snapshot_date").distinct().collect()} >= {LATE_DAY}


@pytest.mark.parametrize("source", ["sf001", "odd"])
def test_pending_stream_equals_batch(spark, request, source, tmp_path):
    where = str(tmp_path / "arrivals")
    build_arrivals(request.getfixturevalue(source), where)
    got = streams.stream_pending_orders(spark, where, max_files_per_trigger=5)
    assert rows_of_spark(got) == rows_of_spark(daily.pending_orders_daily(spark, where))


def test_dedupe_stream_keeps_each_row_once_and_resumes(spark, odd, tmp_path):
    where = str(tmp_path / "arrivals")
    build_arrivals(odd, where)
    got = streams.stream_snapshot_dedupe(spark, where, max_files_per_trigger=3)
    raw = spark.read.parquet(f"{where}/crm_contract_hist.parquet")
    assert rows_of_spark(got) == rows_of_spark(raw.distinct())
    again = streams.stream_snapshot_dedupe(spark, where, max_files_per_trigger=3)
    assert rows_of_spark(again) == rows_of_spark(raw.distinct())


def test_streams_keep_rows_that_repeat(spark, odd):
    """Also where each history table is a single file."""
    assert rows_of_spark(streams.stream_pending_orders(spark, odd)) == rows_of_spark(daily.pending_orders_daily(spark, odd))
    assert rows_of_spark(streams.stream_daily_current_contract(spark, odd)) == rows_of_spark(daily.plan(spark, odd).report)


def test_a_replayed_batch_takes_the_place_of_its_first_attempt(spark, tmp_path):
    log, rows = str(tmp_path / "log"), spark.range(4)
    assert read_batches(spark, log, rows.schema).count() == 0
    write_batch(rows, log, 0)
    write_batch(rows.limit(1), log, 1)
    (tmp_path / "log" / "batch=1" / "version=00000001" / "_SUCCESS").unlink()  # as if stopped while writing
    assert read_batches(spark, log, rows.schema).count() == 4
    for _ in range(2):  # replayed, and replayed again after a stop that came before the stream's own commit
        write_batch(rows, log, 1)
        assert read_batches(spark, log, rows.schema).count() == 8


@pytest.mark.parametrize("source", ["sf001", "odd"])
def test_loss_alerts_in_any_order_of_arrival(spark, request, source, tmp_path):
    location = request.getfixturevalue(source)
    assert_same_rows(streams.stream_contract_loss_alerts(spark, location), location, CONTRACT_LOSS_ALERTS_SQL)
    where = str(tmp_path / "arrivals")
    build_arrivals(location, where)
    got = rows_of_spark(streams.stream_contract_loss_alerts(spark, where, max_files_per_trigger=3))
    shutil.copytree(where, tmp_path / "whole")
    for table in schemas.HISTORY_TABLES:
        merged = pq.read_table(f"{where}/{table}.parquet")
        shutil.rmtree(tmp_path / "whole" / f"{table}.parquet")
        pq.write_table(merged, tmp_path / "whole" / f"{table}.parquet")
    assert got == rows_of_sql(str(tmp_path / "whole"), CONTRACT_LOSS_ALERTS_SQL)[1]

    # Batch by batch, each lost contract was put into the outbox once; a restart adds none.
    lost = {row[0] for row in got}
    for _ in range(2):
        outbox = streams.alert_outbox(spark, where).collect()
        assert len(outbox) == len(lost) and {r.contract_id for r in outbox} == lost
        assert streams.alert_outbox(spark, where, after_batch=max((r.batch_id for r in outbox), default=0)).count() == 0
        streams.stream_contract_loss_alerts(spark, where)


def test_a_replayed_batch_repeats_no_alert(spark, sf001, monkeypatch):
    """The stream is made up to stop after it stored a batch, before it noted that."""
    work = {}
    monkeypatch.setattr(streams, "run_to_end", lambda stream, keep, *_: work.update(keep=keep))
    monkeypatch.setattr(streams, "arrival_stream", lambda *_: None)
    monkeypatch.setattr(streams, "store_root", lambda *_: f"{streams.shared_dir(spark)}/replayed")
    streams.stream_contract_loss_alerts(spark, sf001)
    snapshots = streams.Tables(spark, sf001).raw("crm_contract_hist")
    batch = snapshots.select(F.struct("*").alias("crm_contract_hist"))
    early = F.col("crm_contract_hist.snapshot_ts") < "2022-03-01"
    for number, rows in ((0, batch.where(early)), (1, batch.where(~early)), (1, batch.where(~early))):
        work["keep"](rows, number)
    outbox = [r.contract_id for r in streams.alert_outbox(spark, sf001).collect()]
    assert 0 < len(outbox) == len(set(outbox)) == len(rows_of_sql(sf001, CONTRACT_LOSS_ALERTS_SQL)[1])


@pytest.fixture
def arriving(spark, odd, monkeypatch):
    """Contract snapshots as a stream hands them over, and the plans they are stored by."""
    plans, name = [], "crm_contract_hist"

    def note(df, *rest):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write_batch(df, *rest)

    monkeypatch.setattr(snapshots, "write_batch", note)
    rows = Tables(spark, odd).raw(name)
    return rows, rows.select(F.lit(name).alias("table_name"), F.to_date("snapshot_ts").alias("snapshot_date"), F.struct("*").alias(name)), plans


def test_arrivals_are_stored_without_moving_them(spark, arriving, tmp_path):
    rows, batch, plans = arriving
    arrivals = snapshots.Arrivals(spark, str(tmp_path), ["crm_contract_hist"])
    arrivals.add(batch, 0)
    assert "Exchange" not in plans[0] and "Rebalance" not in plans[0]
    assert rows_of_spark(arrivals.rows("crm_contract_hist").select(*rows.columns)) == rows_of_spark(rows)


def test_distinct_arrivals_are_moved_once(spark, arriving, tmp_path):
    rows, batch, plans = arriving
    arrivals = snapshots.Arrivals(spark, str(tmp_path), ["crm_contract_hist"])
    arrivals.add_new(batch.where("snapshot_date < '2022-02-13'"), 0)
    arrivals.add_new(batch, 1)
    assert [plan.count("Exchange") for plan in plans] == [1, 1]
    assert rows_of_spark(arrivals.rows("crm_contract_hist").select(*rows.columns)) == rows_of_spark(rows.distinct())
