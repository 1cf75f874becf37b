"""Reruns of the daily report after its inputs changed."""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from contractlens.plans import daily, quality, sinks
from contractlens.sources.tables import Tables
from oracle import rows_of_spark

DAY = dt.date(2022, 3, 10)


@pytest.fixture
def location(spark, odd, tmp_path) -> str:
    """A copy of the tables, so that tests can change them."""
    folder = tmp_path / "tables"
    folder.mkdir()
    for table in Path(odd).glob("crm_*.parquet"):
        shutil.copy(table, folder)
    return str(folder)


def change(spark, location, name, changed):
    """Puts a changed version of a table in its place."""
    path = Path(location, f"{name}.parquet")
    now = path.with_name(f"changed-{name}")
    changed(spark.read.parquet(str(path))).coalesce(1).write.parquet(str(now))
    part = next(now.glob("part-*.parquet"))
    part.replace(path)
    spark.catalog.refreshByPath(str(path))


def rebuilt_days(monkeypatch):
    seen, rebuild = [], daily.refresh_daily_days
    monkeypatch.setattr(daily, "refresh_daily_days", lambda tables, days, store: (seen.append(days), rebuild(tables, days, store)))
    return seen


def test_only_changed_days_are_rebuilt(spark, location, tmp_path, monkeypatch):
    store, seen = str(tmp_path / "report"), rebuilt_days(monkeypatch)

    def run_and_compare():
        found = rows_of_spark(daily.daily_current_contract_report(spark, location, store))
        assert found == rows_of_spark(daily.plan(spark, location).report)
        return found

    first = run_and_compare()
    assert run_and_compare() == first and len(seen) == 1

    on_day = F.to_date("snapshot_ts") == F.lit(DAY)
    change(spark, location, "crm_account_hist", lambda df: df.where(~on_day))  # No partner account is left on that day.
    run_and_compare()
    assert DAY in seen[1] and len(seen[1]) < 6
    assert daily.daily_current_contract_report(spark, location, store).where(F.col("snapshot_date") == DAY).count() == 0

    change(spark, location, "crm_contract_hist", lambda df: df.withColumn("paymentterms", F.when(on_day, "made up").otherwise(F.col("paymentterms"))))
    run_and_compare()
    assert len(seen) == 3 and len(seen[2]) < 6

    change(spark, location, "crm_order", lambda df: df.where("false"))  # Orders name first orders on every day.
    run_and_compare()
    assert len(seen[3]) == len(seen[0])


def test_days_that_left_the_input_are_emptied(spark, location, tmp_path):
    store = str(tmp_path / "report")
    daily.daily_current_contract_report(spark, location, store)
    for name in ("contract", "account", "user", "order", "opportunity"):
        change(spark, location, f"crm_{name}_hist", lambda df: df.where(F.to_date("snapshot_ts") != F.lit(DAY)))
    daily.daily_current_contract_report(spark, location, store)
    assert spark.read.parquet(store).where(F.col("snapshot_date") == DAY).count() == 0


def test_a_day_refresh_is_not_taken_for_a_full_run(spark, location, tmp_path, monkeypatch):
    store, seen = str(tmp_path / "report"), rebuilt_days(monkeypatch)
    daily.daily_current_contract_report(spark, location, store)
    sinks.daily_report_day_refresh(spark, location, [DAY], store)
    daily.daily_current_contract_report(spark, location, store)
    assert DAY in seen[-1] and len(seen[-1]) < 6


def test_typed_snapshots_follow_the_input(spark, location, tmp_path):
    store = str(tmp_path / "typed")
    quality.typed_contract_snapshots(spark, location, store)
    change(spark, location, "crm_contract_hist", lambda df: df.where(F.to_date("snapshot_ts") != F.lit(DAY)))
    found = quality.typed_contract_snapshots(spark, location, store)
    assert found.count() == Tables(spark, location).contract_hist.count()
