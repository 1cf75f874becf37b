"""Steps that hold whole histories deal them out in parts that don't grow with the tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contractlens.operators import history, sizing
from contractlens.sources import schemas
from contractlens.sources.tables import with_snapshot_days


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_PART", 20)


def snapshots(spark, n):
    """Made-up contract snapshots, ten days of each contract."""
    rows = spark.range(n).select(
        F.concat(F.lit("C"), F.floor(F.col("id") / 10)).alias("id"),
        F.expr("timestamp_ntz '2022-01-01 02:00:00' + make_interval(0, 0, 0, int(id % 10))").alias("snapshot_ts"),
        F.expr("if(id % 10 < 5, 'Activated', 'Cancelled')").alias("status"),
    )
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.CONTRACT_HIST if f.name not in rows.columns]
    return with_snapshot_days(rows.select("*", *missing))


def test_status_changes_are_found_in_parts_of_bounded_size(spark, small_parts):
    changes = history.value_changes(snapshots(spark, 600), "id", "status")
    assert changes.count() == 60
    assert changes.rdd.getNumPartitions() == 30



def test_latest_snapshots_are_ranked_in_parts_of_bounded_size(spark, small_parts):
    latest = history.latest_snapshot_state(snapshots(spark, 600), schemas.CONTRACT_HIST.fieldNames())
    assert latest.count() == 60
    assert latest.rdd.getNumPartitions() == 30
