"""`within_group` against Spark's own window functions.

The rows are made up: one group holds most of them, and there are NULL groups, NULL order values,
repeated order values and exact repeat rows.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from contractlens.operators.sequence import order_part, sort_key, within_group

SCHEMA = StructType([
    StructField("g", StringType()),
    StructField("k", StringType()),
    StructField("t", LongType()),
    StructField("v", LongType()),
])


def made_up_rows(seed: int, n: int) -> list[tuple]:
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        g = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c", None])
        k = rnd.choice([None, "k1", "k2", "k3", "k4", "k5", "k6"])
        t = rnd.choice([None, *range(20)])
        v = rnd.choice([None, *range(-3, 4)])
        rows.append((g, k, t, v))
    rows += rows[:5]
    return rows


def brute_force(df, group, order):
    keys = [sort_key(c) for c in order] + [F.col(c).asc_nulls_last() for c in df.columns]
    w = Window.partitionBy(group).orderBy(*keys)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select(
        *df.columns,
        F.row_number().over(w).cast("long").alias("pos"),
        F.lag("v", 1).over(w).alias("prev_v"),
        F.lag("t", 2).over(w).alias("prev2_t"),
        F.lead("v", 1).over(w).alias("next_v"),
        F.lead("t", 3).over(w).alias("next3_t"),
        F.sum(F.coalesce("v", F.lit(0))).over(running).alias("run_v"),
        F.dense_rank().over(Window.partitionBy(group).orderBy(sort_key(order[0]))).cast("long").alias("rank_k"),
    )


def ordered_step(df, group, order):
    return within_group(
        df, group, order,
        position="pos",
        shifts={"prev_v": ("v", 1), "prev2_t": ("t", 2), "next_v": ("v", -1), "next3_t": ("t", -3)},
        running_sums={"run_v": F.coalesce("v", F.lit(0))},
        dense_rank="rank_k",
    )


def ordered_rows(df):
    return sorted(df.collect(), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("reuse", ["true", "false"])
@pytest.mark.parametrize("seed,n,order", [(1, 300, ["k", "t"]), (2, 40, ["t", "k"]), (3, 400, ["-t", "k"]), (4, 0, ["k"])])
def test_matches_window_functions(spark, seed, n, order, reuse):
    rows = made_up_rows(seed, n)
    df = spark.createDataFrame(rows, SCHEMA)
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got, want = ordered_step(df, "g", order), brute_force(df, "g", order)
        assert got.dtypes == [(c, "bigint" if c.startswith(("pos", "rank")) else t) for c, t in want.dtypes]
        assert ordered_rows(got) == ordered_rows(want)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_large_groups_are_split_and_no_job_runs_early(spark):
    df = spark.createDataFrame(made_up_rows(5, 400), SCHEMA)
    assert df.where("g = 'hot'").select(order_part(df, ["t", "k"])).distinct().count() > 10
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("building", "building the plan")
    try:
        ordered_step(df, "g", ["k", "t"])
        assert not tracker.getJobIdsForGroup("building")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
