"""Plan shape: the reports run as JVM-side operators only - no Python
evaluation, no nested-loop or cartesian joins - and read only the columns
they use."""

from __future__ import annotations

import pytest

from builders import contract, tables, ts
from contractlens.operators import daily as steps
from contractlens.operators import quality
from contractlens.plans import daily, lifecycle, marts, sinks
from contractlens.sources import schemas
from oracle import rows_of_spark

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        lifecycle.contract_lifecycle_report,
        daily.daily_current_contract_report,
        marts.net_partner_growth_monthly,
        marts.evergreen_chain_origin,
    ],
)
def test_no_python_or_nested_loops(spark, sf001, job):
    plan = physical_plan(job(spark, sf001))
    for node in FORBIDDEN:
        assert node not in plan, node


def test_daily_top_contract_is_limited_before_the_shuffle(spark, sf001):
    df = daily.current_contract_per_day(spark, sf001)
    df.count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_contract_history_scan_is_pruned(spark, sf001):
    df = daily.retain_within_grace(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "paymentterms" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_ordered_steps_do_not_multiply_the_scans(spark, sf001):
    assert physical_plan(lifecycle.plan(spark, sf001).report).count("FileScan") <= 30
    assert physical_plan(marts.evergreen_chain_origin(spark, sf001)).count("FileScan") <= 30


def test_refreshed_accounts_are_picked_at_the_scans(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    try:
        report = lifecycle.plan(spark, sf001).report
        scans = [line for line in physical_plan(report.where(report.account_id.isin("a", "b"))).split("\n") if "FileScan" in line]
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    for table, key in (("crm_contract", "accountid"), ("crm_account_hist", "id")):
        found = [s for s in scans if f"/{table}.parquet" in s]
        assert found and all(f"In({key}, [a,b])" in s for s in found), found


def test_bucketed_histories_join_without_a_shuffle(spark, odd, tmp_path):
    plain = rows_of_spark(daily.align_snapshots(spark, odd)), rows_of_spark(daily.resolve_billing_type(spark, odd))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # Small tables must be joined as large ones are.
    try:
        for _ in range(2):  # A second run stores a new version.
            t = sinks.histories_by_account(spark, odd, buckets=4, store=str(tmp_path))
            billing = steps.resolve_billing_type(t.contract_hist, t.account_hist)
            plan = physical_plan(billing)
            assert "SortMergeJoin" in plan and "Exchange" not in plan
            aligned = steps.align_snapshots(t.contract_hist, t.account_hist, t.user_hist)
            assert (rows_of_spark(aligned), rows_of_spark(billing)) == plain
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_day_coverage_counts_without_a_join(spark):
    contracts = [contract("C1", 1), contract("C2", 2), contract("C3", 3, accountid="A2"), contract("C4", 4, accountid=None)]
    known = set(schemas.CONTRACT_HIST.fieldNames())
    t = tables(
        spark,
        contract_hist=[{k: v for k, v in c.items() if k in known} | {"snapshot_ts": ts("2022-01-01")} for c in contracts],
        account_hist=[{"id": i, "snapshot_ts": ts(day)} for i, day in (("A1", "2022-01-01"), ("A1", "2022-01-01"), (None, "2022-01-01"), ("A2", "2022-01-02"))],
    )
    found = quality.same_day_join_coverage(t.contract_hist, t.account_hist)
    assert [tuple(r)[1:] for r in found.collect()] == [(4, 2, 2)]
    assert "Join" not in physical_plan(found)
