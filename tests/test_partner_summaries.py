"""Retention, renewal and concentration jobs agree with their SQL statement, and
the jobs that compare reports with hand-worked cases."""

import pytest

import builders as b
from contractlens.operators import partners as pt
from contractlens.plans import partners
from contractlens.plans import partners_sql as psql
from contractlens.plans.lifecycle import LifecyclePlan
from contractlens.sources.tables import Tables
from oracle import assert_same_rows

CASES = {
    "contract_renewal_rate_monthly": (partners.contract_renewal_rate_monthly, psql.CONTRACT_RENEWAL_RATE_MONTHLY_SQL),
    "partner_retention_cohorts": (partners.partner_retention_cohorts, psql.PARTNER_RETENTION_COHORTS_SQL),
    "partner_concentration_daily": (partners.partner_concentration_daily, psql.PARTNER_CONCENTRATION_DAILY_SQL),
    "renewals_due_daily": (partners.renewals_due_daily, psql.RENEWALS_DUE_DAILY_SQL),
    "order_to_contract_lag": (partners.order_to_contract_lag, psql.ORDER_TO_CONTRACT_LAG_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_sql(spark, request, name, where):
    location = request.getfixturevalue(where)
    job, statement = CASES[name]
    views = {"lifecycle_report": LifecyclePlan(Tables(spark, location)).report} if "lifecycle_report" in statement else {}
    assert_same_rows(job(spark, location), location, statement, **views)


def snapshot(contract: dict, day: str, **kw) -> dict:
    row = {k: v for k, v in contract.items() if k != "sbqq__opportunity"}
    return {**row, "snapshot_ts": b.ts(day, 3), "load_ts": b.ts(day, 2), "test_account": "false", **kw}


def test_restatements_name_both_months(spark):
    """C1 was live on the earlier day and has churned since; C2 has not changed; C3
    is newer than the earlier day."""
    ended = b.contract("C1", 1, status="Cancelled", sub_status="Termination", date_of_cancellation="2022-03-10")
    same = b.contract("C2", 2, accountid="A2")
    newer = b.contract("C3", 3, accountid="A3", startdate="2022-02-05")
    t = b.tables(spark, account=[b.account(a) for a in ("A1", "A2", "A3")], user=b.USERS, contract=[ended, same, newer], contract_hist=[
        snapshot(b.contract("C1", 1), "2022-01-01"), snapshot(same, "2022-01-01"), snapshot(newer, "2022-02-06"),
    ])
    earlier = b.tables(spark, account=[b.account(a) for a in ("A1", "A2", "A3")], user=b.USERS)
    earlier.__dict__["contract"] = pt.contracts_on_day(t.contract, t.contract_hist, b.d("2022-01-01"))
    rows = pt.lifecycle_restatements(LifecyclePlan(t).report, LifecyclePlan(earlier).report).collect()
    jan, feb, mar = b.d("2021-01-01"), b.d("2022-02-01"), b.d("2022-03-01")
    assert sorted(map(tuple, rows)) == [("C1", "A1", jan, jan, None, mar), ("C3", "A3", None, feb, None, None)]


def test_mismatches_name_the_step_that_lost_the_account(spark):
    """A1 is in both reports. A2's contract is gone from the current table, A3's has
    no snapshot, A4's snapshot is of a test account, A5's current contract is billed otherwise."""
    day = "2022-03-01"
    of = {a: b.contract(f"C{a[1]}", int(a[1]), accountid=a) for a in ("A1", "A2", "A3", "A4", "A5")}
    accounts = [
        {"id": a, "name": a, "ownerid": "U1", "partner_type": "MSP", "snapshot_ts": b.ts(day, 3), "load_ts": b.ts(day, 2)} for a in of
    ]
    t = b.tables(
        spark, account=[b.account(a) for a in of], user=b.USERS, account_hist=accounts,
        contract=[of["A1"], of["A3"], of["A4"], {**of["A5"], "mspbillingtype": "Other"}],
        contract_hist=[snapshot(of[a], day) for a in ("A1", "A2", "A5")] + [snapshot(of["A4"], day, test_account="true")],
    )
    got = sorted(map(tuple, partners.mismatch_reasons(t, b.d(day)).collect()))
    assert got == [
        ("A2", True, False, "crm_contract"), ("A3", False, True, "crm_contract_hist"),
        ("A4", False, True, "eligible_contract_snapshots"), ("A5", True, False, "billable_partner_rows"),
    ]
