"""Hand-worked daily report cases. Unless a case says otherwise both clocks
read 2022-03-15 02:00, the account is a partner, and contracts are activated,
not test, sub-status '', created and started in 2021 and end 2022-12-31.
Ids, names and dates are made up."""

from __future__ import annotations

import pytest

from builders import USERS, account, d, tables, ts
from contractlens.plans.daily import DailyPlan

DAY = "2022-03-15"


def snap(cid: str, no: int, day: str = DAY, load_day: str | None = None, **kw) -> dict:
    row = {
        "id": cid, "snapshot_ts": ts(day, 2), "load_ts": ts(load_day or day, 2), "accountid": "A1",
        "name": f"Contract {no:08d}", "status": "Activated", "sub_status": "", "mspbillingtype": "",
        "startdate": "2021-01-01", "enddate": "2022-12-31", "date_of_cancellation": "",
        "createddate": "2021-01-01T08:00:00.000+0000", "currencyisocode": "USD",
        "paymentmethod": "Card", "paymentterms": "Net 30", "test_account": "false",
    }
    row.update(kw)
    return row


def acct_snap(day: str = DAY, **kw) -> dict:
    row = {"id": "A1", "snapshot_ts": ts(day, 2), "load_ts": ts(day, 2), "name": "Partner A1", "parentid": "",
           "ownerid": "U1", "partner_type": "MSP", "mspbillingtype": "Usage", "msp_type": "Direct",
           "dynamicusage_tier": "Gold", "partner_tier1": "Gold", "geo": "AMER"}
    row.update(kw)
    return row


def user_snap(day: str = DAY) -> dict:
    return {"id": "U1", "snapshot_ts": ts(day, 2), "load_ts": ts(day, 2), "name": "Owner One"}


def run(spark, contract_hist, days=(DAY,), account_hist=None, **more):
    t = tables(
        spark, contract_hist=contract_hist,
        account_hist=account_hist if account_hist is not None else [acct_snap(x) for x in days],
        user_hist=[user_snap(x) for x in days], account=[account()], user=USERS, **more,
    )
    return DailyPlan(t).report.collect()


def winners(rows):
    return sorted((str(r.snapshot_date), r.contract_id) for r in rows if r.contract_id is not None)


def test_latest_end_wins(spark):
    assert winners(run(spark, [snap("C1", 1), snap("C2", 2, enddate="2022-06-30")])) == [(DAY, "C1")]


def test_equal_ends_highest_number_wins(spark):
    assert winners(run(spark, [snap("C1", 1), snap("C2", 2)])) == [(DAY, "C2")]


def test_open_ended_contract_beats_dated_ones(spark):
    assert winners(run(spark, [snap("C1", 1, enddate=""), snap("C2", 2)])) == [(DAY, "C1")]


def test_future_start_does_not_replace_live_contract(spark):
    assert winners(run(spark, [snap("C1", 1), snap("C2", 2, startdate="2022-04-01")])) == [(DAY, "C1")]


def test_future_open_ended_contract_displaces_live_one(spark):
    rows = run(spark, [snap("C1", 1), snap("C2", 2, startdate="2022-04-01", enddate="")])
    assert winners(rows) == [(DAY, "C2")]


def test_backfilled_contract_is_ignored(spark):
    rows = run(spark, [snap("C1", 1), snap("C2", 2, createddate="2022-03-20T08:00:00.000+0000")])
    assert winners(rows) == [(DAY, "C1")]


@pytest.mark.parametrize("cancelled, kept", [("2022-01-16", True), ("2022-01-15", False)])
def test_cancelled_contract_kept_for_two_months(spark, cancelled, kept):
    rows = run(spark, [snap("C1", 1, status="Cancelled", date_of_cancellation=cancelled)])
    assert winners(rows) == ([(DAY, "C1")] if kept else [])


def test_latest_end_is_per_status_but_rank_is_not(spark):
    rows = run(spark, [snap("C1", 1), snap("C2", 2, status="Cancelled", date_of_cancellation="2022-03-01")])
    assert winners(rows) == [(DAY, "C2")]


def test_null_sub_status_gives_no_row(spark):
    assert winners(run(spark, [snap("C1", 1, sub_status=None)])) == []


def test_dropped_test_contract_still_eliminates_siblings(spark):
    rows = run(spark, [snap("C1", 1), snap("C2", 2, test_account="true", enddate="2023-06-30")])
    assert winners(rows) == []


@pytest.mark.parametrize("end, expected", [("2022-09-30", [(DAY, "C1")]), ("2022-10-01", [])])
def test_end_date_correction_replaces_group_maximum(spark, end, expected):
    fix = {"override_kind": "end_date", "record_id": "A1", "override_date": d("2022-09-30")}
    rows = run(spark, [snap("C1", 1, enddate=end), snap("C2", 2, enddate="2022-12-31")], override=[fix])
    assert winners(rows) == expected


def _pending_inputs(effective: str, day: str = DAY):
    order = {"id": "O1", "snapshot_ts": ts(day, 2), "load_ts": ts(day, 2), "accountid": "A1",
             "opportunityid": "P1", "status": "Activated", "effectivedate": effective,
             "currencyisocode": "EUR", "payment_method": "Wire", "sbqq__paymentterm": "Net 60",
             "msp_billing_type": ""}
    deal = {"id": "P1", "snapshot_ts": ts(day, 2), "load_ts": ts(day, 2), "accountid": "A1",
            "type": "New Business", "stagename": "Closed Won", "closedate": "2022-03-01"}
    return {"order_hist": [order], "opportunity_hist": [deal]}


@pytest.mark.parametrize("effective, n", [("2022-03-16", 1), ("2022-03-15", 0)])
def test_pending_order_until_it_takes_effect(spark, effective, n):
    rows = run(spark, [], **_pending_inputs(effective))
    pending = [r for r in rows if r.contract_id is None]
    assert len(pending) == n
    if n:
        (r,) = pending
        assert (r.order_id, r.billing_type, r.contract_rank, r.owner_name) == ("O1", "Usage", 1, "Owner One")


def test_pending_order_and_live_contract_on_same_day(spark):
    rows = run(spark, [snap("C1", 1)], **_pending_inputs("2022-03-16"))
    assert len([r for r in rows if r.account_id == "A1" and str(r.snapshot_date) == DAY]) == 2


def test_no_account_snapshot_gives_no_row(spark):
    assert winners(run(spark, [snap("C1", 1)], account_hist=[])) == []


def test_ranking_is_per_load_day(spark):
    hist = [snap("C1", 1, day="2022-03-14"), snap("C2", 2, day="2022-03-15", load_day="2022-03-14")]
    rows = run(spark, hist, days=("2022-03-14", "2022-03-15"))
    assert winners(rows) == [("2022-03-15", "C2")]


def test_billing_type_falls_back_to_account(spark):
    (r,) = run(spark, [snap("C1", 1, mspbillingtype="")])
    assert r.billing_type == "Usage"
    (r,) = run(spark, [snap("C1", 1, mspbillingtype="Upfront")])
    assert r.billing_type == "Upfront"
