"""Hand-worked lifecycle cases: each states an input in a few rows and the
labels the report must give. Ids, names and dates are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import USERS, account, contract, d, tables, ts
from contractlens.plans.lifecycle import LifecyclePlan


def report(spark, contracts, accounts=None, **more):
    t = tables(spark, contract=contracts, account=accounts or [account()], user=USERS, **more)
    rows = LifecyclePlan(t).report.collect()
    return rows


def by_contract(rows):
    out = {}
    for r in rows:
        out.setdefault(r.contract_id, []).append(r)
    return out


def flags(rows, cid):
    (r,) = by_contract(rows)[cid]
    return r.is_net_new, r.is_churn


def test_single_contract_is_net_new(spark):
    rows = report(spark, [contract("C1", 1, startdate="2021-03-01")])
    assert flags(rows, "C1") == (True, False)


@pytest.mark.parametrize("start, expected", [("2022-03-30", False), ("2022-03-31", True)])
def test_reactivation_needs_ninety_days(spark, start, expected):
    rows = report(spark, [
        contract("C1", 1, startdate="2021-01-01", enddate="2021-12-31"),
        contract("C2", 2, startdate=start),
    ])
    assert flags(rows, "C2")[0] is expected


@pytest.mark.parametrize("sub, expected", [(None, False), ("Migration", True), ("2-Tier Parent Switch", False)])
def test_reactivation_by_sub_status(spark, sub, expected):
    rows = report(spark, [
        contract("C1", 1, startdate="2021-01-01", enddate="2021-12-31"),
        contract("C2", 2, startdate="2022-03-31", sub_status=sub),
    ])
    assert flags(rows, "C2")[0] is expected


@pytest.mark.parametrize("sub", ["Migration", None])
def test_first_contract_migration_or_null_is_not_net_new(spark, sub):
    rows = report(spark, [contract("C1", 1, sub_status=sub)])
    assert flags(rows, "C1")[0] is False


@pytest.mark.parametrize(
    "cancelled, expected",
    [("2021-03-28", (False, False)), ("2021-04-01", (True, True)), ("2022-03-28", (True, True))],
)
def test_cancellation_in_start_month(spark, cancelled, expected):
    rows = report(spark, [contract(
        "C1", 1, status="Cancelled", sub_status="Termination", startdate="2021-03-05",
        date_of_cancellation=cancelled,
    )])
    assert flags(rows, "C1") == expected


@pytest.mark.parametrize("sub, churn", [("", True), ("Non-renewal", True), ("Termination", False), (None, False)])
def test_expiry_churn_reasons(spark, sub, churn):
    rows = report(spark, [contract(
        "C1", 1, status="Expired", sub_status=sub, startdate="2021-01-01", enddate="2021-12-31",
    )])
    assert flags(rows, "C1")[1] is churn


def test_converted_contract_and_successor_are_both_net_new(spark):
    rows = report(spark, [
        contract("C1", 1, sub_status="Converted to Evergreen", startdate="2021-01-01", enddate="2021-12-31"),
        contract("C2", 2, startdate="2022-01-01"),
    ])
    got = by_contract(rows)
    assert flags(rows, "C1")[0] and flags(rows, "C2")[0]
    assert got["C1"][0].effective_start == got["C2"][0].effective_start == d("2021-01-01")


def test_successor_restated_but_rules_use_own_start(spark):
    rows = report(spark, [
        contract("C1", 1, sub_status="Converted to Evergreen", startdate="2021-01-01", enddate="2021-12-31"),
        contract("C2", 2, startdate="2022-01-05", status="Cancelled", sub_status="Termination",
                 date_of_cancellation="2022-01-20"),
    ])
    (r,) = by_contract(rows)["C2"]
    assert r.effective_start == d("2021-01-01")
    assert (r.is_net_new, r.is_churn) == (False, False)


def test_gap_skips_back_over_converted_contract(spark):
    rows = report(spark, [
        contract("C1", 1, startdate="2020-01-01", enddate="2020-12-31"),
        contract("C2", 2, sub_status="Converted to Evergreen", startdate="2021-06-01", enddate="2022-05-31"),
        contract("C3", 3, startdate="2021-09-01"),
    ])
    (r,) = by_contract(rows)["C3"]
    assert r.is_net_new and r.effective_start == d("2021-06-01")


def test_contracts_ended_before_cutoff_are_not_reported(spark):
    rows = report(spark, [
        contract("C1", 1, startdate="2019-07-01", enddate="2020-06-30"),
        contract("C2", 2, startdate="2020-07-01"),
    ])
    assert set(by_contract(rows)) == {"C2"}
    assert flags(rows, "C2")[0] is True


def test_hidden_rows_still_use_up_ranks(spark):
    rows = report(spark, [
        contract("C1", 1, mspbillingtype="Other", startdate="2021-01-01", enddate="2021-12-31"),
        contract("C2", 2, startdate="2022-01-01"),
    ])
    assert set(by_contract(rows)) == {"C2"}
    assert flags(rows, "C2")[0] is False


def _won_deal(**kw):
    row = {"id": "P1", "accountid": "A1", "ownerid": "U2", "name": "Deal 1", "type": "New Business",
           "stagename": "Closed Won", "closedate": "2021-05-01", "po": None}
    row.update(kw)
    return row


def _order(**kw):
    row = {"id": "O1", "accountid": "A1", "contract_id": None, "opportunityid": "P1", "status": "Activated",
           "type": "New", "activateddate": "2021-05-02T09:00:00.000+0000", "effectivedate": "2021-06-01"}
    row.update(kw)
    return row


def test_contractless_order_is_net_new_alone(spark):
    rows = report(spark, [], opportunity=[_won_deal()], order=[_order()])
    (r,) = rows
    assert r.contract_id is None and r.order_id == "O1"
    assert r.is_net_new and r.effective_start == d("2021-05-02")


def test_contractless_order_is_not_net_new_after_a_contract(spark):
    rows = report(spark, [contract("C1", 1)], opportunity=[_won_deal()], order=[_order()])
    (r,) = [x for x in rows if x.contract_id is None]
    assert r.is_net_new is False


def test_two_first_orders_on_one_day_repeat_the_contract(spark):
    orders = [
        _order(id="O1", contract_id="C1", activateddate="2021-03-01"),
        _order(id="O2", contract_id="C1", activateddate="2021-03-01"),
    ]
    rows = report(spark, [contract("C1", 1, startdate="2021-03-01")], order=orders)
    got = by_contract(rows)["C1"]
    assert sorted(r.order_id for r in got) == ["O1", "O2"]
    assert all(r.is_net_new for r in got)


@pytest.mark.parametrize(
    "name, stage, expected",
    [("Deal 1", "Closed Won", "2021-03-20"), ("Evergreen Migration 1", "Closed Won", "2021-04-01"),
     ("Deal 1", "Negotiation", "2021-04-01")],
)
def test_effective_start_from_deal(spark, name, stage, expected):
    rows = report(
        spark, [contract("C1", 1, startdate="2021-04-01", sbqq__opportunity="P1")],
        opportunity=[_won_deal(name=name, stagename=stage, closedate="2021-03-20")],
    )
    assert by_contract(rows)["C1"][0].effective_start == d(expected)


def _snapshot(day: str, **kw) -> dict:
    row = {"id": "A1", "snapshot_ts": ts(day, 3), "load_ts": ts(day, 2), "name": "Partner A1", "parentid": "",
           "ownerid": "U1", "partner_type": "MSP", "mspbillingtype": "Usage", "msp_type": "",
           "dynamicusage_tier": "", "partner_tier1": "Gold", "geo": None}
    row.update(kw)
    return row


def test_missing_geo_filled_from_next_row_only(spark):
    starts = ["2021-01-01", "2021-02-01", "2021-03-01"]
    hist = [_snapshot(starts[0]), _snapshot(starts[1]), _snapshot(starts[2], geo="EMEA")]
    rows = report(spark, [contract(f"C{i}", i, startdate=s) for i, s in enumerate(starts, 1)], account_hist=hist)
    got = {r.contract_id: r.geo for r in rows}
    assert got == {"C1": None, "C2": "EMEA", "C3": "EMEA"}


def test_child_partner_takes_first_usage_tier(spark):
    hist = [_snapshot("2020-06-01", msp_type="Strategic Child", dynamicusage_tier="Gold")]
    rows = report(spark, [contract("C1", 1)], account_hist=hist)
    (r,) = rows
    assert (r.partner_tier, r.account_class, r.partner_subtype) == ("Gold", "Strategic", "Strategic Child")


def test_child_partner_without_usage_tier_is_registered(spark):
    hist = [_snapshot("2021-01-01", msp_type="Non-Strategic Child", dynamicusage_tier="")]
    rows = report(spark, [contract("C1", 1, startdate="2021-01-01")], account_hist=hist)
    (r,) = rows
    assert (r.partner_tier, r.account_class) == ("Registered", "Direct")


@pytest.mark.parametrize("listed, expected", [(True, "Strategic"), (False, "Direct")])
def test_class_from_strategic_parent_list(spark, listed, expected):
    overrides = [{"override_kind": "strategic_parent", "record_id": "A0"}] if listed else []
    rows = report(
        spark, [contract("C1", 1)], accounts=[account(parentid="A0"), account("A0", parentid="")],
        override=overrides,
    )
    (r,) = rows
    assert r.account_class == expected and r.parent_name == "Partner A0"


def test_forced_contract_is_net_new(spark):
    rows = report(
        spark,
        [contract("C1", 1, startdate="2021-01-01", enddate="2021-12-31"), contract("C2", 2, startdate="2022-03-30")],
        override=[{"override_kind": "force_net_new", "record_id": "C2"}],
    )
    assert flags(rows, "C2")[0] is True


def test_invalid_correction_rows_are_not_used(spark):
    dup = {"override_kind": "force_net_new", "record_id": "C2"}
    rows = report(
        spark,
        [contract("C1", 1, startdate="2021-01-01", enddate="2021-12-31"), contract("C2", 2, startdate="2022-03-30")],
        override=[dup, dict(dup, comment="again")],
    )
    assert flags(rows, "C2")[0] is False


def test_effective_start_correction_applies_to_reported_start_only(spark):
    fix = {"override_kind": "effective_start", "record_id": "A1", "override_date": dt.date(2022, 6, 20)}
    rows = report(spark, [contract("C1", 1, startdate="2021-03-01")], override=[fix])
    (r,) = rows
    assert r.effective_start == dt.date(2022, 6, 20) and r.is_net_new


def test_flags_never_null_and_input_order_irrelevant(spark):
    cs = [contract(f"C{i}", i, startdate=f"2021-0{i}-01", sub_status=s)
          for i, s in enumerate([None, "", "Migration", "Renewed"], 1)]
    a = report(spark, cs)
    b = report(spark, list(reversed(cs)))
    assert all(r.is_net_new is not None and r.is_churn is not None and r.account_class for r in a)
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
