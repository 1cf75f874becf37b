"""The steps that lead to the lifecycle report, one by one, on hand-worked tables. All
ids, names and dates are made up."""

from __future__ import annotations

import pytest

from builders import USERS, account, contract, d, tables, ts
from contractlens.plans.lifecycle import LifecyclePlan


def deal(did: str, **kw) -> dict:
    return {"id": did, "accountid": "A1", "ownerid": "U2", "name": f"Deal {did}", "type": "New Business", "stagename": "Closed Won",
            "closedate": "2021-05-01", "po": None} | kw


def order(oid: str, **kw) -> dict:
    return {"id": oid, "accountid": "A1", "contract_id": None, "opportunityid": "P1", "status": "Activated", "type": "New",
            "activateddate": "2021-05-02T09:00:00.000+0000", "effectivedate": "2021-06-01"} | kw


def snapshot(day: str, **kw) -> dict:
    return {"id": "A1", "snapshot_ts": ts(day, 3), "load_ts": ts(day, 2), "name": "Partner A1", "parentid": "", "ownerid": "U1", "partner_type": "MSP",
            "mspbillingtype": "Usage", "msp_type": "", "dynamicusage_tier": "", "partner_tier1": "Gold", "geo": "EMEA"} | kw


def rows(df, *columns) -> set[tuple]:
    found = df.select(*columns).collect()
    assert len(found) == len(set(found))
    return set(map(tuple, found))


def test_dates_of_a_contract(spark):
    contracts = [
        contract("won", 1, startdate="2021-04-01", sbqq__opportunity="P1", enddate="2022-03-31"),
        contract("won-without-close", 2, startdate="2021-04-01", sbqq__opportunity="P2"),
        contract("migrated", 3, startdate="2021-04-01", sbqq__opportunity="P3"),
        contract("migrated-without-start", 4, startdate="", sbqq__opportunity="P3"),
        contract("migrated-in-lower-case", 5, startdate="2021-04-01", sbqq__opportunity="P4"),
        contract("open-deal", 6, startdate="2021-04-01", sbqq__opportunity="P5"),
        contract("no-deal", 7, startdate="", enddate="2022-01-01", date_of_cancellation="2021-08-01"),
        contract("unknown-deal", 8, startdate="2021-13-01", sbqq__opportunity="gone"),
    ]
    deals = [deal("P1"), deal("P2", closedate=""), deal("P3", name="x Evergreen Migration y"), deal("P4", name="evergreen migration"), deal("P5", stagename="Quote")]
    found = LifecyclePlan(tables(spark, contract=contracts, opportunity=deals)).effective_dates
    close, start = d("2021-05-01"), d("2021-04-01")
    assert rows(found, "contract_id", "opportunity_id", "effective_start", "contract_start", "contract_end") == {
        ("won", "P1", close, start, d("2022-03-31")),
        ("won-without-close", "P2", start, start, None),
        ("migrated", "P3", start, start, None),
        ("migrated-without-start", "P3", close, None, None),
        ("migrated-in-lower-case", "P4", close, start, None),
        ("open-deal", "P5", start, start, None),
        ("no-deal", None, None, None, d("2021-08-01")),
        ("unknown-deal", None, None, None, None),
    }


def test_which_contracts_are_reported(spark):
    contracts = [
        contract("plain", 1), contract("no-account", 2, accountid="gone"), contract("test-account", 3, accountid="T"),
        contract("unsure-account", 4, accountid="N"), contract("usage-order", 5, sbqq__opportunity="P1"),
        contract("other-order", 6, sbqq__opportunity="P2"), contract("last-day", 7, enddate="2020-07-01"),
        contract("day-before", 8, enddate="2020-06-30"), contract("cancelled-before", 9, enddate="2022-01-01", date_of_cancellation="2020-06-30"),
    ]
    t = tables(spark, contract=contracts, opportunity=[deal("P1", po="Monthly USAGE bill"), deal("P2", po="PO 17")],
               account=[account(), account("T", test_account=True), account("N", test_account=None)])
    assert rows(LifecyclePlan(t).reportable, "contract_id") == {
        (c,) for c in ("plain", "no-account", "unsure-account", "other-order", "last-day")
    }


def test_names_and_first_orders_of_contracts(spark):
    contracts = [
        contract("C1", 12, sbqq__opportunity="P1"), contract("C2", 34, accountid="A2", name="short"), contract("C3", 56, accountid="gone"),
    ]
    orders = [
        order("O1", contract_id="C1", activateddate="2021-03-02"), order("O2", contract_id="C1", activateddate="2021-03-01"),
        order("O3", contract_id="C1", activateddate="2021-03-01T23:00:00.000+0000"), order("O4", contract_id="C1", activateddate="2021-01-01", type="Renewal"),
        order("O5", contract_id="C2", accountid="A2", activateddate="2021-03-01"),
    ]
    accounts = [account(parentid="A0"), account("A2", parentid="", ownerid="left", partner_type="Reseller")]
    t = tables(spark, contract=contracts, opportunity=[deal("P1")], account=accounts, user=USERS, order=orders)
    assert rows(LifecyclePlan(t).enriched, "contract_id", "contract_no", "parent_id", "partner_type", "order_id", "account_owner_name", "opportunity_owner_name") == {
        ("C1", "00000012", "A0", "MSP", "O2", "Owner One", "Owner Two"),
        ("C1", "00000012", "A0", "MSP", "O3", "Owner One", "Owner Two"),
        ("C2", "short", None, "Reseller", None, None, None),
        ("C3", "00000056", None, None, None, None, None),
    }


@pytest.mark.parametrize("deals, orders, accounts, found", [
    ({}, {}, {}, True),
    ({"type": "Renewal"}, {}, {}, False),
    ({"stagename": "Closed Won-Finance"}, {}, {}, True),
    ({"stagename": "Closed Lost"}, {}, {}, False),
    ({}, {"status": "Draft"}, {}, False),
    ({}, {"contract_id": ""}, {}, True),
    ({}, {"contract_id": "C1"}, {}, False),
    ({}, {"effectivedate": "2021-05-01"}, {}, False),
    ({"closedate": "2021-01-01"}, {"effectivedate": "2021-01-31"}, {}, False),
    ({"closedate": "2021-01-01"}, {"effectivedate": "2021-02-01"}, {}, True),
    ({}, {"effectivedate": "TBD"}, {}, False),
    ({}, {}, {"partner_type": "Reseller"}, False),
])
def test_won_orders_without_a_contract(spark, deals, orders, accounts, found):
    t = tables(spark, opportunity=[deal("P1", **deals)], order=[order("O1", **orders)], account=[account(mspbillingtype="", **accounts)], user=USERS)
    expected = {("A1", "P1", "O1", None, None, None, d("2021-05-02"), "Owner One", "Owner Two")} if found else set()
    columns = ["account_id", "opportunity_id", "order_id", "contract_id", "billing_type", "contract_end", "effective_start"]
    assert rows(LifecyclePlan(t).uncontracted, *columns, "account_owner_name", "opportunity_owner_name") == expected


def test_previous_rows_of_an_account(spark):
    contracts = [
        contract("C1", 1, sub_status="Renewed", startdate="2021-01-01", enddate="2021-06-30"),
        contract("C2", 2, sub_status="Converted to Evergreen", startdate="2021-07-01", enddate="2021-12-31"),
        contract("C3", 3, startdate="2021-10-01", enddate="2022-12-31"),
        contract("B1", 4, accountid="A2", startdate="2021-02-01"),
    ]
    t = tables(spark, contract=contracts, account=[account(), account("A2")], user=USERS, opportunity=[deal("P1")], order=[order("O1")])
    plan = LifecyclePlan(t)
    assert rows(plan.base, "contract_id", "order_id", "previous_sub_status") == {
        ("C1", None, None), ("C2", None, "Renewed"), ("C3", None, "Converted to Evergreen"), ("B1", None, None), (None, "O1", None),
    }
    assert rows(plan.sequenced, "contract_id", "contract_rank", "previous_effective_start", "previous_end") == {
        ("C1", 1, None, None), ("C2", 2, d("2021-01-01"), d("2021-06-30")), ("C3", 3, d("2021-07-01"), d("2021-06-30")),
        ("B1", 1, None, None), (None, 4, d("2021-10-01"), d("2022-12-31")),
    }


def test_partner_attributes_of_the_day(spark):
    history = [
        snapshot("2021-01-01", msp_type="Direct", partner_tier1="Silver", load_ts=ts("2021-01-02", 2)),
        snapshot("2021-01-02", msp_type="Legacy", geo="APAC", load_ts=ts("2021-01-03", 2)),
        snapshot("2021-03-01", msp_type="Strategic Child", dynamicusage_tier="Bronze"),
        snapshot("2021-03-02", msp_type="Direct", dynamicusage_tier="Gold"),
        snapshot("2021-01-02", id="A2", msp_type="Direct", partner_tier1="Platinum"),
    ]
    contracts = [contract("C1", 1, startdate="2021-01-02"), contract("C2", 2, accountid="A2", startdate="2021-01-02"), contract("C3", 3, accountid="A2", startdate="2021-01-09")]
    plan = LifecyclePlan(tables(spark, contract=contracts, account=[account(), account("A2")], user=USERS, account_hist=history))
    assert rows(plan.first_populated, "account_id", "snapshot_date", "partner_subtype", "usage_tier") == {("A1", d("2021-03-01"), "Strategic Child", "Bronze")}
    # The effective day is matched with the load clock, the start day with the snapshot clock.
    assert rows(plan.attributes, "contract_id", "eff_subtype", "eff_partner_tier", "geo", "start_subtype") == {
        ("C1", "Direct", "Silver", "EMEA", "Legacy"), ("C2", "Direct", "Platinum", "EMEA", "Direct"), ("C3", None, None, None, None),
    }
    assert rows(plan.resolved, "contract_id", "partner_subtype", "partner_tier") == {
        ("C1", "Strategic Child", "Bronze"), ("C2", "Direct", "Platinum"), ("C3", None, None),
    }
