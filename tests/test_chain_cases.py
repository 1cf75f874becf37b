"""Evergreen chains on hand-built rows (ids and dates are made up)."""

import datetime as dt

from contractlens.operators.metrics import evergreen_chain_origin

COLUMNS = (
    "account_id string, contract_id string, order_id string, contract_no string, effective_start date, "
    "previous_sub_status string, opportunity_id string, partner_subtype string, partner_tier string, geo string"
)
CONVERTED = "Converted to Evergreen"


def row(account, contract, no, start, previous=None):
    return (account, contract, None, no, start, previous, None, None, None, None)


def test_chains_follow_conversions_and_keep_rows_without_account(spark):
    d = dt.date
    df = spark.createDataFrame([
        row(None, "n1", "001", d(2021, 1, 1)),
        row(None, "n2", "002", d(2022, 1, 1), CONVERTED),
        row("A", "a1", "001", d(2020, 1, 1), CONVERTED),
        row("A", "a2", "002", d(2021, 1, 1), CONVERTED),
        row("A", "a3", "003", d(2022, 1, 1), "Active"),
        row("A", "a4", "004", d(2023, 1, 1), CONVERTED),
    ], COLUMNS)
    got = {r.contract_id: (r.chain_length, r.origin_contract_id, r.origin_start) for r in evergreen_chain_origin(df).collect()}
    assert got == {
        "n1": (0, "n1", d(2021, 1, 1)),
        "n2": (1, "n1", d(2021, 1, 1)),
        "a1": (0, "a1", d(2020, 1, 1)),
        "a2": (1, "a1", d(2020, 1, 1)),
        "a3": (0, "a3", d(2022, 1, 1)),
        "a4": (1, "a3", d(2022, 1, 1)),
    }
