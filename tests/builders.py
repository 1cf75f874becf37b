"""Small hand-built CRM tables for case tests.

Every id, name and date below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from contractlens.sources import schemas
from contractlens.sources.tables import Tables, with_snapshot_days

ATTRS = {
    "crm_account": "account",
    "crm_contract": "contract",
    "crm_opportunity": "opportunity",
    "crm_order": "order",
    "crm_user": "user",
    "crm_override": "override",
    "crm_account_hist": "account_hist",
    "crm_contract_hist": "contract_hist",
    "crm_opportunity_hist": "opportunity_hist",
    "crm_order_hist": "order_hist",
    "crm_user_hist": "user_hist",
}


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = schemas.ALL_TABLES[name]
    unknown = {k for r in rows for k in r} - set(schema.fieldNames())
    assert not unknown, f"{name}: unknown columns {unknown}"
    data = [tuple(r.get(f) for f in schema.fieldNames()) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    """A Tables whose every table is built from the given rows (empty when
    not given). Keyword names are the table names without 'crm_'."""
    t = Tables(spark, "/nonexistent")
    for name, attr in ATTRS.items():
        df = frame(spark, name, rows.get(name.removeprefix("crm_"), []))
        if name in schemas.HISTORY_TABLES:
            df = with_snapshot_days(df)
        t.__dict__[attr] = df
    return t


def ts(day: str, hour: int = 2) -> dt.datetime:
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour)


def d(day: str) -> dt.date:
    return dt.date.fromisoformat(day)


def contract(cid: str, no: int, **kw) -> dict:
    """A current contract of account A1: activated, sub-status '', billed
    Usage, open-ended, without a deal, unless overridden."""
    row = {
        "id": cid, "accountid": "A1", "name": f"Contract {no:08d}", "status": "Activated",
        "sub_status": "", "mspbillingtype": "Usage", "startdate": "2021-01-01", "enddate": "",
        "date_of_cancellation": "", "sbqq__opportunity": None,
        "createddate": "2020-12-01T10:00:00.000+0000",
    }
    row.update(kw)
    return row


def account(aid: str = "A1", **kw) -> dict:
    row = {
        "id": aid, "name": f"Partner {aid}", "parentid": "", "ownerid": "U1", "partner_type": "MSP",
        "mspbillingtype": "Usage", "test_account": False, "createddate": "2019-01-01T00:00:00.000+0000",
    }
    row.update(kw)
    return row


USERS = [{"id": "U1", "name": "Owner One", "isactive": True}, {"id": "U2", "name": "Owner Two", "isactive": True}]
