"""Declared schemas of the CRM tables.

Tables are always read with these schemas, never inferred, so a changed file
fails loudly instead of silently changing a column's type. Every text column is
raw: '' and NULL are different values and are kept apart.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


S = StringType()
TS = TimestampNTZType()
CLOCKS = (("snapshot_ts", TS), ("load_ts", TS))

ACCOUNT = _schema(
    ("id", S), ("name", S), ("parentid", S), ("ownerid", S), ("partner_type", S),
    ("mspbillingtype", S), ("test_account", BooleanType()), ("createddate", S),
)
ACCOUNT_HIST = _schema(
    ("id", S), *CLOCKS, ("name", S), ("parentid", S), ("ownerid", S), ("partner_type", S),
    ("mspbillingtype", S), ("msp_type", S), ("dynamicusage_tier", S), ("partner_tier1", S),
    ("geo", S), ("nebula_account_id", S), ("partner_consultant", S),
    ("partner_consultant_assigned_date", S),
)
CONTRACT = _schema(
    ("id", S), ("accountid", S), ("name", S), ("status", S), ("sub_status", S),
    ("mspbillingtype", S), ("startdate", S), ("enddate", S), ("date_of_cancellation", S),
    ("sbqq__opportunity", S), ("createddate", S), ("currencyisocode", S),
    ("paymentmethod", S), ("paymentterms", S),
)
CONTRACT_HIST = _schema(
    ("id", S), *CLOCKS, ("accountid", S), ("name", S), ("status", S), ("sub_status", S),
    ("mspbillingtype", S), ("startdate", S), ("enddate", S), ("date_of_cancellation", S),
    ("createddate", S), ("currencyisocode", S), ("paymentmethod", S), ("paymentterms", S),
    ("test_account", S),
)
OPPORTUNITY = _schema(
    ("id", S), ("accountid", S), ("ownerid", S), ("name", S), ("type", S), ("stagename", S),
    ("closedate", S), ("po", S), ("createddate", S),
)
OPPORTUNITY_HIST = _schema(
    ("id", S), *CLOCKS, ("accountid", S), ("type", S), ("stagename", S), ("closedate", S),
)
ORDER = _schema(
    ("id", S), ("accountid", S), ("contract_id", S), ("opportunityid", S), ("status", S),
    ("type", S), ("activateddate", S), ("effectivedate", S), ("currencyisocode", S),
    ("payment_method", S), ("sbqq__paymentterm", S), ("msp_billing_type", S),
)
ORDER_HIST = _schema(
    ("id", S), *CLOCKS, ("accountid", S), ("opportunityid", S), ("status", S),
    ("effectivedate", S), ("currencyisocode", S), ("payment_method", S),
    ("sbqq__paymentterm", S), ("msp_billing_type", S),
)
USER = _schema(("id", S), ("name", S), ("isactive", BooleanType()))
USER_HIST = _schema(("id", S), *CLOCKS, ("name", S))
OVERRIDE = _schema(
    ("override_kind", S), ("record_id", S), ("override_date", DateType()), ("comment", S),
)

CURRENT_TABLES: dict[str, StructType] = {
    "crm_account": ACCOUNT,
    "crm_contract": CONTRACT,
    "crm_opportunity": OPPORTUNITY,
    "crm_order": ORDER,
    "crm_user": USER,
}
HISTORY_TABLES: dict[str, StructType] = {
    "crm_account_hist": ACCOUNT_HIST,
    "crm_contract_hist": CONTRACT_HIST,
    "crm_opportunity_hist": OPPORTUNITY_HIST,
    "crm_order_hist": ORDER_HIST,
    "crm_user_hist": USER_HIST,
}
ALL_TABLES: dict[str, StructType] = {
    **CURRENT_TABLES,
    **HISTORY_TABLES,
    "crm_override": OVERRIDE,
}
