"""Data-quality operators: profiles and audits that explain what the reports
will see - blank versus NULL text, malformed dates, ambiguous contract
numbers, deleted owners, broken parent links, and snapshots that find no
same-day partner."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from contractlens.functions import blank_to_null, contract_no, lenient_date, lenient_timestamp
from contractlens.rules import DEFAULT_RULES, Rules

WHITE_SPACE_ONLY = r"^[ \t\n]+$"
PADDED = r"^[ \t\n]|[ \t\n]$"


def blank_null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """NULL, empty, white-space-only and padded counts of every text column.

    One aggregation pass computes all counts of all columns; the single
    result row is then turned into one row per column."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not text_cols:
        raise ValueError(f"{table_name} has no text columns")

    def counts(c: str) -> list[Column]:
        v = F.col(c)
        space = v.rlike(WHITE_SPACE_ONLY)
        return [
            F.count(F.when(v.isNull(), 1)).alias(f"{c}__null"),
            F.count(F.when(v == "", 1)).alias(f"{c}__empty"),
            F.count(F.when(space, 1)).alias(f"{c}__space"),
            F.count(F.when(v.rlike(PADDED) & ~space, 1)).alias(f"{c}__padded"),
        ]

    agg = df.agg(F.count(F.lit(1)).alias("n_rows"), *[x for c in text_cols for x in counts(c)])
    per_col = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__null").alias("n_null"),
            F.col(f"{c}__empty").alias("n_empty"),
            F.col(f"{c}__space").alias("n_space"),
            F.col(f"{c}__padded").alias("n_padded"),
        )
        for c in text_cols
    ])).alias("p")
    return agg.select(F.lit(table_name).alias("table_name"), "n_rows", per_col).select(
        "table_name", "p.column_name", "n_rows", "p.n_null", "p.n_empty", "p.n_space", "p.n_padded"
    )


def is_good_date_text(c: Column) -> Column:
    """NULL, exactly '', or a valid yyyy-MM-dd date in the first 10 characters."""
    return c.isNull() | (c == "") | lenient_date(c).isNotNull()


def malformed_dates(df: DataFrame, table_name: str, columns: Sequence[str], dated: bool) -> DataFrame:
    """Bad date texts of the given columns, one row per distinct
    (id, snapshot day, column, value) with the number of rows behind it.
    The columns are unpivoted into one stream, so the table is read once."""
    day = F.col("snapshot_date") if dated else F.lit(None).cast("date")
    cells = df.select(
        "id",
        day.alias("snapshot_date"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("cell"),
    ).select("id", "snapshot_date", "cell.column_name", "cell.value")
    return cells.where(~is_good_date_text(F.col("value"))).groupBy(
        "id", "snapshot_date", "column_name", "value"
    ).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table_name).alias("table_name"), "id", "snapshot_date", "column_name", "value", "n_rows"
    )


def duplicate_contract_numbers(contracts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Contract numbers shared by several contracts of one account."""
    numbered = contracts.where(F.col("name").isNotNull()).select(
        F.col("accountid").alias("account_id"),
        contract_no("name", rules.contract_no_length).alias("contract_no"),
        F.col("id"),
    )
    return numbered.groupBy("account_id", "contract_no").agg(
        F.count_distinct("id").alias("n_contracts"),
        F.array_sort(F.collect_set("id")).alias("contract_ids"),
    ).where(F.col("n_contracts") >= 2)


def account_owner_roles(opportunities: DataFrame, accounts: DataFrame, users: DataFrame) -> DataFrame:
    """Both owners of every deal - the account owner and the deal owner -
    from one user table joined in two roles."""
    acc = accounts.select(F.col("id").alias("_acc"), F.col("ownerid").alias("account_owner_id"))
    acc_names = users.select(F.col("id").alias("_u1"), F.col("name").alias("account_owner_name"))
    deal_names = users.select(F.col("id").alias("_u2"), F.col("name").alias("deal_owner_name"))
    joined = (
        opportunities.join(acc, F.col("accountid") == F.col("_acc"), "left")
        .join(acc_names, F.col("account_owner_id") == F.col("_u1"), "left")
        .join(deal_names, F.col("ownerid") == F.col("_u2"), "left")
    )
    return joined.select(
        F.col("id").alias("opportunity_id"),
        F.col("accountid").alias("account_id"),
        "account_owner_id",
        "account_owner_name",
        F.col("ownerid").alias("deal_owner_id"),
        "deal_owner_name",
        (F.col("account_owner_id") != F.col("ownerid")).alias("owners_differ"),
    )


def parent_account_lookup(accounts: DataFrame) -> DataFrame:
    """One hop up the hierarchy: parent id, the parent's name, and whether
    the parent exists."""
    parents = accounts.select(F.col("id").alias("_pid"), F.col("name").alias("parent_name"), F.lit(True).alias("_found"))
    df = accounts.select(F.col("id").alias("account_id"), blank_to_null("parentid").alias("parent_id"))
    return df.join(parents, F.col("parent_id") == F.col("_pid"), "left").select(
        "account_id", "parent_id", "parent_name",
        F.when(F.col("parent_id").isNotNull(), F.coalesce("_found", F.lit(False))).alias("parent_found"),
    )


def same_day_join_coverage(contract_hist: DataFrame, account_hist: DataFrame) -> DataFrame:
    """Per snapshot day, contract snapshots that find an account snapshot of
    the same day. The rows of both tables are counted per account and day, in one
    aggregate that starts before the shuffle, so no task sorts or holds single rows."""
    contracts = contract_hist.select("accountid", "snapshot_date", F.lit(1).alias("_contract"), F.lit(0).alias("_account"))
    # A missing account or day matches nothing.
    accounts = account_hist.select(F.col("id").alias("accountid"), "snapshot_date", F.lit(0), F.lit(1)).dropna()
    per_account = contracts.union(accounts).groupBy("accountid", "snapshot_date").agg(
        F.sum("_contract").alias("_rows"), F.max("_account").alias("_found")
    )
    return per_account.where("_rows > 0").groupBy("snapshot_date").agg(
        F.sum("_rows").alias("n_rows"), F.sum(F.col("_rows") * F.col("_found")).alias("n_matched")
    ).withColumn("n_unmatched", F.col("n_rows") - F.col("n_matched"))


def typed_current_contracts(contracts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The current contracts with parsed, typed columns."""
    return contracts.select(
        F.col("id").alias("contract_id"),
        F.col("accountid").alias("account_id"),
        contract_no("name", rules.contract_no_length).alias("contract_no"),
        "status",
        "sub_status",
        blank_to_null("mspbillingtype").alias("billing_type"),
        lenient_date("startdate").alias("start_date"),
        lenient_date("enddate").alias("end_date"),
        lenient_date("date_of_cancellation").alias("cancellation_date"),
        lenient_timestamp("createddate").alias("created_at"),
        F.col("sbqq__opportunity").alias("opportunity_id"),
    )


def typed_contract_snapshots(contract_hist: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Contract snapshots with both clock days and typed dates and test flag."""
    test = F.when(F.col("test_account") == "true", True).when(F.col("test_account") == "false", False)
    return contract_hist.select(
        F.col("id").alias("contract_id"),
        F.col("accountid").alias("account_id"),
        "snapshot_date",
        "load_date",
        "snapshot_ts",
        "load_ts",
        contract_no("name", rules.contract_no_length).alias("contract_no"),
        "status",
        "sub_status",
        lenient_date("startdate").alias("start_date"),
        lenient_date("enddate").alias("end_date"),
        lenient_date("date_of_cancellation").alias("cancellation_date"),
        lenient_date("createddate").alias("created_date"),
        test.alias("is_test"),
    )

