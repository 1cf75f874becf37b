"""Reading the CRM tables.

`Tables` opens each table lazily with its declared schema. A location is a
directory holding one `<table>.parquet` file or folder per table (a folder may
be partitioned by `snapshot_date`, as `history_partition_ingest` writes it).
History tables gain `snapshot_date` and `load_date`, the calendar days of the
snapshot clock and the load clock; the two clocks are never merged.
"""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractlens.sources import schemas

log = logging.getLogger(__name__)


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def scan_current(spark: SparkSession, location: str, name: str) -> DataFrame:
    """A current-state table, one row per id, read with its declared schema."""
    return spark.read.schema(schemas.ALL_TABLES[name]).parquet(table_path(location, name))


def with_snapshot_days(df: DataFrame) -> DataFrame:
    """Adds the calendar days of both clocks of a history table. A stored
    `snapshot_date` partition column is kept as it is, so filters on the day
    prune whole folders at the scan."""
    if "snapshot_date" in df.columns:
        return df.withColumn("load_date", F.to_date("load_ts"))
    return df.withColumns({"snapshot_date": F.to_date("snapshot_ts"), "load_date": F.to_date("load_ts")})


def scan_history(spark: SparkSession, location: str, name: str) -> DataFrame:
    """A daily snapshot table with `snapshot_date` and `load_date` derived."""
    raw = spark.read.schema(schemas.HISTORY_TABLES[name]).parquet(table_path(location, name))
    cols = [*schemas.HISTORY_TABLES[name].fieldNames(), *(["snapshot_date"] if "snapshot_date" in raw.columns else [])]
    return with_snapshot_days(raw.select(*cols))


class Tables:
    """The eleven CRM tables of one location, opened on first use.

    `history_location`, when given, is where the five history tables are read
    instead, for example the partitioned tables a stream keeps up to date."""

    def __init__(self, spark: SparkSession, location: str, history_location: str | None = None):
        self.spark = spark
        self.location = location
        self.history_location = history_location or location

    def raw(self, name: str) -> DataFrame:
        """Any table exactly as stored, with its declared schema."""
        where = self.history_location if name in schemas.HISTORY_TABLES else self.location
        return self.spark.read.schema(schemas.ALL_TABLES[name]).parquet(table_path(where, name))

    @cached_property
    def account(self) -> DataFrame:
        return scan_current(self.spark, self.location, "crm_account")

    @cached_property
    def contract(self) -> DataFrame:
        return scan_current(self.spark, self.location, "crm_contract")

    @cached_property
    def opportunity(self) -> DataFrame:
        return scan_current(self.spark, self.location, "crm_opportunity")

    @cached_property
    def order(self) -> DataFrame:
        return scan_current(self.spark, self.location, "crm_order")

    @cached_property
    def user(self) -> DataFrame:
        return scan_current(self.spark, self.location, "crm_user")

    @cached_property
    def override(self) -> DataFrame:
        return scan_current(self.spark, self.location, "crm_override")

    @cached_property
    def account_hist(self) -> DataFrame:
        return scan_history(self.spark, self.history_location, "crm_account_hist")

    @cached_property
    def contract_hist(self) -> DataFrame:
        return scan_history(self.spark, self.history_location, "crm_contract_hist")

    @cached_property
    def opportunity_hist(self) -> DataFrame:
        return scan_history(self.spark, self.history_location, "crm_opportunity_hist")

    @cached_property
    def order_hist(self) -> DataFrame:
        return scan_history(self.spark, self.history_location, "crm_order_hist")

    @cached_property
    def user_hist(self) -> DataFrame:
        return scan_history(self.spark, self.history_location, "crm_user_hist")

    def history(self, name: str) -> DataFrame:
        return {
            "crm_account_hist": self.account_hist,
            "crm_contract_hist": self.contract_hist,
            "crm_opportunity_hist": self.opportunity_hist,
            "crm_order_hist": self.order_hist,
            "crm_user_hist": self.user_hist,
        }[name]


def repeated_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """Keys held by more than one row, with their row counts.

    A partial aggregate per task runs before the shuffle, so a hot key costs
    one row per task, not one per copy."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def check_unique_ids(tables: Tables, names: tuple[str, ...], fail: bool = False) -> dict[str, int]:
    """Counts repeated ids in current tables and reports them.

    Returns {table: number of ids held by more than one row}. With `fail`, a
    repeat raises instead of being logged."""
    found: dict[str, int] = {}
    for name in names:
        n = repeated_keys(tables.raw(name)).count()
        if n:
            msg = f"{name}: {n} ids are held by more than one row"
            if fail:
                raise ValueError(msg)
            log.warning(msg)
        found[name] = n
    return found
