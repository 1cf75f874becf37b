"""Which snapshot days of a stored report its inputs have outdated.

Each input table is summed up in fingerprints, one for each snapshot day and load day
of a history and one for a current table. They don't depend on the order of rows. Days
whose fingerprints differ from those the report was built from have to be rebuilt."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

FINGERPRINT = "table_name string, snapshot_date date, load_date date, n_rows long, low_sum long, high_sum long"


def fingerprints(tables: dict[str, DataFrame]) -> DataFrame:
    """The fingerprints of named tables: row counts and sums of both halves of the rows'
    hashes. Tables without a `snapshot_date` have one of NULL days."""

    def of(name: str, df: DataFrame) -> DataFrame:
        dated = "snapshot_date" in df.columns
        row = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
        days = [(F.col(c) if dated else F.lit(None).cast("date")).alias(c) for c in ("snapshot_date", "load_date")]
        return df.select(*days, row.alias("row")).groupBy("snapshot_date", "load_date").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(F.col("row").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low_sum"),
            F.sum(F.shiftrightunsigned("row", 32)).alias("high_sum"),
        ).select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, [of(name, df) for name, df in tables.items()])


def outdated_days(built_from: Iterable[Row], now: Iterable[Row], ranked: str) -> set[dt.date]:
    """The snapshot days to rebuild. A change in a current table outdates all of them. The
    rows of the table `ranked` compete within their load day, so a changed day outdates
    the days that share a load day with it, before or after the change."""
    old, new = ({tuple(r): r for r in rows} for rows in (built_from, now))
    known = [r for r in (old | new).values() if r.snapshot_date]
    changed = [r for key, r in (old | new).items() if (key in old) != (key in new)]
    if any(r.snapshot_date is None for r in changed):
        return {r.snapshot_date for r in known}
    days = {r.snapshot_date for r in changed}
    loads = {r.load_date for r in known if r.table_name == ranked and r.snapshot_date in days}
    return days | {r.snapshot_date for r in known if r.table_name == ranked and r.load_date in loads}
