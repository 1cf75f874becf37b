"""Operators over daily snapshot tables: the state of each record per day,
validity intervals, changes between days, and audits of the two clocks and
of missing days.

Generic: each takes the key and the columns to track, so it works on any
history table of the same shape.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contractlens.operators.relational import top_with_ties
from contractlens.operators.sizing import parts_for


def day_state(history: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """The tracked values of each record per snapshot day, from its row with the
    latest snapshot clock that day, identical copies counted once. Only these columns
    are shuffled, once: the result stays dealt out by record, in parts of bounded size,
    for the steps that follow each record through its days."""
    narrow = history.select(key, "snapshot_date", "snapshot_ts", *tracked).repartition(parts_for(history), key)
    latest = top_with_ties(narrow, [key, "snapshot_date"], [F.col("snapshot_ts").desc()])
    return latest.drop("snapshot_ts").distinct()


def _differs(cols: Sequence[str], w: Window) -> Column:
    """True when any column differs from the previous row (NULL equals NULL)."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    return cond


def validity_intervals(history: DataFrame, key: str, tracked: Sequence[str], key_alias: str) -> DataFrame:
    """Runs of present days with unchanged tracked values, one row each.

    Missing days do not split a run. A running count of change days numbers
    the runs, so every run is found in one ordered pass per record."""
    state = day_state(history, key, tracked)
    w = Window.partitionBy(key).orderBy("snapshot_date")
    first_day = F.lag("snapshot_date").over(w).isNull()
    flagged = state.withColumn("_new", F.when(first_day | _differs(tracked, w), 1).otherwise(0))
    runs = flagged.withColumn(
        "_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return runs.groupBy(key, "_run", *tracked).agg(
        F.min("snapshot_date").alias("valid_from"),
        F.max("snapshot_date").alias("valid_to"),
        F.count(F.lit(1)).alias("n_days"),
    ).select(F.col(key).alias(key_alias), "valid_from", "valid_to", "n_days", *tracked)


def value_changes(history: DataFrame, key: str, column: str) -> DataFrame:
    """Days whose value of `column` differs from the previous present day's
    (NULL equals NULL); the first present day is not a change."""
    state = day_state(history, key, [column])
    w = Window.partitionBy(key).orderBy("snapshot_date")
    prev = F.lag(column).over(w)
    has_prev = F.lag("snapshot_date").over(w).isNotNull()
    return state.select(
        key, "snapshot_date", prev.alias("_old"), F.col(column).alias("_new"), has_prev.alias("_has_prev")
    ).where(F.col("_has_prev") & ~F.col("_old").eqNullSafe(F.col("_new"))).drop("_has_prev")


def _safe_map_get(m: Column, k: Column) -> Column:
    """The value of key `k` in map `m`; NULL for a NULL or unknown key."""
    return F.when(k.isNotNull(), F.try_element_at(m, k))


def partner_tier_moves(account_hist: DataFrame, tier_order: Sequence[str]) -> DataFrame:
    """Every change of an account's partner tier, as up, down or other."""
    ranks = F.create_map(*[x for i, t in enumerate(tier_order, 1) for x in (F.lit(t), F.lit(i))])
    moves = value_changes(account_hist, "id", "partner_tier1")
    old_r = _safe_map_get(ranks, F.col("_old"))
    new_r = _safe_map_get(ranks, F.col("_new"))
    direction = F.when(new_r > old_r, "up").when(new_r < old_r, "down").otherwise("other")
    return moves.select(
        F.col("id").alias("account_id"),
        F.col("snapshot_date").alias("change_date"),
        F.col("_old").alias("old_tier"),
        F.col("_new").alias("new_tier"),
        direction.alias("direction"),
    )


def contract_status_transitions(contract_hist: DataFrame) -> DataFrame:
    """Monthly counts of status changes between consecutive present days."""
    changes = value_changes(contract_hist, "id", "status")
    return changes.groupBy(
        F.trunc("snapshot_date", "month").alias("month"),
        F.col("_old").alias("from_status"),
        F.col("_new").alias("to_status"),
    ).agg(F.count_distinct("id").alias("n_contracts"), F.count(F.lit(1)).alias("n_transitions"))


def latest_snapshot_state(history: DataFrame, raw_columns: Sequence[str], key: str = "id") -> DataFrame:
    """Each record's row with the greatest snapshot clock, copies once.

    Ranking sorts whole rows, so they are first dealt out in parts of bounded size."""
    rows = history.select(*raw_columns).repartition(parts_for(history), key)
    latest = top_with_ties(rows, [key], [F.col("snapshot_ts").desc()]).distinct()
    return latest.withColumn("last_snapshot_date", F.to_date("snapshot_ts"))


def snapshot_drift(current: DataFrame, latest: DataFrame, compared: Sequence[str], key: str = "id") -> DataFrame:
    """Records whose current row and latest snapshot disagree, or that exist
    on one side only. changed_columns lists the differing columns in order."""
    cur = current.select(key, *[F.col(c).alias(f"_c_{c}") for c in compared]).withColumn("_in_c", F.lit(True))
    his = latest.select(key, *[F.col(c).alias(f"_h_{c}") for c in compared]).withColumn("_in_h", F.lit(True))
    both = cur.join(his, key, "full_outer")
    in_c = F.coalesce("_in_c", F.lit(False))
    in_h = F.coalesce("_in_h", F.lit(False))
    names = F.array(*[
        F.when(~F.col(f"_c_{c}").eqNullSafe(F.col(f"_h_{c}")), F.lit(c)) for c in compared
    ])
    changed = F.when(in_c & in_h, F.filter(names, lambda x: x.isNotNull())).otherwise(
        F.array().cast("array<string>")
    )
    out = both.select(
        F.col(key).alias("contract_id"), in_c.alias("in_current"), in_h.alias("in_history"),
        changed.alias("changed_columns"),
    )
    return out.where(~(F.col("in_current") & F.col("in_history")) | (F.size("changed_columns") > 0))


def load_clock_skew(history: DataFrame, table_name: str) -> DataFrame:
    """Rows and ids per (snapshot day, load day) pair of one history table."""
    return history.groupBy("snapshot_date", "load_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_ids")
    ).select(
        F.lit(table_name).alias("table_name"), "snapshot_date", "load_date",
        F.datediff("load_date", "snapshot_date").alias("day_lag"), "n_rows", "n_ids",
    )


def snapshot_day_gaps(history: DataFrame, table_name: str) -> DataFrame:
    """Days strictly between a record's first and last snapshot on which it
    has no row; table_has_day tells whether the whole table lacks the day.

    Each record's present days are paired with the next present day, and
    only the holes between them are generated, so the work follows the
    number of missing days, not the calendar."""
    days = history.select("id", "snapshot_date").distinct()
    w = Window.partitionBy("id").orderBy("snapshot_date")
    nxt = days.withColumn("_next", F.lead("snapshot_date").over(w)).where(
        F.datediff("_next", "snapshot_date") > 1
    )
    holes = nxt.select(
        "id",
        F.explode(F.sequence(F.date_add("snapshot_date", 1), F.date_sub("_next", 1))).alias("missing_date"),
    )
    table_days = history.select(F.col("snapshot_date").alias("missing_date")).distinct().withColumn("_present", F.lit(True))
    return holes.join(table_days, "missing_date", "left").select(
        F.lit(table_name).alias("table_name"), "id", "missing_date",
        F.coalesce("_present", F.lit(False)).alias("table_has_day"),
    )


def snapshot_key_audit(history: DataFrame, raw_columns: Sequence[str], table_name: str) -> DataFrame:
    """(id, snapshot day) keys held by more than one row, and whether the
    copies differ. Copies are told apart by a hash of the whole row, so that no
    other column is shuffled; it hashes NULLs by their place."""
    row = F.xxhash64(*raw_columns, *[F.col(c).isNull() for c in raw_columns])
    return history.select("id", "snapshot_date", row.alias("_row")).groupBy("id", "snapshot_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("_row").alias("n_distinct")
    ).where(F.col("n_rows") > 1).select(
        F.lit(table_name).alias("table_name"), "id", "snapshot_date", "n_rows", "n_distinct",
        (F.col("n_distinct") > 1).alias("has_conflict"),
    )
