"""Ordered windows within a group that stay balanced when one group is huge.

`Window.partitionBy(group).orderBy(...)` puts every row of a group into one task.
One partner account can own a tenth of all contracts, so `within_group` cuts each
group into parts and returns what the plain window functions would:

1. A row's part is computed from its own order keys alone: the first digits of a
   contract number, the month of a date. Parts follow the order, and a row is in
   the same part wherever the plan is run.
2. Window functions run within each part.
3. The few rows at either end of each part meet in a window of their own, which gives
   what they take over from the parts before and after: the values of neighbouring
   rows, and the sums and ranks so far.
4. Sums and ranks so far are handed to all rows of the part.

Each step is a window over the rows of the one before, so the input is read once
however many steps follow each other. Nothing runs until the result is read, and
filters on the group reach the input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, TimestampNTZType, TimestampType

PART, POS, BACK, MEETING = "_part", "_row", "_row_from_end", "_meeting"

# Characters of a text key that name its part: a contract number without its last
# three digits, and for rows that lack one, a record id without its last ones.
NUMBER_PREFIX, ID_PREFIX = 5, 14


def sort_key(name: str) -> Column:
    """`name` ascending with NULL last, or `-name` descending with NULL last."""
    if name.startswith("-"):
        return F.col(name[1:]).desc_nulls_last()
    return F.col(name).asc_nulls_last()


def order_part(df: DataFrame, order: Sequence[str]) -> Column:
    """A value that never falls as rows advance in `order`. Rows without the first
    key are told apart by the next one, and so on."""
    pieces, missing = [], F.lit(True)
    for i, name in enumerate(order):
        key, kind = F.col(name.removeprefix("-")), df.schema[name.removeprefix("-")].dataType
        if isinstance(kind, NumericType):
            value = F.floor(key.cast("double") * (-1_000 if name.startswith("-") else 1_000)).cast("double")
        elif name.startswith("-"):
            break
        elif isinstance(kind, StringType):
            value = F.substring(key, 1, ID_PREFIX if i else NUMBER_PREFIX)
        elif isinstance(kind, (DateType, TimestampType, TimestampNTZType)):
            value = F.date_trunc("month", key)
        else:
            break
        pieces += [F.when(missing, key.isNull()).alias(f"missing_{i}"), F.when(missing, value).alias(f"value_{i}")]
        missing = missing & key.isNull()
    return F.struct(*pieces) if pieces else F.struct(F.lit(0).alias("whole"))


def within_group(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    *,
    position: str | None = None,
    shifts: Mapping[str, tuple[str, int]] | None = None,
    running_sums: Mapping[str, Column] | None = None,
    dense_rank: str | None = None,
) -> DataFrame:
    """Adds ordered-window columns computed within each `group`.

    * `order` - the sort order inside a group: column names ascending with
      NULL last, or `-name` for descending with NULL last. Rows equal on it
      are ordered by all their columns, so equal rows are interchangeable.
    * `position` - name of the 1-based row number (bigint).
    * `shifts` - name -> (column, k): the column's value k rows earlier
      (k > 0, like lag) or -k rows later (k < 0, like lead); NULL past the
      group's ends.
    * `running_sums` - name -> expression summed from the group's first row
      through the current row (bigint or double, as Spark's sum gives).
    * `dense_rank` - name of the dense rank on the first order key, NULL
      ranking last as one value (bigint).

    The result has the input's columns followed by the new ones."""
    shifts, columns = dict(shifts or {}), df.columns
    sums = {position: F.lit(1).cast("long")} if position else {}
    sums |= running_sums or {}
    keys = [sort_key(c) for c in order] + [F.col(c).asc_nulls_last() for c in columns]
    reach = max([1, *(abs(k) for _, k in shifts.values())])

    part = Window.partitionBy(group, PART)
    ordered = part.orderBy(*keys)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = {POS: F.row_number().over(ordered), BACK: F.count(F.lit(1)).over(part) - F.row_number().over(ordered) + 1}
    local |= {f"_in_{n}": F.coalesce(F.sum(e).over(running), F.lit(0)) for n, e in sums.items()}
    local |= {f"_of_{n}": F.coalesce(F.sum(e).over(part), F.lit(0)) for n, e in sums.items()}
    local |= {f"_in_{n}": _shift(c, k).over(ordered) for n, (c, k) in shifts.items()}
    rows = df.withColumn(PART, order_part(df, order)).select("*", *[e.alias(n) for n, e in local.items()])
    carried = list(sums)
    if dense_rank:  # A missing key is no value of its own here: it ranks behind all others.
        key = F.col(order[0].removeprefix("-"))
        rows = rows.withColumn(f"_in_{dense_rank}", F.dense_rank().over(part.orderBy(sort_key(order[0]))))
        rows = rows.withColumn(f"_of_{dense_rank}", F.coalesce(F.max(F.when(key.isNotNull(), F.col(f"_in_{dense_rank}"))).over(part), F.lit(0)))
        carried.append(dense_rank)

    # The ends of all parts of a group meet; the other rows stay with their part.
    rows = rows.withColumn(MEETING, F.when((F.col(POS) > reach) & (F.col(BACK) > reach), F.col(PART)))
    ends = Window.partitionBy(group, MEETING).orderBy(PART, POS)
    before = ends.rowsBetween(Window.unboundedPreceding, -1)
    taken = {f"_by_{n}": _shift(c, k).over(ends) for n, (c, k) in shifts.items()}
    taken |= {f"_by_{n}": F.when(F.col(POS) == 1, F.coalesce(F.sum(F.when(F.col(POS) == 1, F.col(f"_of_{n}"))).over(before), F.lit(0))) for n in carried}
    rows = rows.select("*", *[e.alias(n) for n, e in taken.items()])

    added = {n: F.when(F.col(POS if k > 0 else BACK) > abs(k), F.col(f"_in_{n}")).otherwise(F.col(f"_by_{n}")) for n, (_, k) in shifts.items()}
    added |= {n: F.col(f"_in_{n}") + F.max(f"_by_{n}").over(part) for n in carried}
    names = [*([position] if position else []), *shifts, *(n for n in sums if n != position), *([dense_rank] if dense_rank else [])]
    return rows.select(*columns, *[(added[n].cast("long") if n == dense_rank else added[n]).alias(n) for n in names])


def _shift(column: str, by: int) -> Column:
    return F.lag(column, by) if by > 0 else F.lead(column, -by)
