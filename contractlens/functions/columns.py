"""Column expressions shared by the reports.

All are built from Spark built-ins, so they stay inside whole-stage codegen and
never call into Python. They are safe with ANSI mode on: text that is not a
date gives NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_DATETIME_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """NULLIF(c, ''): the empty text becomes NULL; white space is kept."""
    c = col_of(c)
    return F.when(c != F.lit(""), c)


def is_blank(c: Column | str) -> Column:
    """True for NULL or '' (never NULL itself)."""
    c = col_of(c)
    return c.isNull() | (c == F.lit(""))


def lenient_date(c: Column | str) -> Column:
    """The date in the first 10 characters when they form a valid yyyy-MM-dd
    date, else NULL. Blank, 'n/a', 'TBD' and 2021-02-30 all give NULL."""
    c = col_of(c)
    return F.when(
        c.rlike(ISO_DATE_PREFIX),
        F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"),
    )


def lenient_timestamp(c: Column | str) -> Column:
    """The first 19 characters read as yyyy-MM-ddTHH:mm:ss, else NULL. A wall-clock
    time, whatever the session's time zone."""
    c = col_of(c)
    return F.when(
        c.rlike(ISO_DATETIME_PREFIX),
        F.substring(c, 1, 19).try_cast("timestamp_ntz"),
    )


def contract_no(name: Column | str, length: int = 8) -> Column:
    """The contract number: the last `length` characters of the contract name,
    the whole name if it is shorter. Compared as text, never as a number."""
    return F.right(col_of(name), F.lit(length))


def same_month(a: Column | str, b: Column | str) -> Column:
    """Both dates fall in the same calendar month of the same year."""
    return F.last_day(col_of(a)) == F.last_day(col_of(b))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Days from `start` to `end` as a bigint; positive when `end` is later."""
    return F.datediff(col_of(end), col_of(start)).cast("long")


def grace_deadline(end: Column | str, months: int) -> Column:
    """`months` calendar months after `end`; a day past the new month's end
    becomes its last day."""
    return F.add_months(col_of(end), months)


def at_midnight(d: Column | str) -> Column:
    """A date as a wall-clock timestamp at the start of that day."""
    return col_of(d).cast("timestamp_ntz")


def first_of_month(d: Column | str) -> Column:
    return F.trunc(col_of(d), "month")


def null_greatest_max(c: Column | str) -> Column:
    """Aggregate: the greatest value where NULL counts above every value."""
    c = col_of(c)
    return F.when(F.max(c.isNull().cast("int")) == 1, F.lit(None)).otherwise(F.max(c))
