"""Column functions: blank handling, lenient date parsing, contract numbers."""

from contractlens.functions.columns import (
    at_midnight,
    blank_to_null,
    contract_no,
    days_between,
    first_of_month,
    grace_deadline,
    is_blank,
    lenient_date,
    lenient_timestamp,
    same_month,
)

__all__ = [
    "at_midnight",
    "blank_to_null",
    "contract_no",
    "days_between",
    "first_of_month",
    "grace_deadline",
    "is_blank",
    "lenient_date",
    "lenient_timestamp",
    "same_month",
]
