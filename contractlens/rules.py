"""Business vocabulary of the contract reports, held as configuration.

Every literal the reports compare against lives here, so a team can change a
stage name or a cut-off date without touching the DataFrame code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    # Account partner type that the reports cover.
    partner_type: str = "MSP"
    # Deal stages that count as won, and the deal type of new business.
    won_stages: tuple[str, ...] = ("Closed Won", "Closed Won-Finance")
    new_business_type: str = "New Business"
    # Order and contract status of a live record; order type of a first order.
    active_status: str = "Activated"
    first_order_type: str = "New"
    # Contract statuses that end a contract.
    cancelled_status: str = "Cancelled"
    expired_status: str = "Expired"
    # Sub-statuses with a special meaning.
    converted_sub_status: str = "Converted to Evergreen"
    migration_sub_status: str = "Migration"
    renewed_sub_status: str = "Renewed"
    # Substring patterns: deal name of an evergreen migration, usage purchase
    # orders (matched on the lower-cased text), child partner subtypes.
    evergreen_migration_pattern: str = "%Evergreen Migration%"
    usage_po_pattern: str = "%usage%"
    child_subtype_pattern: str = "%child%"
    # Sub-statuses that move a partner between sales channels.
    channel_moves: tuple[str, ...] = (
        "Moved to Direct to 2-Tier",
        "Moved to 2-Tier to Direct",
        "2-Tier Parent Switch",
    )
    # Churn reasons of cancelled contracts, and of expired contracts.
    cancelled_churn_reasons: tuple[str, ...] = (
        "Terminated via API",
        "Termination",
        "Refunded",
        "Collections",
        "Master Contract Cancelled",
        "Non-renewal",
        "Suspended Via API",
        "",
    )
    expired_churn_reasons: tuple[str, ...] = ("Non-renewal", "")
    # Billing types of billable partners.
    billable_types: tuple[str, ...] = ("Usage", "Upfront")
    # Partner subtypes that fix the account class.
    strategic_subtypes: tuple[str, ...] = ("Strategic Master", "Strategic Child")
    direct_subtypes: tuple[str, ...] = ("Direct", "Non-Strategic Master", "Non-Strategic Child")
    strategic_class: str = "Strategic"
    direct_class: str = "Direct"
    # Tier reported for a child partner without a usage tier.
    default_child_tier: str = "Registered"
    # Contracts that ended before this day are not reported (inclusive bound).
    contract_end_cutoff: dt.date = dt.date(2020, 7, 1)
    # Orders must take effect after this day (exclusive bound).
    order_effective_cutoff: dt.date = dt.date(2021, 1, 31)
    # Days without coverage that make a new contract a reactivation.
    reactivation_gap_days: int = 90
    # Months a cancelled or expired contract stays in the daily report.
    grace_months: int = 2
    # Characters at the end of a contract name that hold its number.
    contract_no_length: int = 8
    # End date that stands for an open-ended contract.
    open_end_date: dt.date = dt.date(2100, 1, 1)
    # Partner tiers in rising order.
    tier_order: tuple[str, ...] = ("Registered", "Silver", "Gold", "Platinum")


DEFAULT_RULES = Rules()
