"""Contract analytics on Spark.

From CRM tables (accounts, deals, orders, contracts, users) and their daily
snapshots, the library labels contracts as new business or churn, resolves a
partner's subtype, tier and region at signing, and rebuilds every account's
current contract and pending orders for each day. Every job is a composition
of DataFrame operators that Spark plans and runs; business rules are
configuration (`contractlens.rules`).
"""

__version__ = "0.1.0"
