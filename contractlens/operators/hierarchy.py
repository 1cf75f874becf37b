"""The account hierarchy: following parent links to the top.

`ultimate_parent_account` uses pointer jumping. Every round, each account
that has not reached the top replaces its pointer by its pointer's pointer,
so the distance covered doubles and a chain of length d is resolved in about
log2(d) rounds of one join each, whatever the number of accounts. A chain
that is still open after covering more links than there are accounts must
revisit an account: it is a cycle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractlens.functions import blank_to_null

ROOT = "root"
RESOLVED = "resolved"
MISSING_PARENT = "missing_parent"
CYCLE = "cycle"
ACTIVE = "active"


def ultimate_parent_account(
    accounts: DataFrame,
    cut_lineage: Callable[[DataFrame], DataFrame] = lambda df: df.checkpoint(),
    max_rounds: int = 64,
) -> DataFrame:
    """Each account's top ancestor, the links followed, and the chain status:
    root (no parent), resolved, missing_parent (the chain leaves the table;
    the root is the last account that exists) or cycle (root and depth NULL).

    Each round rewrites only the accounts whose chains are still open.
    `cut_lineage` materialises them - by default a
    reliable checkpoint in the session's checkpoint folder - so a lost
    executor recomputes one round, not all of them."""
    links = accounts.select(F.col("id").alias("account_id"), blank_to_null("parentid").alias("parent"))
    known = accounts.select(F.col("id").alias("_known")).distinct()
    n_accounts = links.count()
    start = links.join(known, F.col("parent") == F.col("_known"), "left").select(
        "account_id",
        F.when(F.col("parent").isNull(), F.lit(ROOT))
        .when(F.col("_known").isNull(), F.lit(MISSING_PARENT))
        .otherwise(F.lit(ACTIVE))
        .alias("status"),
        F.when(F.col("_known").isNotNull(), F.col("parent")).otherwise(F.col("account_id")).alias("hop"),
        F.when(F.col("_known").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("dist"),
    )
    state, finished = cut_lineage(start), None
    for _ in range(max_rounds):
        active, done = state.where(F.col("status") == ACTIVE), state.where(F.col("status") != ACTIVE)
        finished = done if finished is None else finished.unionByName(done)
        if active.isEmpty():
            break
        target = finished.unionByName(active).select(
            F.col("account_id").alias("_t"), F.col("status").alias("_t_status"),
            F.col("hop").alias("_t_hop"), F.col("dist").alias("_t_dist"),
        )
        stepped = active.join(target, F.col("hop") == F.col("_t")).select(
            "account_id", "_t_status", "_t_hop", (F.col("dist") + F.col("_t_dist")).alias("dist")
        )
        next_status = (
            F.when(F.col("_t_status") == CYCLE, F.lit(CYCLE))
            .when(F.col("dist") > n_accounts, F.lit(CYCLE))
            .when(F.col("_t_status").isin(ROOT, RESOLVED), F.lit(RESOLVED))
            .otherwise(F.col("_t_status"))
        )
        state = cut_lineage(
            stepped.select("account_id", next_status.alias("status"), F.col("_t_hop").alias("hop"), "dist")
        )
    else:
        raise RuntimeError("parent chains did not resolve within the round limit")
    cycle = F.col("status") == CYCLE
    return finished.select(
        "account_id",
        F.when(~cycle, F.col("hop")).alias("root_id"),
        F.when(~cycle, F.col("dist")).alias("depth"),
        "status",
    )
