"""Walk parent links to the top of each chain, in parallel.

Documents and subscriptions point at their parent.  To find every row's
top-level ancestor without following the links one row at a time, the walk
uses pointer doubling: every open row jumps to its current target's target,
so a chain of length L resolves in about log2(L) rounds, each one join of
the state with itself.

A row is resolved when its target is a top-level row (``root``) or when the
chain reaches an id that no row has (``broken``).  Every round resolves at
least one row of every chain still open, because a chain has a row at every
distance from its end; so a round that resolves nothing means the rows left
open lead into a cycle, and they are marked broken.

Each round's state is checkpointed to the shared checkpoint folder, which
cuts the lineage and lets a retried task read its input instead of
recomputing earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.session import checkpoint_root

ROOT, OPEN, BROKEN = "root", "open", "broken"


def resolve_chains(nodes: DataFrame, id_col: str, parent_col: str, max_rounds: int = 64) -> DataFrame:
    """(id, root_id, depth, status) for every row of ``nodes``.

    ``nodes`` has one row per id.  ``root_id`` is the top-level ancestor (the
    row itself for a top-level row) and ``depth`` the number of links to it;
    both are NULL when ``status`` is ``broken``.
    """
    checkpoint_root(nodes.sparkSession)
    is_top = F.col(parent_col).isNull()
    state = nodes.select(
        F.col(id_col).alias("id"),
        F.when(is_top, F.col(id_col)).otherwise(F.col(parent_col)).alias("target"),
        F.when(is_top, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("depth"),
        F.when(is_top, F.lit(ROOT)).otherwise(F.lit(OPEN)).alias("status"),
    ).checkpoint(eager=True)
    open_rows = state.where(F.col("status") == OPEN).count()
    rounds = 0
    while open_rows > 0:
        rounds += 1
        if rounds > max_rounds:
            raise RuntimeError(f"parent links did not resolve within {max_rounds} rounds")
        state = _jump(state).checkpoint(eager=True)
        still_open = state.where(F.col("status") == OPEN).count()
        if still_open == open_rows:
            state = state.withColumn(
                "status", F.when(F.col("status") == OPEN, F.lit(BROKEN)).otherwise(F.col("status"))
            )
            break
        open_rows = still_open
    broken = F.col("status") == BROKEN
    return state.select(
        F.col("id"),
        F.when(broken, F.lit(None)).otherwise(F.col("target")).cast(nodes.schema[id_col].dataType).alias("root_id"),
        F.when(broken, F.lit(None)).otherwise(F.col("depth")).cast("int").alias("depth"),
        F.col("status"),
    )


def _jump(state: DataFrame) -> DataFrame:
    done = state.where(F.col("status") != OPEN)
    pending = state.where(F.col("status") == OPEN).alias("s")
    target = state.select(
        F.col("id").alias("t_id"),
        F.col("target").alias("t_target"),
        F.col("depth").alias("t_depth"),
        F.col("status").alias("t_status"),
    )
    joined = pending.join(target, F.col("s.target") == F.col("t_id"), "left")
    missing = F.col("t_id").isNull()
    status = (
        F.when(missing, F.lit(BROKEN))
        .when(F.col("t_status") == ROOT, F.lit(ROOT))
        .when(F.col("t_status") == BROKEN, F.lit(BROKEN))
        .otherwise(F.lit(OPEN))
    )
    jumped = joined.select(
        F.col("id"),
        F.when(missing, F.col("target")).otherwise(F.col("t_target")).alias("target"),
        F.when(missing, F.col("depth")).otherwise(F.col("depth") + F.col("t_depth")).alias("depth"),
        status.alias("status"),
    )
    return done.unionByName(jumped)
