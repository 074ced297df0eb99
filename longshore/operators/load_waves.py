"""Topologically order a self-referencing table so that parents load before their children."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from longshore.files import work_folder
from longshore.frames import materialize
from longshore.operators.skew import lookup_join

READY, ORPHAN, CYCLE = "ready", "orphan", "cycle"


def assign_waves(df: DataFrame, id_column: str, parent_column: str) -> DataFrame:
    """Return each id's ``status`` and, if it is ready, its depth (``wave_no``) and ``root_id``.

    A row is ready if its chain of parents ends at a root, an orphan if it ends at an unknown id,
    and part of a cycle if it never ends. Ids must be unique.

    Uses pointer jumping: each iteration advances every unresolved row to its ancestor's ancestor,
    so a depth of d takes about log2(d) iterations. If an iteration resolves no rows, those that
    remain are in a cycle or descend from one.
    """
    work_dir = work_folder(df.sparkSession, "waves")
    node = F.col(id_column)
    parent = F.col(parent_column)
    current = df.select(
        node.alias("id"),
        F.coalesce(parent, node).alias("ancestor"),
        parent.isNotNull().cast("bigint").alias("steps"),
        F.when(parent.isNull(), READY).alias("status"),
    )
    is_resolved = F.col("status").isNotNull()
    resolved_dfs = []
    while True:
        all_nodes = functools.reduce(DataFrame.union, resolved_dfs, current)
        resolved_dfs.append(current.filter(is_resolved))
        progress = Observation()
        advanced = _jump_ancestor_pointers(
            current.filter(~is_resolved), all_nodes
        ).observe(
            progress,
            F.count_if(is_resolved).alias("settled"),
            F.count_if(~is_resolved).alias("open"),
        )
        current = materialize(advanced, work_dir / f"pass-{len(resolved_dfs)}")
        if not all(progress.get.values()):
            break

    is_ready = F.col("status") == READY
    return functools.reduce(DataFrame.union, resolved_dfs, current).select(
        F.col("id").alias(id_column),
        F.coalesce("status", F.lit(CYCLE)).alias("status"),
        F.when(is_ready, F.col("steps")).cast("int").alias("wave_no"),
        F.when(is_ready, F.col("ancestor")).alias("root_id"),
    )


def _jump_ancestor_pointers(unresolved: DataFrame, all_nodes: DataFrame) -> DataFrame:
    """Advance ancestor pointers with a skew-aware join, as ancestors near a root are hot keys."""
    ancestor_lookup = all_nodes.select(
        F.col("id").alias("ancestor"),
        F.struct("ancestor", "steps", "status").alias("above"),
    )
    ancestor_state = F.col("above")
    return lookup_join(unresolved, ancestor_lookup, ["ancestor"]).select(
        "id",
        ancestor_state["ancestor"].alias("ancestor"),
        (F.col("steps") + ancestor_state["steps"]).alias("steps"),
        F.when(ancestor_state.isNull(), ORPHAN)
        .otherwise(ancestor_state["status"])
        .alias("status"),
    )
