"""Broadcast decisions backed by a row count or a proven bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that a join may broadcast.  Broadcast sides here are
# keyed by micro-batch, cycle or directory (a few longs per row), so this keeps
# them within a few hundred MB on every executor.
BROADCAST_ROW_LIMIT = 4_000_000


def broadcast_if_small(df: DataFrame, rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast when ``rows`` (a count or an upper bound) is within ``limit``;
    otherwise leave the choice to the planner and adaptive execution."""
    return F.broadcast(df) if rows <= limit else df
