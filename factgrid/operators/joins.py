"""Joins against small derived tables with a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows broadcast to every task; above it the join shuffles.
BROADCAST_MAX_ROWS = 100_000


def join_small(
    big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Join `small` into `big`, broadcasting it only when its row count is proven small.

    The count is one cheap action on an already aggregated frame. Past the
    bound the join falls back to a shuffle, where adaptive execution splits
    skewed partitions.
    """
    n = small.count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on, how)
