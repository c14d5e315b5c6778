"""Broadcast only what is proven small.

A side is broadcast when a count shows it holds at most ``broadcast_rows``
rows; otherwise the join stays a shuffle join that scales with the data.  The
count runs over the bounding table, which is the small, cheap input (the
listing-derived work list), not over the large responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

DEFAULT_BROADCAST_ROWS = 1_000_000


def fits(df: DataFrame, broadcast_rows: int | None = None) -> bool:
    """Whether ``df`` has at most ``broadcast_rows`` rows (``0`` means never broadcast).

    Counting stops after ``broadcast_rows + 1`` rows.
    """
    limit = DEFAULT_BROADCAST_ROWS if broadcast_rows is None else broadcast_rows
    if limit <= 0:
        return False
    return df.limit(limit + 1).count() <= limit
