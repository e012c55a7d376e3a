"""Join helpers that keep broadcasts behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.rules import MAX_BROADCAST_ROWS


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only when it has at most ``max_rows`` rows.

    Used for rule tables (aliases, overrides) that grow with the number of teams,
    not with games.  Counting them is one cheap job; beyond the bound the frame is
    returned unhinted and the planner (with AQE's runtime statistics) picks a
    shuffle join instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
