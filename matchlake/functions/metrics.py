"""Per-season row counts gathered while a write runs, without a second pass."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class SeasonCounter:
    """Counts rows per season of a DataFrame during whatever action consumes it."""

    def __init__(self, name: str, seasons: Sequence[str], cond: Column | None = None):
        self.seasons = list(seasons)
        self.observation = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
        metrics = []
        for i, season in enumerate(self.seasons):
            hit = F.col("season") == F.lit(season)
            if cond is not None:
                hit = hit & cond
            metrics.append(F.count_if(hit).alias(f"s{i}"))
        self.metrics = metrics or [F.count(F.lit(1)).alias("all")]

    def attach(self, df: DataFrame) -> DataFrame:
        return df.observe(self.observation, *self.metrics)

    def counts(self) -> dict[str, int]:
        got = self.observation.get
        return {s: int(got.get(f"s{i}") or 0) for i, s in enumerate(self.seasons)}
