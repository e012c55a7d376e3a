"""Small frames of parameter values built from literals, without a Python-side scan."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def literal_rows(spark: SparkSession, rows: Sequence[Sequence], schema: StructType) -> DataFrame:
    """A frame holding ``rows`` (a handful of parameters), typed by ``schema``.

    The rows become one literal array that the JVM unpacks, so no Python worker
    runs and the optimizer sees a local relation.
    """
    fields = schema.fields
    if not rows:
        cols = [F.lit(None).cast(f.dataType).alias(f.name) for f in fields]
        return spark.range(1).select(*cols).where(F.lit(False))
    structs = [
        F.struct(*[literal(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def literal(value):
    """A literal column; a naive datetime keeps its wall-clock value (timestamp without zone)."""
    if isinstance(value, datetime) and value.tzinfo is None:
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(value)
