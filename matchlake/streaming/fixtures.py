"""Fixtures table maintained from the fixture snapshot stream.

Each micro-batch is merged into the stored table with the same latest-snapshot
rule as the batch load: per fixture, the valid snapshot with the greatest
(polled_at, snapshot_id).  The rule is a max, so it is commutative and
idempotent: a replayed micro-batch after a restart, a redelivered message or a
late older poll leaves the table unchanged.  The stored table keeps the
ordering columns next to the public ones so later merges can compare.

The store is partitioned into hash buckets of ``fixture_id``; a micro-batch
rewrites only the buckets its fixtures fall in, so a small batch costs a small
rewrite however large the table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from matchlake import schemas
from matchlake.operators.documents import FIXTURE_VALUES, fixture_rejects, fixture_snapshots
from matchlake.functions.staging import stage, staged_tables
from matchlake.sources.warehouse import Warehouse

STORE = "fixtures"
REJECTS = "fixture_rejects"
BUCKETS = 16
STORE_SCHEMA = StructType([*schemas.FIXTURE_STORE.fields, StructField("bucket", IntegerType())])


def _latest(rows: DataFrame) -> DataFrame:
    best = rows.groupBy("fixture_id").agg(
        F.max_by(F.struct("polled_at", "snapshot_id", *FIXTURE_VALUES), F.struct("polled_at", "snapshot_id")).alias("s")
    )
    return best.select("fixture_id", "s.*")


def fixture_bucket(n: int = BUCKETS):
    """The storage bucket of a fixture: a hash of its id modulo ``n``."""
    return F.pmod(F.xxhash64("fixture_id"), F.lit(n)).cast("int")


def merge_fixtures(
    spark: SparkSession, batch: DataFrame, root: str, batch_id: int | None = None, buckets: int = BUCKETS
) -> None:
    """Merge a batch of raw snapshots into the fixtures store under ``root``.

    Only the buckets the batch touches are read, merged and replaced (dynamic
    partition overwrite); the merged rows are staged in the shared checkpoint
    folder first, so the write never reads the files it overwrites.  The bucket
    count is fixed for the life of a store; size it so one bucket holds about a
    gigabyte.
    """
    wh = Warehouse(spark, root)
    valid = (
        fixture_snapshots(batch).where(F.col("valid"))
        .select(*schemas.FIXTURE_STORE.fieldNames())
        .withColumn("bucket", fixture_bucket(buckets))
    )
    with staged_tables(spark):
        touched = sorted(r["bucket"] for r in valid.select("bucket").distinct().collect())
        if touched:
            stored = wh.read(STORE, schema=STORE_SCHEMA).where(F.col("bucket").isin(touched))
            merged = stage(_latest(stored.unionByName(valid)).withColumn("bucket", fixture_bucket(buckets)), "fixtures")
            (
                merged.repartition("bucket")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .option("compression", "zstd")
                .partitionBy("bucket")
                .parquet(wh.path(STORE))
            )
    rejects = fixture_rejects(batch)
    if batch_id is None:
        rejects.write.mode("append").parquet(wh.path(REJECTS))
    else:
        # One folder per micro-batch: a replayed batch overwrites its own rejects.
        rejects.write.mode("overwrite").parquet(f"{wh.path(REJECTS)}/batch={batch_id}")


def read_fixtures(spark: SparkSession, root: str) -> DataFrame:
    """The fixtures table: one row per fixture with its parsed JSON payload."""
    stored = Warehouse(spark, root).read(STORE, schema=STORE_SCHEMA)
    return stored.select(
        F.col("fixture_id").alias("id"),
        "fixture_id",
        F.col("kickoff").alias("date"),
        "home_team", "away_team", "home_score", "away_score", "status",
        F.parse_json("raw_json").alias("raw_json"),
    )


def start_fixture_stream(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Stream the snapshot files that land at ``source``, a folder or pattern, into the fixtures store at ``root``.

    Progress lives in ``checkpoint`` (a shared folder), so a stopped query resumes
    where it stopped; a micro-batch replayed after a failure merges to the same
    table.
    """
    reader = spark.readStream.schema(schemas.FIXTURE_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    writer = stream.writeStream.foreachBatch(lambda df, i: merge_fixtures(spark, df, root, i, buckets)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
