"""A SparkSession configured for the loader and the reports."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "matchlake", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Build or reuse a session with AQE (skew joins, partition coalescing) switched on.

    ``spark.checkpoint.dir`` must name a folder every executor can reach; the
    loader stages data there.  Pass it in ``conf`` when the cluster does not set it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint)
    return spark
