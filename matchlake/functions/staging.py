"""Intermediate tables in the folder that all executors share.

A staged table cuts the lineage like a checkpoint: it is computed once, survives
lost executors, and later reads of it prune columns and push filters.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_made: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that ``spark.checkpoint.dir`` names.

    Only a local session without that setting gets a temporary folder of its own;
    on a cluster a machine-local folder would lose data, so there it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs stage their tables in that shared folder")
        root = tempfile.mkdtemp(prefix="matchlake-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """The path of a new, unique folder under the shared folder."""
    path = f"{checkpoint_root(spark)}/matchlake/{name}-{uuid.uuid4().hex[:12]}"
    _made.add(path)
    return path


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back."""
    spark = df.sparkSession
    path = scratch_folder(spark, f"stage-{name}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release(spark: SparkSession, paths: set[str] | None = None) -> None:
    """Delete folders that this process made with ``scratch_folder`` (all of them by default).

    Call it once results that read staged tables are written.
    """
    jvm = spark.sparkContext._jvm
    for path in sorted((_made if paths is None else paths) & _made):
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
        _made.discard(path)


@contextmanager
def staged_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the folders made inside the block when it ends."""
    before = set(_made)
    try:
        yield
    finally:
        release(spark, _made - before)
