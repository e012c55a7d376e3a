"""Season-partitioned Parquet warehouse: ``matches``, ``player_stats`` and ``lineups``.

Tables live under one root per league as ``<root>/<table>/season=<label>/``.  Reads
always pass the table schema, so ``season`` stays text and a missing or empty
table reads as an empty frame.  Writes go through Spark's own commit protocol:
appends add files, and rewrites use Spark's overwrite modes, never file-system
deletes by hand.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlake import schemas
from matchlake.functions.metrics import SeasonCounter
from matchlake.sources.feeds import for_seasons

CHILD_TABLES = ("player_stats", "lineups")
TABLE_ORDER = ("matches", "player_stats", "lineups")


class Tables:
    """The three warehouse tables as DataFrames, stored or derived.

    Each table may be given as a DataFrame or as a zero-argument function that
    builds it; a function runs on first access only, so a report that needs
    only ``matches`` never plans the player and lineup linking.
    """

    def __init__(self, matches, player_stats, lineups):
        self._parts = {"matches": matches, "player_stats": player_stats, "lineups": lineups}

    def get(self, name: str) -> DataFrame:
        part = self._parts[name]
        if callable(part):
            part = self._parts[name] = part()
        return part

    @property
    def matches(self) -> DataFrame:
        return self.get("matches")

    @property
    def player_stats(self) -> DataFrame:
        return self.get("player_stats")

    @property
    def lineups(self) -> DataFrame:
        return self.get("lineups")

    def for_seasons(self, seasons: Iterable[str] | None) -> Tables:
        return Tables(
            *(lambda n=n: for_seasons(self.get(n), seasons) for n in TABLE_ORDER)
        )


#: Cutoffs of the finished incremental runs.
RUN_LOG_TABLE = "_ingest_runs"
#: Match rows that an update is about to put in place of the stored ones; empty between updates.
PENDING_TABLE = "_pending_matches"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """A typed frame with no rows that the optimizer sees as empty.

    A filter on a false literal folds into an empty local relation, so joins
    against it disappear from the plan instead of scanning anything.
    """
    cols = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    return spark.range(1).select(*cols).where(F.lit(False))


class Warehouse:
    """A warehouse root and the typed reads and writes of its tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """A table read with its schema; a table never written reads as empty."""
        schema = schema or schemas.WAREHOUSE_TABLES[name]
        if not path_exists(self.spark, self.path(name)):
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def tables(self, seasons: Sequence[str] = ()) -> Tables:
        """Stored tables, pruned to ``seasons`` when given."""
        return Tables(*(self.read(t) for t in TABLE_ORDER)).for_seasons(seasons)

    def append(self, df: DataFrame, name: str) -> None:
        """Append rows to a season-partitioned table."""
        self._writer(df, name).mode("append").parquet(self.path(name))

    def replace_seasons(self, df: DataFrame, name: str, seasons: Sequence[str]) -> dict[str, int]:
        """Replace the listed season partitions of a table by the rows of ``df``.

        ``df`` must not read the partitions it replaces (stage it first).  Seasons
        with rows are rewritten in one dynamic-overwrite job that also counts them;
        a season left with no rows is overwritten by an empty partition, so it
        reads as absent.  Returns the rows written per season.
        """
        seasons = sorted(set(seasons))
        counter = SeasonCounter(name, seasons)
        (
            self._writer(counter.attach(by_season(df.where(F.col("season").isin(seasons)))), name)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.path(name))
        )
        counts = counter.counts()
        escape = self.spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
        schema = schemas.WAREHOUSE_TABLES.get(name) or df.schema
        data_schema = StructType([f for f in schema.fields if f.name != "season"])
        for season, n in counts.items():
            if n == 0:
                (
                    empty_frame(self.spark, data_schema)
                    .write.mode("overwrite")
                    .parquet(f"{self.path(name)}/season={escape(season)}")
                )
        return counts

    def reset(self) -> None:
        """Replace all three tables with empty ones, children first, and forget finished incremental runs."""
        if path_exists(self.spark, self.path(PENDING_TABLE)):
            self.clear_pending()
        for name in (*CHILD_TABLES, "matches"):
            empty = empty_frame(self.spark, schemas.WAREHOUSE_TABLES[name])
            # Static, whatever the session says: a dynamic overwrite would keep every partition.
            self._writer(empty, name).mode("overwrite").option("partitionOverwriteMode", "static").parquet(self.path(name))
        if path_exists(self.spark, self.path(RUN_LOG_TABLE)):
            empty_frame(self.spark, schemas.INGEST_RUN_LOG).write.mode("overwrite").parquet(self.path(RUN_LOG_TABLE))

    def clear_pending(self) -> None:
        """Forget the pending match rows."""
        empty_frame(self.spark, schemas.MATCHES).write.mode("overwrite").parquet(self.path(PENDING_TABLE))

    def row_counts(self) -> DataFrame:
        """(table_name, season, rows) for every season present in each table."""
        return table_row_counts(self.tables())

    @staticmethod
    def _writer(df: DataFrame, name: str):
        return df.write.partitionBy("season").option("compression", "zstd")


def by_season(df: DataFrame) -> DataFrame:
    """``df`` dealt out for a write by season: files follow the bytes of a season, not the number of tasks."""
    return df.hint("rebalance", "season")


def register_views(tables: Tables, prefix: str = "") -> None:
    """Expose the three tables to ``spark.sql`` as temporary views."""
    for name in TABLE_ORDER:
        tables.get(name).createOrReplaceTempView(f"{prefix}{name}")


def table_row_counts(tables: Tables) -> DataFrame:
    """(table_name, season, rows) of each table and season with rows."""
    parts = [
        tables.get(t).groupBy("season").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), "season", "rows"
        )
        for t in TABLE_ORDER
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
