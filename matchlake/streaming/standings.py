"""The league table of every season, kept up to date while match results stream in.

Each micro-batch is reduced to one row per game: for every value the first delivery that has
it, with its place in the feed.  These rows are stored by season and micro-batch.  Taking the
earliest delivery over all of them gives the same game whatever the batches were, so repeats
and a replayed micro-batch, which overwrites its own rows, change nothing.  Only the tables of
the seasons that a batch touches are computed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from matchlake import schemas
from matchlake.functions.columns import nan_to_null
from matchlake.operators.analytics import standings_all_seasons
from matchlake.operators.clean import GAME_VALUES, XG_COLUMNS
from matchlake.operators.load import match_candidates
from matchlake.sources.warehouse import Warehouse, by_season

GAMES, TABLE = "games", "standings"
STANDINGS = StructType().add("season", "string").add("rank", "integer").add("team", "string")
for _total in ("points", "gf", "ga", "gd"):
    STANDINGS.add(_total, "long")


def first_values(rows: DataFrame) -> DataFrame:
    """One row per game with the first known delivery of each value, as (src_row, value)."""

    def delivery(name: str):
        value = nan_to_null(name) if name in XG_COLUMNS else F.col(name)
        return F.when(value.isNotNull(), F.struct("src_row", value.alias("value")))

    keyed = rows.where(F.col("season").isNotNull() & F.col("game_id").isNotNull())
    return keyed.groupBy("season", "game_id").agg(*[F.min(delivery(c)).alias(c) for c in GAME_VALUES])


def _games(spark: SparkSession, store: Warehouse) -> DataFrame:
    """All stored games, as the loader would collapse them."""
    kinds = {f.name: f.dataType for f in schemas.MATCH_FEED}
    fields = [f"{c} struct<src_row: bigint, value: {kinds[c].simpleString()}>" for c in GAME_VALUES]
    schema = StructType.fromDDL(", ".join(["game_id bigint", *fields, "season string", "batch bigint"]))
    rows = store.read(GAMES, schema=schema)
    return rows.groupBy("season", "game_id").agg(*[F.min(c)["value"].alias(c) for c in GAME_VALUES])


def read_standings(spark: SparkSession, root: str) -> DataFrame:
    """The tables as of the last finished micro-batch."""
    return Warehouse(spark, root).read(TABLE, schema=STANDINGS).select(*STANDINGS.fieldNames())


def start_standings_stream(
    spark: SparkSession, feed: str, root: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    """Keep the tables in the folder ``root`` up to date from match rows that land at ``feed``."""
    store = Warehouse(spark, root)

    def update(batch: DataFrame, number: int) -> None:
        rows = first_values(batch).withColumn("batch", F.lit(number))
        rows.write.partitionBy("season", "batch").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(store.path(GAMES))
        touched = [r["season"] for r in batch.select("season").distinct().collect() if r["season"] is not None]
        if touched:
            games = _games(spark, store).where(F.col("season").isin(touched))
            by_season(standings_all_seasons(match_candidates(games))).write.partitionBy("season").mode("overwrite").option(
                "partitionOverwriteMode", "dynamic").parquet(store.path(TABLE))

    reader = spark.readStream.schema(schemas.MATCH_FEED)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(feed).writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
