"""Continuous ingest of the three football feeds.

The three landing folders are read as file streams; a micro-batch only tells
which seasons received rows.  For those seasons the loader runs over everything
landed so far.  The loader adds only matches and feed rows not stored yet, so
player and lineup rows that arrive before their match link in a later
micro-batch, a team's rows may arrive in several, and a replayed micro-batch
adds nothing.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchlake import schemas
from matchlake.plans.ingest import ingest_seasons
from matchlake.sources.feeds import (
    FEED_FILES,
    Feeds,
    read_date_overrides,
    read_lineup_feed,
    read_match_feed,
    read_player_feed,
    read_team_aliases,
    stream_path,
    table_path,
)


def start_feed_stream(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Ingest rows as they land into the warehouse at ``root``.

    ``landing`` is the folder the feeds land in, each as one file or as a folder of
    part files.  The rule tables are read whole at each micro-batch.
    """

    def arrivals_of(key: str, schema):
        return spark.readStream.schema(schema).parquet(stream_path(landing, FEED_FILES[key])).select("season")

    arrivals = (
        arrivals_of("match", schemas.MATCH_FEED)
        .unionByName(arrivals_of("player", schemas.PLAYER_FEED_PROVIDER))
        .unionByName(arrivals_of("lineup", schemas.LINEUP_FEED))
    )

    def landed(key: str) -> str:
        return table_path(landing, FEED_FILES[key])

    def load(batch, _batch_id):
        seasons = sorted(r["season"] for r in batch.where(F.col("season").isNotNull()).distinct().collect())
        if not seasons:
            return
        feeds = Feeds(
            read_match_feed(spark, landed("match")),
            read_player_feed(spark, landed("player")),
            read_lineup_feed(spark, landed("lineup")),
            read_team_aliases(spark, landed("aliases")),
            read_date_overrides(spark, landed("overrides")),
        )
        ingest_seasons(spark, feeds, root, seasons, complete_teams=False)

    writer = arrivals.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
