"""Loads for the side feeds: fixture status snapshots and scraped news articles.

Both keep one row per natural key (fixture_id, url) chosen by a max-by over an
ordering key, which is order-independent: loading in any order or in batches
gives the same table, and redelivered messages change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.rules import EMBEDDING_DIM

FIXTURE_VALUES = ("kickoff", "home_team", "away_team", "home_score", "away_score", "status", "raw_json")


def whole_json(feed: DataFrame, column: str) -> Column:
    """Whether a text is one complete JSON value with nothing but white space around it.

    Spark's parser stops after the first value, whatever follows.  So the text is put into an
    array before its own digest, which only comes second if the text is one whole value.
    """
    # JSON allows an object to repeat a key; the last value counts.
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    digest = F.sha1(F.col(column).cast("binary"))
    array = F.try_parse_json(F.concat(F.lit("["), column, F.lit(',"'), digest, F.lit('"]')))
    return F.coalesce(F.try_variant_get(array, "$[1]", "string") == digest, F.lit(False))


def fixture_snapshots(feed: DataFrame) -> DataFrame:
    """Snapshots with a ``valid`` flag: the payload is one complete JSON value."""
    return feed.withColumn("valid", whole_json(feed, "raw_json"))


def fixture_rejects(feed: DataFrame) -> DataFrame:
    """Snapshots set aside because their payload is not valid JSON."""
    return fixture_snapshots(feed).where(~F.col("valid")).select(
        "snapshot_id", "fixture_id", "polled_at", F.lit("invalid_json").alias("reason")
    )


def latest_fixtures(snapshots: DataFrame) -> DataFrame:
    """One row per fixture from its valid snapshot with the latest poll (ties: larger snapshot_id).

    ``snapshots`` holds the raw feed columns; invalid payloads take no part.  The
    JSON is parsed once, for the winning snapshot only.  ``id`` is the fixture id
    itself, already a unique 64-bit key.
    """
    valid = fixture_snapshots(snapshots).where(F.col("valid"))
    best = valid.groupBy("fixture_id").agg(
        F.max_by(F.struct(*FIXTURE_VALUES), F.struct("polled_at", "snapshot_id")).alias("s")
    )
    return best.select(
        F.col("fixture_id").alias("id"),
        "fixture_id",
        F.col("s.kickoff").alias("date"),
        F.col("s.home_team").alias("home_team"),
        F.col("s.away_team").alias("away_team"),
        F.col("s.home_score").alias("home_score"),
        F.col("s.away_score").alias("away_score"),
        F.col("s.status").alias("status"),
        F.parse_json("s.raw_json").alias("raw_json"),
    )


def article_checks(feed: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """News rows with the reason they cannot be stored, null when valid."""
    return feed.withColumn(
        "reason",
        F.when(~whole_json(feed, "content_json"), "invalid_json")
        .when(F.col("embedding").isNull(), "missing_embedding")
        .when(F.size("embedding") != dim, "wrong_length"),
    )


def new_articles(feed: DataFrame, stored: DataFrame | None, load_time, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Articles for urls not stored yet, one per url.

    Per url the valid row with the latest publication (null counts as earliest),
    ties to the greatest title and then content, wins.  A missing publication time becomes the
    load's start time ``load_time`` (one value per run).  ``id`` hashes the url;
    the caller checks it for collisions.
    """
    valid = article_checks(feed, dim).where(F.col("reason").isNull())
    best = valid.groupBy("url").agg(
        F.max_by(F.struct("title", "published_date", "content_json", "embedding"),
                 F.struct("published_date", "title", "content_json", "embedding")).alias("a")
    )
    if stored is not None:
        best = best.join(stored.select("url"), "url", "left_anti")
    return best.select(
        F.xxhash64(F.lit("article"), "url").alias("id"),
        "url",
        F.col("a.title").alias("title"),
        F.coalesce(F.col("a.published_date"), F.lit(load_time).cast("timestamp_ntz")).alias("published_date"),
        F.parse_json("a.content_json").alias("content_json"),
        F.col("a.embedding").alias("embedding"),
    )


def assert_unique_article_ids(new: DataFrame, stored: DataFrame | None) -> None:
    ids = new.select("id", "url")
    if stored is not None:
        ids = ids.unionByName(stored.select("id", "url").join(new.select("id"), "id", "left_semi"))
    clash = ids.groupBy("id").agg(F.count_distinct("url").alias("n")).where(F.col("n") > 1).limit(1).collect()
    if clash:
        raise ValueError(f"article id collision for id {clash[0]['id']}")
