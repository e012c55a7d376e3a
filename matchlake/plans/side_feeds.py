"""Loads of the side feeds into their own tables: fixture status and news articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.functions.frames import literal
from matchlake.operators.documents import article_checks, assert_unique_article_ids, new_articles
from matchlake.rules import EMBEDDING_DIM
from matchlake.sources.warehouse import Warehouse
from matchlake.streaming.fixtures import merge_fixtures, read_fixtures

ARTICLES = "news_articles"
ARTICLE_REJECTS = "news_rejects"


def store_fixtures(spark: SparkSession, snapshots: DataFrame, root: str) -> DataFrame:
    """Upsert a batch of fixture snapshots into the fixtures table at ``root`` and read it back.

    Newer polls replace stored rows; invalid payloads go to ``fixture_rejects``.
    Loading the same snapshots again, or in other batches, gives the same table.
    """
    merge_fixtures(spark, snapshots, root)
    return read_fixtures(spark, root)


def store_articles(spark: SparkSession, feed: DataFrame, root: str, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Insert articles for urls not stored yet into ``news_articles`` at ``root``; read it back.

    Rows with invalid JSON or a wrong vector length are appended to
    ``news_rejects`` with their reason.  Missing publication times take the
    load's start time, one value for the whole run.
    """
    store = Warehouse(spark, root)
    started = literal(spark.range(1).select(F.localtimestamp()).first()[0])
    stored = store.read(ARTICLES, schema=schemas.NEWS_ARTICLES)
    added = new_articles(feed, stored, started, dim)
    assert_unique_article_ids(added, stored)
    added.write.mode("append").parquet(store.path(ARTICLES))
    rejects = article_checks(feed, dim).where(F.col("reason").isNotNull()).select("url", "title", "reason")
    rejects.write.mode("append").parquet(store.path(ARTICLE_REJECTS))
    return store.read(ARTICLES, schema=schemas.NEWS_ARTICLES)
