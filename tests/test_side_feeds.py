"""Fixture and article loads: one row per key, rejects set aside, reruns change nothing."""

from __future__ import annotations

import tempfile
from datetime import datetime

from matchlake import schemas
from matchlake.operators import quality
from matchlake.plans.ingest import first_load
from matchlake.plans.side_feeds import store_articles, store_fixtures
from matchlake.sources.feeds import load_feeds

# Articles made up for the test: a repeat, an edited refetch one hour later, a truncated
# body, a short vector and a missing vector.
ARTICLES = [
    ("https://a.example/1", "First", datetime(2024, 1, 1, 10), '{"body": "x"}', [0.1, 0.2, 0.3]),
    ("https://a.example/1", "First", datetime(2024, 1, 1, 10), '{"body": "x"}', [0.1, 0.2, 0.3]),
    ("https://a.example/1", "First, edited", datetime(2024, 1, 1, 11), '{"body": "y"}', [0.1, 0.2, 0.3]),
    ("https://a.example/2", "Second", None, '{"body": "z"}', [0.4, 0.5, 0.6]),
    ("https://a.example/3", "Broken", datetime(2024, 1, 2), '{"body": "trunc', [0.1, 0.2, 0.3]),
    ("https://a.example/4", "Short", datetime(2024, 1, 2), '{"body": "s"}', [0.1]),
    ("https://a.example/5", "None", datetime(2024, 1, 2), '{"body": "n"}', None),
]


def test_articles_unique_by_url_with_checked_vectors(spark):
    root = tempfile.mkdtemp(prefix="matchlake-articles-")
    feed = spark.createDataFrame(ARTICLES, schemas.NEWS_FEED)
    table = {r["url"]: r for r in store_articles(spark, feed, root, dim=3).collect()}
    assert sorted(table) == ["https://a.example/1", "https://a.example/2"]
    assert table["https://a.example/1"]["title"] == "First, edited"
    assert table["https://a.example/2"]["published_date"] is not None
    again = store_articles(spark, feed, root, dim=3)
    assert again.count() == 2
    rejects = spark.read.parquet(f"{root}/news_rejects").where("url = 'https://a.example/3'").first()
    assert rejects["reason"] == "invalid_json"


def test_fixture_batches_in_any_order_give_the_same_table(spark):
    rows = [
        (1, 1, datetime(2024, 1, 1, 18), datetime(2024, 1, 1, 18), "A", "B", None, None, "scheduled", '{"s": 1}'),
        (2, 1, datetime(2024, 1, 1, 20), datetime(2024, 1, 1, 18), "A", "B", 2, 1, "finished", '{"s": 2}'),
        (3, 2, datetime(2024, 1, 2, 18), datetime(2024, 1, 2, 18), "C", "D", 0, 0, "live", '{"s": 3'),
    ]
    forward, backward = tempfile.mkdtemp(), tempfile.mkdtemp()
    for r in rows:
        store_fixtures(spark, spark.createDataFrame([r], schemas.FIXTURE_FEED), forward)
    for r in reversed(rows):
        store_fixtures(spark, spark.createDataFrame([r], schemas.FIXTURE_FEED), backward)
    a = sorted((r["fixture_id"], r["status"]) for r in store_fixtures(spark, spark.createDataFrame([], schemas.FIXTURE_FEED), forward).collect())
    b = sorted((r["fixture_id"], r["status"]) for r in store_fixtures(spark, spark.createDataFrame([], schemas.FIXTURE_FEED), backward).collect())
    assert a == b == [(1, "finished")]


def test_sketch_estimates_stay_within_five_percent(spark, sf001):
    tables = first_load(load_feeds(spark, sf001))
    exact = {r["season"]: r for r in quality.audit_all_seasons(tables).where("check = 'sync'").collect()}
    for row in quality.approx_season_volume(tables).collect():
        total, with_stats, with_lineups = (int(x) for x in exact[row["season"]]["observed"].split("/"))
        assert row["total_matches"] == total
        assert abs(row["matches_with_stats"] - with_stats) <= 0.05 * with_stats
        assert abs(row["matches_with_lineups"] - with_lineups) <= 0.05 * with_lineups
