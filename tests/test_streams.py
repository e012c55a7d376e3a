"""Streams: the fixtures table survives restarts, repeats and late polls."""

from __future__ import annotations

import os
import shutil
import tempfile
from datetime import datetime

import pytest

from matchlake import schemas
from matchlake.operators.documents import latest_fixtures
from matchlake.plans import ingest, jobs
from matchlake.sources.feeds import load_feeds
from matchlake.sources.warehouse import Warehouse, table_row_counts
from matchlake.streaming.feeds import start_feed_stream
from matchlake.streaming.fixtures import read_fixtures, start_fixture_stream

# Snapshots made up for the test: fixture 1 polled three times (the last one arrives
# late), an exact repeat of a message, and one truncated payload.
SNAPSHOTS = [
    [(1, 1, datetime(2024, 1, 1, 18, 0), datetime(2024, 1, 1, 18), "A", "B", None, None, "scheduled", '{"s": 1}'),
     (3, 1, datetime(2024, 1, 1, 20, 0), datetime(2024, 1, 1, 18), "A", "B", 2, 1, "finished", '{"s": 3}')],
    [(3, 1, datetime(2024, 1, 1, 20, 0), datetime(2024, 1, 1, 18), "A", "B", 2, 1, "finished", '{"s": 3}'),
     (4, 2, datetime(2024, 1, 2, 18, 0), datetime(2024, 1, 2, 18), "C", "D", 0, 0, "live", '{"s": 4'),
     (5, 2, datetime(2024, 1, 2, 17, 0), datetime(2024, 1, 2, 18), "C", "D", None, None, "scheduled", '{"s": 5}')],
    [(2, 1, datetime(2024, 1, 1, 19, 0), datetime(2024, 1, 1, 18), "A", "B", 1, 1, "live", '{"s": 2}')],
]


def test_stream_with_restarts_equals_batch_load(spark):
    landing = tempfile.mkdtemp(prefix="matchlake-landing-")
    store = tempfile.mkdtemp(prefix="matchlake-fixtures-")
    checkpoint = tempfile.mkdtemp(prefix="matchlake-stream-cp-")
    for i, rows in enumerate(SNAPSHOTS):
        spark.createDataFrame(rows, schemas.FIXTURE_FEED).coalesce(1).write.parquet(f"{landing}/batch{i}")
    # Each restart picks up only the files that landed since the last one.
    for i in range(len(SNAPSHOTS)):
        q = start_fixture_stream(spark, f"{landing}/batch*", store, checkpoint, max_files_per_trigger=1)
        q.awaitTermination(300)
    got = {r["fixture_id"]: (r["status"], r["home_score"]) for r in read_fixtures(spark, store).collect()}
    assert got == {1: ("finished", 2), 2: ("scheduled", None)}
    every = spark.createDataFrame([r for rows in SNAPSHOTS for r in rows], schemas.FIXTURE_FEED)
    batch = {r["fixture_id"]: (r["status"], r["home_score"]) for r in latest_fixtures(every).collect()}
    assert batch == got


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_tables_landed_as_files_or_folders(spark, sf001, parts):
    landing = tempfile.mkdtemp(prefix="matchlake-landing-")
    for name in ("match_feed", "player_feed", "lineup_feed", "team_aliases", "date_overrides", "fixture_feed"):
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        if parts > 1:
            table.repartition(parts).write.parquet(f"{landing}/{name}.parquet")
        else:
            shutil.copy(f"{sf001}/{name}.parquet", landing)
    assert jobs.stream_fixture_status(spark, landing).count() == jobs.load_fixtures(spark, landing).count() > 0
    streamed = {tuple(r) for r in jobs.stream_ingest_feeds(spark, landing).collect()}
    expected = {tuple(r) for r in table_row_counts(ingest.first_load(load_feeds(spark, landing))).collect()}
    assert streamed == expected


def test_rejected_snapshots_and_free_queries(spark, sf001):
    stored = jobs.load_fixtures(spark, sf001).count()
    rejects = jobs.fixture_rejects(spark, sf001)
    assert stored > 0 and rejects.count() == rejects.select("snapshot_id").distinct().count()
    reasons = {r["reason"] for r in jobs.article_rejects(spark, sf001).select("reason").distinct().collect()}
    assert reasons <= {"invalid_json", "missing_embedding", "wrong_length"}
    assert jobs.warehouse_sql(spark, sf001, "SELECT count(*) FROM matches").first()[0] > 0


def test_feed_stream_keeps_team_rows_that_arrive_in_parts(spark, sf001):
    source = os.path.join(os.path.dirname(sf001), "sf0.001")
    folder = tempfile.mkdtemp(prefix="matchlake-parts-")
    landing, root = f"{folder}/landing", f"{folder}/warehouse"

    def land(name, condition="true"):
        rows = spark.read.parquet(f"{source}/{name}.parquet").where(condition)
        rows.coalesce(1).write.mode("append").parquet(f"{landing}/{name}.parquet")

    for name in ("match_feed", "team_aliases", "date_overrides"):
        land(name)
    for rest in (0, 1):
        land("player_feed", f"src_row % 2 = {rest}")
        land("lineup_feed", f"src_row % 2 = {rest}")
        stream = start_feed_stream(spark, landing, root, f"{folder}/checkpoint")
        stream.awaitTermination()
    once = ingest.first_load(load_feeds(spark, source))
    parts = Warehouse(spark, root).tables()
    for table in ("player_stats", "lineups"):
        expected = sorted((r["id"], r["match_id"]) for r in getattr(once, table).select("id", "match_id").collect())
        assert sorted((r["id"], r["match_id"]) for r in getattr(parts, table).select("id", "match_id").collect()) == expected
        assert expected
