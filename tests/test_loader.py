"""Writing jobs: idempotent loads, resume, reload, delete and reset, in fresh folders."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from matchlake.operators import quality
from matchlake.plans import ingest
from matchlake.sources.feeds import Feeds
from matchlake.sources.warehouse import Warehouse

from . import golden


def counts(spark, root):
    return {(r["table_name"], r["season"]): r["rows"] for r in Warehouse(spark, root).row_counts().collect()}


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="matchlake-wh-")


def test_ingest_then_rerun_adds_nothing(spark, root):
    feeds = golden.feeds(spark)
    first = {r["season"]: tuple(r)[1:] for r in ingest.ingest_seasons(spark, feeds, root).collect()}
    assert first == {"2023": (5, 5, 5, 0, 2)}
    again = {r["season"]: tuple(r)[1:] for r in ingest.ingest_seasons(spark, feeds, root).collect()}
    assert again == {"2023": (0, 0, 0, 0, 2)}
    assert counts(spark, root) == {("matches", "2023"): 5, ("player_stats", "2023"): 5, ("lineups", "2023"): 5}
    tables = Warehouse(spark, root).tables()
    assert all(r["violations"] == 0 for r in quality.check_constraints(tables).collect())


def test_requested_season_absent_from_feeds_gives_zeros(spark, root):
    rows = {r["season"]: tuple(r)[1:] for r in ingest.ingest_seasons(spark, golden.feeds(spark), root, ["2019"]).collect()}
    assert rows == {"2019": (0, 0, 0, 0, 0)}


@pytest.mark.parametrize("stop", ["matches", "player_stats"])
def test_resume_after_stop_equals_one_run(spark, root, stop):
    feeds = golden.feeds(spark)
    ingest.ingest_seasons(spark, feeds, root, stop_after=stop)
    ingest.ingest_seasons(spark, feeds, root)
    assert counts(spark, root) == {("matches", "2023"): 5, ("player_stats", "2023"): 5, ("lineups", "2023"): 5}


def test_reload_keeps_stored_values_and_fills_late_team(spark, root):
    feeds = golden.feeds(spark)
    early = Feeds(feeds.match, feeds.player.where(F.col("team") != "Ashford"), feeds.lineup, feeds.aliases, feeds.overrides)
    ingest.ingest_seasons(spark, early, root)
    corrected = golden.match_feed(spark, golden.MATCH_ROWS + [
        (7, "2023", 3, datetime(2024, 1, 6, 18, 0), "Northgate", "Ashford", 0, 0, 0.1, 0.1),
    ])
    # A corrected score arrives in a later row of game 3; the first value still wins and
    # the stored match is never updated.
    later = Feeds(corrected, feeds.player, feeds.lineup, feeds.aliases, feeds.overrides)
    summary = {r["season"]: tuple(r)[1:4] for r in ingest.ingest_seasons(spark, later, root).collect()}
    assert summary == {"2023": (0, 1, 0)}
    stored = Warehouse(spark, root).read("matches").where(F.col("away_team") == "Ashford").first()
    assert (stored["home_score"], stored["away_score"]) == (3, 0)


def test_quarantine_off_raises_before_any_write(spark, root):
    feeds = golden.feeds(spark)
    bad = golden.match_feed(spark, golden.MATCH_ROWS + [
        (9, "2023", None, datetime(2024, 2, 1), "X", "Y", 1, 1, 1.0, 1.0),
    ])
    with pytest.raises(ValueError):
        ingest.ingest_seasons(spark, Feeds(bad, feeds.player, feeds.lineup, feeds.aliases, feeds.overrides), root, on_error="raise")
    assert counts(spark, root) == {}


def test_delete_matches_removes_children_and_leaves_no_ghosts(spark, root):
    feeds = golden.feeds(spark)
    ingest.ingest_seasons(spark, feeds, root)
    keys = Warehouse(spark, root).read("matches").where(F.col("home_team") == "Bexley Rovers").select(
        "season", "date", "home_team", "away_team"
    )
    left = {(r["table_name"], r["season"]): r["rows"] for r in ingest.delete_matches(spark, root, keys).collect()}
    assert left == {("matches", "2023"): 4, ("player_stats", "2023"): 3, ("lineups", "2023"): 3}
    assert quality.ghost_ids(Warehouse(spark, root).tables()).count() == 0


def test_delete_everything_drops_the_season(spark, root):
    feeds = golden.feeds(spark)
    ingest.ingest_seasons(spark, feeds, root)
    keys = Warehouse(spark, root).read("matches").select("season", "date", "home_team", "away_team")
    assert ingest.delete_matches(spark, root, keys).count() == 0


def test_reset_then_ingest_equals_first_load(spark, root):
    feeds = golden.feeds(spark)
    ingest.ingest_seasons(spark, feeds, root)
    rows = {r["season"]: tuple(r)[1:] for r in ingest.reset_and_ingest(spark, feeds, root, reset=True).collect()}
    assert rows == {"2023": (5, 5, 5, 0, 2)}


def test_incremental_runs_resume_from_the_log(spark, root):
    feeds = golden.feeds(spark)
    cutoff = golden.FETCHED
    ingest.incremental_ingest(spark, feeds, root, [cutoff])
    before = counts(spark, root)
    ingest.incremental_ingest(spark, feeds, root, [cutoff])
    assert counts(spark, root) == before == {("matches", "2023"): 5, ("player_stats", "2023"): 5, ("lineups", "2023"): 5}


def test_reset_empties_a_warehouse_whatever_the_overwrite_mode(spark):
    feeds, root = golden.feeds(spark), tempfile.mkdtemp(prefix="matchlake-wh-")
    ingest.incremental_ingest(spark, feeds, root, [golden.FETCHED])
    loaded = sorted(map(tuple, Warehouse(spark, root).row_counts().collect()))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        Warehouse(spark, root).reset()
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    assert Warehouse(spark, root).row_counts().collect() == []
    ingest.incremental_ingest(spark, feeds, root, [golden.FETCHED])
    assert sorted(map(tuple, Warehouse(spark, root).row_counts().collect())) == loaded


def test_a_season_label_may_hold_a_slash(spark):
    feeds, root = golden.feeds(spark), tempfile.mkdtemp(prefix="matchlake-wh-")
    renamed = Feeds(*(f.withColumn("season", F.lit("2023/24")) for f in (feeds.match, feeds.player, feeds.lineup)), feeds.aliases, feeds.overrides)
    ingest.ingest_seasons(spark, renamed, root)
    keys = Warehouse(spark, root).read("matches").select("season", "date", "home_team", "away_team")
    ingest.delete_matches(spark, root, keys)
    assert Warehouse(spark, root).row_counts().collect() == []


def corrected_feed(spark):
    """The golden feed with later deliveries: a new xG without scores, and a game under another name."""
    return golden.match_feed(spark, golden.MATCH_ROWS + [
        (7, "2023", 3, datetime(2024, 1, 6, 18, 0), "Northgate", "Ashford", None, None, float("nan"), 0.45),
        (8, "2023", 4, datetime(2024, 1, 14, 18, 0), "Ashford FC", "Eastvale", 2, 1, 1.10, 0.90),
    ])


def stored_matches(spark, root):
    return {r["home_team"]: tuple(r) for r in Warehouse(spark, root).read("matches").collect()}


def test_corrections_update_values_and_keep_ids(spark, root):
    feeds = golden.feeds(spark)
    ingest.ingest_seasons(spark, feeds, root)
    before = stored_matches(spark, root)
    changes = {r["home_team"]: tuple(float(v) for v in r[4:]) for r in ingest.apply_corrections(spark, corrected_feed(spark), root).collect()}
    assert changes == {
        "Bexley Rovers": (0, 9, 2, 9, 0.6, 0.6, 1.75, 9.99),
        "Northgate": (3, 3, 0, 0, 2.5, 2.5, 0.3, 0.45),
    }
    after = stored_matches(spark, root)
    assert {team: row[:4] for team, row in after.items()} == {team: row[:4] for team, row in before.items()}
    assert {team for team in after if after[team] != before[team]} == set(changes)
    assert ingest.apply_corrections(spark, corrected_feed(spark), root).count() == 0
    ingest.ingest_seasons(spark, feeds, root)
    assert stored_matches(spark, root) == after
    assert quality.ghost_ids(Warehouse(spark, root).tables()).count() == 0


def test_a_stopped_correction_loses_no_match(spark, root, monkeypatch):
    ingest.ingest_seasons(spark, golden.feeds(spark), root)

    def stop(warehouse, df, name, seasons):
        # The season is gone and the new files are not there yet.
        replace(warehouse, df.where("false"), name, seasons)
        raise RuntimeError("stopped")

    replace = Warehouse.replace_seasons
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "replace_seasons", stop)
        with pytest.raises(RuntimeError):
            ingest.apply_corrections(spark, corrected_feed(spark), root)
    assert not stored_matches(spark, root)
    assert ingest.apply_corrections(spark, corrected_feed(spark), root).count() == 0
    assert counts(spark, root)["matches", "2023"] == 5
    assert stored_matches(spark, root)["Bexley Rovers"][4:6] == (9, 9)


def test_corrections_of_an_empty_warehouse(spark, root):
    assert ingest.apply_corrections(spark, corrected_feed(spark), root).count() == 0
