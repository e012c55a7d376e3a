"""Golden results on the hand-made season, worked out by hand from the rules."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from matchlake.operators import analytics, load, quality
from matchlake.operators.clean import collapse_games
from matchlake.plans.ingest import first_load

from . import golden


@pytest.fixture(scope="module")
def feeds(spark):
    return golden.feeds(spark)


@pytest.fixture(scope="module")
def tables(feeds):
    return first_load(feeds)


def test_collapse_takes_first_non_null_per_column(feeds):
    games = {r["game_id"]: r for r in collapse_games(feeds.match).collect()}
    assert len(games) == 5
    g1 = games[1]
    assert (g1["home_goals"], g1["away_goals"]) == (0, 2)
    assert (g1["home_xg"], g1["away_xg"]) == (0.60, 1.75)
    assert g1["n_rows"] == 2


def test_lineup_links_and_starters(feeds, tables):
    links = load.lineup_links(feeds.lineup, tables.matches, feeds.aliases, feeds.overrides).collect()
    assert sorted(r["src_row"] for r in links) == [1, 2, 3, 4, 5]
    assert [r["src_row"] for r in links if not r["is_starter"]] == [2]
    row3 = [r for r in links if r["src_row"] == 3][0]
    eastvale_game = tables.matches.where(F.col("home_team") == "Eastvale").first()
    assert row3["match_id"] == eastvale_game["id"]


def test_table_counts(tables):
    row = analytics.table_counts(tables.matches, tables.player_stats, tables.lineups).first()
    assert tuple(row) == (5, 5, 5)


def test_season_volume(tables):
    row = quality.season_volume(tables, "2023").first()
    assert (row["total_matches"], row["matches_with_stats"], row["matches_with_lineups"]) == (5, 4, 3)


def test_standings(tables):
    rows = [tuple(r) for r in analytics.standings(tables.matches, "2023", k=5).collect()]
    assert rows == [
        (1, "Northgate", 7, 6, 1, 5),
        (2, "Ashford", 3, 2, 4, -2),
        (3, "Eastvale", 1, 2, 3, -1),
        (4, "Bexley Rovers", 1, 1, 3, -2),
    ]


def test_xg_underperformers(tables):
    rows = [tuple(r) for r in analytics.xg_underperformers(tables.player_stats).collect()]
    assert rows == [
        ("P3", "Ashford", 2, Decimal("6.00"), Decimal("-4.00")),
        ("P1", "Northgate", 3, Decimal("5.01"), Decimal("-2.01")),
    ]


def test_buildup_leaders_strict_threshold(tables):
    rows = [tuple(r) for r in analytics.buildup_leaders(tables.player_stats, min_minutes=45).collect()]
    assert rows == [("P1", "Northgate", 179, Decimal("0.75"))]


def test_fouls_per_game(tables):
    rows = [tuple(r) for r in analytics.fouls_per_game(tables.lineups).collect()]
    assert rows == [
        ("Eastvale", 1, 3, Decimal("3.0")),
        ("Northgate", 2, 5, Decimal("2.5")),
        ("Ashford", 1, 1, Decimal("1.0")),
        ("Bexley Rovers", 1, 0, Decimal("0.0")),
    ]


def test_matches_without_children(tables):
    no_stats = [(r["home_team"], r["away_team"]) for r in quality.matches_without(tables, "2023", "player_stats").collect()]
    no_lineups = [(r["home_team"], r["away_team"]) for r in quality.matches_without(tables, "2023", "lineups").collect()]
    assert no_stats == [("Dunmore", "Northgate")]
    assert no_lineups == [("Ashford", "Eastvale"), ("Dunmore", "Northgate")]


def test_tagged_ids_and_ghosts(tables):
    assert quality.tagged_match_ids(tables, "2023").count() == 15
    assert quality.ghost_ids(tables).count() == 0


def test_season_audit_verdicts(spark, tables):
    rows = {
        r["check"]: r
        for r in quality.season_audit(tables, "2023", champion=("Northgate", 95)).collect()
    }
    assert rows["volume"]["status"] == "WARN"
    assert rows["sync"]["status"] == "FAIL"
    assert rows["sync"]["observed"] == "5/4/3"
    assert rows["ghost_stats"]["status"] == "PASS"
    assert rows["champion"]["status"] == "WARN"
    assert rows["champion"]["observed"] == "Northgate:7"
    assert rows["overall"]["status"] == "FAIL"


def test_requested_season_without_matches_fails(spark, tables):
    vol = quality.season_volume(tables, "2030").first()
    assert (vol["total_matches"], vol["matches_with_stats"], vol["matches_with_lineups"]) == (0, 0, 0)
    rows = {(r["season"], r["check"]): r["status"] for r in quality.audit_all_seasons(tables, ["2030"]).collect()}
    assert rows[("2030", "volume")] == "FAIL"
    assert rows[("2030", "empty_season")] == "FAIL"
    assert rows[("2030", "overall")] == "FAIL"
    assert rows[("2023", "overall")] == "FAIL"


def test_one_sided_teams_kept_on_request(tables):
    rows = {r["team"]: tuple(r)[2:] for r in analytics.league_table(tables.matches, include_one_sided=True).collect()}
    assert rows["Dunmore"] == (1, 1, 1, 0)
    assert rows["Northgate"] == (7, 6, 1, 5)
