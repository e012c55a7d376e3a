"""Players, names, forecasts, gaps, fixtures and articles on small invented tables."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from matchlake import schemas
from matchlake.operators import diagnostics, documents, forecast, gaps, quality, search
from matchlake.operators.clean import collapse_games
from matchlake.operators.load import lineup_links, match_candidates
from matchlake.sources.warehouse import Tables

KICKOFF = datetime(2020, 8, 1, 20)


def frame(spark, schema, rows):
    """A feed frame from dictionaries; absent columns are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def game(number, home, away, day=0, goals=(1, 0)):
    return {
        "src_row": number, "season": "2020", "game_id": number, "date": KICKOFF + timedelta(day), "home_team": home, "away_team": away,
        "home_goals": goals[0], "away_goals": goals[1], "home_xg": 1.0, "away_xg": 1.0, "fetched_at": KICKOFF,
    }


def plain_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_forecasts_ignore_what_comes_later(spark):
    rng = random.Random(9)
    teams = "ABCDEF"
    results = []
    for i in range(240):
        home, away = rng.sample(teams, 2)
        # Early letters are stronger.
        goals = rng.randrange(2 + (home < away) * 3), rng.randrange(2 + (away < home) * 3)
        results.append((i, str(2018 + i // 120), date(2018, 8, 1) + timedelta(i * 3), home, away, *goals, Decimal(goals[0]), Decimal(goals[1])))
    nobody = spark.createDataFrame([], "season string, match_date date, match_home_team string, match_away_team string, team string, xg decimal(28,18), is_starter boolean")
    aliases = spark.createDataFrame([], schemas.TEAM_ALIASES)

    def chances(rows, season=None):
        found = forecast.predict_outcomes(spark.createDataFrame(rows, schemas.MATCHES), aliases, nobody, season)
        return found, {r["date"]: (r.p_home, r.p_draw, r.p_away) for r in found.collect()}

    found, before = chances(results)
    assert len(before) == 120 and all(min(p) > 0 and abs(sum(p) - 1) < 1e-6 for p in before.values())
    losses = forecast.forecast_losses(found, spark.createDataFrame(results, schemas.MATCHES)).first()
    assert losses.matches == 120 and losses.forecast_loss < losses.constant_loss
    changed = [(*r[:5], 9, 0, Decimal(9), Decimal(0)) if r[0] >= 180 else r for r in results]
    after = chances(changed)[1]
    assert all(after[r[2]] == pytest.approx(before[r[2]], abs=1e-6) for r in results[120:181])
    assert after[results[239][2]] != pytest.approx(before[results[239][2]], abs=1e-3)
    # A first season has nothing to learn from.
    assert all(p == pytest.approx((1 / 3,) * 3, abs=1e-6) for p in chances(results, "2018")[1].values())


def test_gaps_name_the_side_without_rows(spark):
    stored = match_candidates(collapse_games(frame(spark, schemas.MATCH_FEED, [game(1, "Á", "B"), game(2, "C", "D"), game(3, "E", "F")])))
    ids = {r.home_team: r.id for r in stored.collect()}
    aliases = spark.createDataFrame([("Á", "A")], schemas.TEAM_ALIASES)
    child = "season string, match_id long, team string"
    stats = spark.createDataFrame([("2020", ids["Á"], "Á"), ("2020", ids["Á"], "B"), ("2020", ids["C"], "C"), ("2020", ids["C"], "else")], child)
    lineups = spark.createDataFrame([("2020", ids["Á"], "A"), ("2020", ids["C"], "D"), ("2020", None, "C")], child)
    found = {(r.home_team, r.source): (r.missing, r.rows) for r in gaps.coverage_gaps(Tables(stored, stats, lineups), aliases).collect()}
    assert found == {
        ("C", "player_stats"): ("away", 2), ("E", "player_stats"): ("both", 0),
        ("Á", "lineups"): ("away", 1), ("C", "lineups"): ("home", 1), ("E", "lineups"): ("both", 0),
    }


def test_fixtures_are_held_against_matches(spark):
    stored = match_candidates(collapse_games(frame(spark, schemas.MATCH_FEED, [game(1, "Á", "B"), game(2, "C", "D", 1, (2, 2))])))
    aliases = spark.createDataFrame([("Á", "A")], schemas.TEAM_ALIASES)
    fixtures = spark.createDataFrame([
        (1, KICKOFF, "A", "B", 1, 0, "finished"), (2, KICKOFF, "B", "A", 0, 1, "finished"), (3, KICKOFF + timedelta(1), "C", "D", 2, None, "finished"),
        (4, KICKOFF, "X", "Y", 0, 0, "live"),
    ], "fixture_id long, date timestamp_ntz, home_team string, away_team string, home_score int, away_score int, status string")
    found = {r.fixture_id: (r.stored_home_score, r.stored_away_score, r.reason) for r in gaps.reconcile_fixtures(fixtures, stored, aliases).collect()}
    assert found == {2: (None, None, "not_stored"), 3: (2, 2, "score_differs")}


def test_search_equals_comparing_all(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 8)).astype(np.float32)
    vectors[5] = 3 * vectors[0]
    vectors[6] = vectors[7]
    rows = [(f"u{i:02}", f"t{i}", [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [("zero", "", [0.0] * 8), ("nan", "", [math.nan] + [1.0] * 7), ("null", "", [None] + [1.0] * 7), ("inf", "", [math.inf] * 8)]
    articles = spark.createDataFrame(rows, "url string, title string, embedding array<float>")
    wide = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    expected = sorted((-round(float(wide[0] @ v), 12), f"u{i:02}") for i, v in enumerate(wide) if i)
    found = search.search_articles(articles, "u00", 50).collect()
    assert [r.url for r in found] == [url for _, url in expected]
    assert [r.similarity for r in found] == pytest.approx([-s for s, _ in expected]) and [r.rank for r in found] == list(range(1, 40))
    assert all(search.search_articles(articles, url).isEmpty() for url in ("zero", "nan", "null", "inf", "no such"))


def test_only_one_whole_json_value_is_valid(spark):
    """Deliberately damaged payloads, made up for the test."""
    good = ['{"a": 1}', ' [1, 2]\n', '"text"', '{"a": 1, "a": 2}', "null", "3"]
    bad = ['{"a": 1} x', '{"a": 1}}', "1 2", "1, 2", "", " ", '{"a": ', "[] [", None]
    fixtures = frame(spark, schemas.FIXTURE_FEED, [
        {"snapshot_id": i, "fixture_id": i, "polled_at": KICKOFF, "raw_json": t} for i, t in enumerate(good + bad)])
    assert {r.fixture_id for r in documents.latest_fixtures(fixtures).collect()} == set(range(len(good)))
    assert documents.fixture_rejects(fixtures).count() == len(bad)
    news = frame(spark, schemas.NEWS_FEED, [{"url": str(i), "title": "t", "content_json": t, "embedding": [1.0]} for i, t in enumerate(good + bad)])
    assert {r.url for r in documents.new_articles(news, None, KICKOFF, 1).select("url", "content_json").collect()} == {str(i) for i in range(len(good))}


def test_constraints_count_every_violation(spark):
    key = ("2020", date(2020, 8, 1), "A", "B")
    stored = [(1, *key), (2, *key), (2, "2020", date(2020, 8, 2), "A", "B"), (None, "2020", None, "C", "D"), (5, "a long season", date(2020, 8, 1), "E", "F")]
    stats = [(1, 1, "2020", "A", "x"), (1, 9, "2020", "A", "x"), (3, None, "2020", None, "x"), (None, 2, "2020", "A", "x"), (None, 2, "2020", "A", "x")]
    match_schema = "id long, season string, date date, home_team string, away_team string"
    child = "id long, match_id long, season string, team string, player_name string"
    tables = Tables(spark.createDataFrame(stored, match_schema), spark.createDataFrame(stats, child), spark.createDataFrame([], child))
    found = {(r.table_name, r.rule): r.violations for r in quality.check_constraints(tables).collect()}
    assert found == {
        ("matches", "pk_id"): 2, ("matches", "unique_key"): 2, ("matches", "not_null"): 1, ("matches", "season_length"): 1,
        ("player_stats", "pk_id"): 2, ("player_stats", "not_null"): 3, ("player_stats", "fk_match"): 1,
        ("lineups", "pk_id"): 0, ("lineups", "not_null"): 0, ("lineups", "fk_match"): 0,
    }


def test_match_sheet_shows_one_game(spark):
    feed = frame(spark, schemas.MATCH_FEED, [game(1, "A", "B", goals=(2, 1)), game(2, "C", "D")])
    aliases, overrides = spark.createDataFrame([], schemas.TEAM_ALIASES), spark.createDataFrame([], schemas.DATE_OVERRIDES)
    stats = [{"src_row": i, "season": "2020", "game_id": 1 + i % 2, "team": "A", "player_name": f"p{i}", "minutes": "90", "goals": "1", "xg": 0.5} for i in range(8)]
    squad = [{"src_row": i, "season": "2020", "game": "2020-08-01 x", "team": "ABCD"[i % 4], "player": f"l{i}", "position": "Forward"} for i in range(20)]
    stored = match_candidates(collapse_games(feed))
    links = lineup_links(frame(spark, schemas.LINEUP_FEED, squad), stored, aliases, overrides)
    match = stored.where("home_team = 'A'").first().id
    rows = diagnostics.match_sheet(feed, frame(spark, schemas.PLAYER_FEED, stats), links, "2020", 1, match, 3).collect()
    assert [(r.section, r.src_row, r.player) for r in rows] == [
        ("match", None, None), ("player", 0, "p0"), ("player", 2, "p2"), ("player", 4, "p4"),
        ("lineup", 0, "l0"), ("lineup", 1, "l1"), ("lineup", 4, "l4"),
    ]
    assert rows[0].team == "A v B" and rows[0].detail == "2020-08-01 20:00 2-1 xg 1.0-1.0"
    assert rows[1].detail == "minutes 90 goals 1 xg 0.5" and rows[4].detail == "position Forward fouls 0"
