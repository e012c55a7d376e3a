"""Edge cases of the cleaning and linking rules."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from matchlake.functions.columns import date_token, exact_decimal, lenient_int, starter_flag
from matchlake.operators import analytics, load
from matchlake.operators.clean import canonicalize_teams, collapse_games
from matchlake.operators.load import candidate_dates
from matchlake.operators.quality import coverage, season_frame
from matchlake.plans.ingest import first_load
from matchlake.sources.feeds import standardize_columns
from matchlake.sources.warehouse import Tables

from . import golden


def test_count_rule(spark):
    texts = ["-3.9", "1e2", "inf", "nan", "1d", "1_000", "89.9", " 4 ", "", None, "n/a", "-", "007",
             "2.0", "9999999999", "2147483647", "-2147483648", "+5", "abc", ".5e2", "3.", "\t6\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(lenient_int("t")).collect()]
    assert got == [-3, 100, 0, 0, 0, 0, 89, 4, 0, 0, 0, 0, 7, 2, 0, 2147483647, -2147483648, 5, 0, 0, 3, 6]


def test_exact_decimal_uses_shortest_digits(spark):
    df = spark.createDataFrame([(0.1,), (float("nan"),), (None,), (2.505,)], "x double")
    got = [r[0] for r in df.select(exact_decimal("x")).collect()]
    assert [str(v) if v is not None else None for v in got] == [
        "0.100000000000000000", None, None, "2.505000000000000000"
    ]


def test_date_token_and_starter(spark):
    df = spark.createDataFrame(
        [("2023-8-12 g1", "substitute"), ("2023-08-12", "Substitute "), (None, None), ("x y", "Substitute")],
        "g string, p string",
    )
    got = [tuple(r) for r in df.select(date_token("g"), starter_flag("p", "Substitute")).collect()]
    assert got == [("2023-8-12", True), ("2023-08-12", True), (None, True), ("x", False)]


def test_standardize_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "Time int, MIN int, player int")
    assert standardize_columns(df).columns == ["minutes", "min", "player_name"]
    existing = spark.createDataFrame([(1, 2)], "minutes int, time int")
    assert standardize_columns(existing).columns == ["minutes", "time"]
    with pytest.raises(ValueError):
        standardize_columns(spark.createDataFrame([(1, 2)], "Team string, team string"))


def test_alias_matching_is_exact(spark):
    feeds = golden.feeds(spark)
    extra = golden.lineup_feed(spark, [(8, "2023-08-12 g1", "Dúnmore", "X", "Forward", "1")])
    out = {r["spelling"]: r for r in canonicalize_teams(feeds.match, feeds.player, extra, feeds.aliases).collect()}
    assert out["Dúnmore"]["canonical"] == "Dúnmore" and not out["Dúnmore"]["aliased"]
    assert out["Bexley Rovers"]["aliased"]


def test_unpadded_label_does_not_link(spark):
    feeds = golden.feeds(spark)
    tables = first_load(feeds)
    odd = golden.lineup_feed(spark, [(1, "2023-8-12 g1", "Northgate", "P1", "Forward", "2")])
    assert load.lineup_links(odd, tables.matches, feeds.aliases, feeds.overrides).count() == 0
    reasons = [r["reason"] for r in load.unlinked_lineups(odd, tables.matches, feeds.aliases, feeds.overrides).collect()]
    assert reasons == ["no_date"]


def test_team_with_two_matches_on_a_date_links_to_both(spark):
    rows = [
        (1, "2023", 1, datetime(2023, 9, 1, 18), "A", "B", 1, 0, 1.0, 1.0),
        (2, "2023", 2, datetime(2023, 9, 1, 21), "C", "A", 1, 0, 1.0, 1.0),
    ]
    feeds = golden.feeds(spark)
    matches = first_load(feeds.__class__(golden.match_feed(spark, rows), feeds.player, feeds.lineup, feeds.aliases, feeds.overrides)).matches
    lineup = golden.lineup_feed(spark, [(1, "2023-09-01 x", "A", "P", "Forward", "1")])
    multi = load.multi_linked_lineups(lineup, matches, feeds.aliases, feeds.overrides).collect()
    assert [(r["src_row"], r["matches"]) for r in multi] == [(1, 2)]


def test_null_home_scores_give_null_gd_sorted_first(spark):
    rows = [
        (1, "2023", 1, datetime(2023, 9, 1), "A", "B", None, 1, 1.0, 1.0),
        (2, "2023", 2, datetime(2023, 9, 8), "B", "A", 0, 3, 1.0, 1.0),
        (3, "2023", 3, datetime(2023, 9, 15), "C", "B", 3, 0, 1.0, 1.0),
        (4, "2023", 4, datetime(2023, 9, 22), "B", "C", 0, 0, 1.0, 1.0),
    ]
    matches = spark.createDataFrame(
        [(r[1], r[3].date(), r[4], r[5], r[6], r[7]) for r in rows],
        "season string, date date, home_team string, away_team string, home_score int, away_score int",
    )
    table = [tuple(r) for r in analytics.standings(matches, "2023", k=5).collect()]
    # A: 0 (null score) + 3 = 3 points, null gd; C: 3 + 1 = 4 points.
    assert table[0][1] == "C"
    assert table[1][1] == "A" and table[1][5] is None


def test_collapse_drops_null_game_ids_and_nan_xg(spark):
    rows = [
        (1, "2023", None, datetime(2023, 9, 1), "A", "B", 1, 0, 1.0, 1.0),
        (2, "2023", 7, datetime(2023, 9, 1), "A", "B", 1, 0, float("nan"), 1.0),
        (3, "2023", 7, datetime(2023, 9, 1), "A", "B", 2, 0, 0.5, 2.0),
    ]
    games = collapse_games(golden.match_feed(spark, rows)).collect()
    assert len(games) == 1
    assert (games[0]["home_goals"], games[0]["home_xg"], games[0]["away_xg"], games[0]["n_rows"]) == (1, 0.5, 1.0, 2)


def test_quarantine_reasons(spark):
    rows = [
        (1, "2023", None, datetime(2023, 9, 1), "A", "B", 1, 0, 1.0, 1.0),
        (2, "2023", 7, datetime(2023, 9, 1), "A", "B", None, 0, 1.0, 1.0),
        (3, "2023", 8, datetime(2023, 9, 2), "C", "D", 1, 0, 1.0, 1.0),
    ]
    match = golden.match_feed(spark, rows)
    player = golden.player_feed(spark, [(10, None, "A", "x", "1", "0", 0.1, 0.1), (11, 99, "A", "x", "1", "0", 0.1, 0.1),
                                        (12, 7, "A", "x", "1", "0", 0.1, 0.1), (13, 8, "C", "y", "1", "0", 0.1, 0.1)])
    got = sorted((r["feed"], r["src_row"], r["reason"]) for r in load.quarantine_rows(match, player, collapse_games(match)).collect())
    assert got == [
        ("match_feed", 1, "null_game_id"), ("match_feed", 2, "invalid_game"),
        ("player_feed", 10, "null_game_id"), ("player_feed", 11, "unknown_game"), ("player_feed", 12, "invalid_game"),
    ]


def test_an_override_without_dates_leaves_no_candidate(spark):
    feeds = golden.feeds(spark)
    empty = spark.createDataFrame([("Eastvale", "Bexley Rovers", "2023-10", [])], feeds.overrides.schema)
    dates = candidate_dates(first_load(feeds).matches, feeds.aliases, empty)
    assert dates.where(F.col("home_team") == "Eastvale").count() == 0 and dates.count() == 4


def test_a_child_of_another_seasons_match_is_no_ghost(spark):
    tables = first_load(golden.feeds(spark))
    moved = Tables(tables.matches, tables.player_stats.withColumn("season", F.lit("2022")), tables.lineups)
    row = coverage(moved, season_frame(spark, ["2022"])).first()
    assert (row["total_matches"], row["ghost_stats"]) == (0, 0)
    lost = Tables(tables.matches.where("home_team != 'Northgate'"), tables.player_stats, tables.lineups)
    assert coverage(lost, season_frame(spark, ["2023"])).first()["ghost_stats"] == 1
