"""Queries that return hashed ids, checked through the natural keys the ids stand for.

DuckDB cannot reproduce Spark's xxhash64 ids, so each id is mapped back to its
match's natural key and the rows are compared with the warehouse expressions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.operators.diagnostics import ignored_corrections
from matchlake.operators.reference import warehouse_sql
from matchlake.plans import jobs

from .conftest import rows_of_duck, rows_of_spark

KEY = ["season", "date", "home_team", "away_team"]


def keyed(spark, sf, df, id_col="match_id"):
    """Replace a match id column by the match's natural key."""
    matches = jobs.insert_matches(spark, sf).select(
        F.col("id").alias(id_col), F.col("season").alias("m_season"), F.col("date").alias("m_date"),
        F.col("home_team").alias("m_home"), F.col("away_team").alias("m_away"),
    )
    return df.join(matches, id_col, "left").drop(id_col)


def test_insert_matches_and_ids(spark, sf001, duck):
    got = jobs.insert_matches(spark, sf001)
    assert got.select("id").distinct().count() == got.count()
    want = duck.sql(warehouse_sql(
        "SELECT season, date, home_team, away_team, home_score, away_score, home_xg, away_xg FROM matches"))
    assert rows_of_spark(got.drop("id")) == rows_of_duck(want)
    again = jobs.assign_match_ids(spark, sf001)
    assert rows_of_spark(again) == rows_of_spark(got.select("season", "date", "home_team", "away_team", "id"))


def test_player_stats_rows(spark, sf001, duck):
    got = keyed(spark, sf001, jobs.load_player_stats(spark, sf001).drop("id"))
    cols = ["season", "team", "player_name", "minutes", "goals", "assists", "shots", "xg", "xa", "xg_chain",
            "xg_buildup", "key_passes", "yellow_card", "red_card"]
    want = duck.sql(warehouse_sql(
        f"SELECT {', '.join(cols)}, season, match_date, match_home_team, match_away_team FROM player_stats"))
    assert rows_of_spark(got.select(*cols, "m_season", "m_date", "m_home", "m_away")) == rows_of_duck(want)


def test_lineups_rows(spark, sf001, duck):
    got = keyed(spark, sf001, jobs.link_lineups(spark, sf001).drop("id"))
    cols = ["season", "team", "player_name", "position", "is_starter", "shots_on_target", "fouls_committed",
            "fouls_suffered", "offsides", "saves", "goals_conceded"]
    want = duck.sql(warehouse_sql(
        f"SELECT {', '.join(cols)}, season, match_date, match_home_team, match_away_team FROM lineups"))
    assert rows_of_spark(got.select(*cols, "m_season", "m_date", "m_home", "m_away")) == rows_of_duck(want)


def test_tagged_missing_and_ghost_ids(spark, sf001, duck):
    tagged = {r["source"]: r["n"] for r in jobs.tagged_match_ids(spark, sf001).groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    want = dict(duck.sql(warehouse_sql(
        "SELECT 'matches', count(*) FROM matches WHERE season = '2023' UNION ALL "
        "SELECT 'player_stats', count(*) FROM player_stats WHERE season = '2023' UNION ALL "
        "SELECT 'lineups', count(*) FROM lineups WHERE season = '2023'")).fetchall())
    assert tagged == {k: v for k, v in want.items() if v}
    missing = keyed(spark, sf001, jobs.missing_ids(spark, sf001))
    want_missing = duck.sql(warehouse_sql(
        "SELECT 'lineups' AS source, m.season, m.date, m.home_team, m.away_team FROM matches m "
        "WHERE m.season = '2023' AND NOT EXISTS (SELECT 1 FROM lineups l WHERE l.season = m.season "
        "AND l.match_date = m.date AND l.match_home_team = m.home_team AND l.match_away_team = m.away_team) "
        "UNION ALL SELECT 'player_stats', m.season, m.date, m.home_team, m.away_team FROM matches m "
        "WHERE m.season = '2023' AND NOT EXISTS (SELECT 1 FROM player_stats l WHERE l.season = m.season "
        "AND l.match_date = m.date AND l.match_home_team = m.home_team AND l.match_away_team = m.away_team)"))
    assert rows_of_spark(missing) == rows_of_duck(want_missing)
    assert jobs.ghost_ids(spark, sf001).count() == 0


def test_matches_without_children(spark, sf001, duck):
    for name, child in (("matches_without_stats", "player_stats"), ("matches_without_lineups", "lineups")):
        got = getattr(jobs, name)(spark, sf001)
        want = duck.sql(warehouse_sql(
            f"SELECT m.date, m.home_team, m.away_team FROM matches m WHERE m.season = '2023' AND NOT EXISTS ("
            f"SELECT 1 FROM {child} c WHERE c.season = m.season AND c.match_date = m.date "
            f"AND c.match_home_team = m.home_team AND c.match_away_team = m.away_team) "
            f"ORDER BY m.date, m.home_team, m.away_team"))
        assert [tuple(r)[1:] for r in got.collect()] == want.fetchall()


def test_ignored_corrections_show_values_filled_in_later(spark):
    early, late = datetime(2024, 1, 1), datetime(2024, 3, 1)
    rows = [
        (1, "2023", 1, datetime(2023, 9, 1, 18), "A", "B", 1, 0, None, 1.0, early),
        (2, "2023", 1, datetime(2023, 9, 1, 18), "A", "B", 1, 0, 0.6, 1.0, late),
        (3, "2023", 2, datetime(2023, 9, 8, 18), "B", "A", 2, 2, 1.0, 1.0, early),
    ]
    feed = spark.createDataFrame(rows, schemas.MATCH_FEED)
    got = [tuple(r) for r in ignored_corrections(feed, datetime(2024, 2, 1)).select(
        "home_team", "stored_home_xg", "feed_home_xg").collect()]
    assert [(t, s, float(f)) for t, s, f in got] == [("A", None, 0.6)]
    assert ignored_corrections(feed, late).count() == 0
