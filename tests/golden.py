"""A small hand-made season used by the golden tests.

All clubs and rows are made up for the tests: six match-feed rows for five games, five
player rows and seven lineup rows, with a correction that loses to the first
value, a suspended game played on another day, a missing alias for a spelling
and a lineup row without a label.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from matchlake import schemas
from matchlake.sources.feeds import Feeds, standardize_columns

FETCHED = datetime(2024, 2, 1, 12, 0)

MATCH_ROWS = [
    (1, "2023", 1, datetime(2023, 8, 12, 19, 30), "Bexley Rovers", "Northgate", 0, 2, None, 1.75),
    (2, "2023", 1, datetime(2023, 8, 12, 19, 30), "Bexley Rovers", "Northgate", 9, 9, 0.60, 9.99),
    (3, "2023", 2, datetime(2023, 10, 22, 20, 0), "Eastvale", "Bexley Rovers", 1, 1, 0.80, 1.20),
    (4, "2023", 3, datetime(2024, 1, 6, 18, 0), "Northgate", "Ashford", 3, 0, 2.50, 0.30),
    (5, "2023", 4, datetime(2024, 1, 13, 18, 0), "Ashford", "Eastvale", 2, 1, 1.10, 0.90),
    (6, "2023", 5, datetime(2024, 1, 20, 18, 0), "Dunmore", "Northgate", 1, 1, 1.00, 1.00),
]

# src_row, game_id, team, player, time, goals, xg, xg_buildup; other counts '0', metrics 0.0
PLAYER_ROWS = [
    (1, 1, "Northgate", "P1", "90", "1", 2.505, 0.50),
    (2, 3, "Northgate", "P1", "89.9", "2", 2.5, 0.25),
    (3, 1, "Bexley Rovers", "P2", "", None, 2.5, 0.10),
    (4, 2, "Bexley Rovers", "P2", "abc", "1", 2.5, 0.10),
    (5, 4, "Ashford", "P3", "45", "2", 6.0, 1.00),
]

# src_row, game label, team, player, position, fouls_committed; other counts '0'
LINEUP_ROWS = [
    (1, "2023-08-12 g1", "Northgate", "P1", "Forward", "2"),
    (2, "2023-08-12 g1", "Bexley Rovers", "P2", "Substitute", None),
    (3, "2023-11-07 g2", "Eastvale CF", "P4", None, "3"),
    (4, "2024-01-06 g3", "Ashford Town", "P3", "Forward", "1"),
    (5, "2024-01-06 g3", "Northgate", "P1", "Forward", "3.0"),
    (6, "2024-01-14 g4", "Áshford", "P3", "Forward", "4"),
    (7, None, "Dunmore FC", "P5", "Goalkeeper", "1"),
]

# Spelling rules: canonical name and the spellings that map to it.
ALIASES = [
    ("Bexley Rovers", "Bexley Rovers"),
    ("Eastvale CF", "Eastvale"),
    ("Ashford Town", "Ashford"),
    ("Áshford", "Ashford"),
]

OVERRIDES = [("Eastvale", "Bexley Rovers", "2023-10", ["2023-11-07", "2023-11-08"])]


def match_feed(spark: SparkSession, rows=MATCH_ROWS):
    return spark.createDataFrame([(*r, FETCHED) for r in rows], schemas.MATCH_FEED)


def player_feed(spark: SparkSession, rows=PLAYER_ROWS):
    raw = [
        (src, "2023", game, team, player, time, goals, "0", "0", xg, 0.0, 0.0, buildup, "0", "0", "0", FETCHED)
        for src, game, team, player, time, goals, xg, buildup in rows
    ]
    return standardize_columns(spark.createDataFrame(raw, schemas.PLAYER_FEED_PROVIDER))


def lineup_feed(spark: SparkSession, rows=LINEUP_ROWS):
    raw = [
        (src, "2023", game, team, player, pos, "0", fouls, "0", "0", "0", "0", FETCHED)
        for src, game, team, player, pos, fouls in rows
    ]
    return spark.createDataFrame(raw, schemas.LINEUP_FEED)


def feeds(spark: SparkSession) -> Feeds:
    return Feeds(
        match_feed(spark),
        player_feed(spark),
        lineup_feed(spark),
        spark.createDataFrame(ALIASES, schemas.TEAM_ALIASES),
        spark.createDataFrame(OVERRIDES, schemas.DATE_OVERRIDES),
    )
