"""Whole-table cleaning jobs: collapse repeated games, canonical team names, typed feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.columns import (
    date_token,
    exact_decimal,
    lenient_int,
    nan_to_null,
    starter_flag,
)
from matchlake.rules import SUBSTITUTE

GAME_VALUES = ("date", "home_team", "away_team", "home_goals", "away_goals", "home_xg", "away_xg")
XG_COLUMNS = ("home_xg", "away_xg")
PLAYER_COUNTS = ("minutes", "goals", "assists", "shots", "key_passes", "yellow_card", "red_card")
PLAYER_METRICS = ("xg", "xa", "xg_chain", "xg_buildup")
LINEUP_COUNTS = (
    "shots_on_target", "fouls_committed", "fouls_suffered", "offsides", "saves", "goals_conceded",
)


def _game_value(name: str) -> Column:
    """A match-feed value column with NaN xG read as missing."""
    return nan_to_null(name) if name in XG_COLUMNS else F.col(name)


def collapse_games(match_feed: DataFrame) -> DataFrame:
    """One row per (season, game_id): each column's first non-null value in delivery order.

    ``min_by(value, src_row)`` with the order key nulled where the value is null
    picks, column by column, the earliest row that has a value, so a game can mix
    values of several feed rows and later corrections lose.  It is an ordinary
    aggregate with a partial (map-side) step, so a game delivered many times never
    gathers its rows in one place.  Rows without a game_id are left out.
    """
    values = [
        F.min_by(_game_value(c), F.when(_game_value(c).isNotNull(), F.col("src_row"))).alias(c)
        for c in GAME_VALUES
    ]
    return (
        match_feed.where(F.col("game_id").isNotNull())
        .groupBy("season", "game_id")
        .agg(*values, F.count(F.lit(1)).alias("n_rows"))
    )


class Lookup:
    """An alias table already reduced to one canonical name per spelling.

    A job that joins many times against the aliases reduces them once, keeps the
    small result, and passes this wrapper wherever an alias table is expected.
    """

    def __init__(self, frame: DataFrame):
        self.frame = frame


def canonical_lookup(aliases: DataFrame | Lookup) -> DataFrame:
    """Alias table reduced to one canonical name per exact spelling.

    The feed promises unique spellings; reducing anyway keeps a repeated spelling
    from multiplying the rows of every join that uses it.
    """
    if isinstance(aliases, Lookup):
        return aliases.frame
    return aliases.where(F.col("spelling").isNotNull()).groupBy("spelling").agg(
        F.min("canonical").alias("canonical")
    )


def with_canonical(df: DataFrame, column: str, lookup: DataFrame, out: str) -> DataFrame:
    """Add ``out``: the canonical name of ``column`` by exact match, else the value itself."""
    side = lookup.select(F.col("spelling").alias(f"_{out}_sp"), F.col("canonical").alias(f"_{out}_c"))
    joined = df.join(side, df[column] == side[f"_{out}_sp"], "left")
    return joined.select(
        *[df[c] for c in df.columns], F.coalesce(side[f"_{out}_c"], df[column]).alias(out)
    )


def canonicalize_teams(
    match_feed: DataFrame, player_feed: DataFrame, lineup_feed: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Every distinct team spelling of the three feeds with its canonical name.

    Matching is exact (case, accents and spaces matter) and applied once.
    ``aliased`` tells whether an alias row matched.
    """
    spellings = (
        match_feed.select(F.col("home_team").alias("spelling"))
        .unionByName(match_feed.select(F.col("away_team").alias("spelling")))
        .unionByName(player_feed.select(F.col("team").alias("spelling")))
        .unionByName(lineup_feed.select(F.col("team").alias("spelling")))
        .where(F.col("spelling").isNotNull())
        .distinct()
    )
    lookup = canonical_lookup(aliases).withColumnRenamed("spelling", "_sp")
    return (
        spellings.join(lookup, spellings["spelling"] == lookup["_sp"], "left")
        .select(
            "spelling",
            F.coalesce(F.col("canonical"), F.col("spelling")).alias("canonical"),
            F.col("_sp").isNotNull().alias("aliased"),
        )
    )


def clean_player_feed(player_feed: DataFrame) -> DataFrame:
    """Typed player rows: lenient integer counts and exact decimal metrics, one per feed row."""
    return player_feed.select(
        "src_row", "season", "game_id", "team", "player_name",
        *[lenient_int(c).alias(c) for c in ("minutes", "goals", "assists", "shots")],
        *[exact_decimal(c).alias(c) for c in PLAYER_METRICS],
        *[lenient_int(c).alias(c) for c in ("key_passes", "yellow_card", "red_card")],
    )


def clean_lineup_feed(lineup_feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Typed lineup rows: label date token, canonical team, starter flag and counts."""
    canon = with_canonical(lineup_feed, "team", canonical_lookup(aliases), "_canon")
    return canon.select(
        "src_row",
        "season",
        date_token("game").alias("date_token"),
        F.col("_canon").alias("team"),
        F.col("player").alias("player_name"),
        "position",
        starter_flag("position", SUBSTITUTE).alias("is_starter"),
        *[lenient_int(c).alias(c) for c in LINEUP_COUNTS],
    )
