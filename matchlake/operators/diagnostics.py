"""Feed diagnostics: disagreements, ignored corrections, repeated rows, previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.columns import starter_flag
from matchlake.functions.frames import literal
from matchlake.operators.analytics import sample_rows
from matchlake.operators.clean import (
    GAME_VALUES,
    _game_value,
    canonical_lookup,
    collapse_games,
    with_canonical,
)
from matchlake.operators.load import NATURAL_KEY, match_candidates
from matchlake.rules import STARTERS, SUBSTITUTE


def conflicting_game_rows(match_feed: DataFrame) -> DataFrame:
    """Games whose feed rows hold two or more distinct non-null values in some column.

    Two distinct non-null values exist exactly when the column's min and max
    differ, which is a plain partial aggregate: no per-game value lists.
    """
    cols = sorted(GAME_VALUES)
    aggs = []
    for c in cols:
        v = _game_value(c)
        aggs += [F.min(v).alias(f"{c}__lo"), F.max(v).alias(f"{c}__hi")]
    agg = (
        match_feed.where(F.col("game_id").isNotNull())
        .groupBy("season", "game_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    )
    names = F.array_compact(
        F.array(*[F.when(F.col(f"{c}__lo") != F.col(f"{c}__hi"), F.lit(c)) for c in cols])
    )
    return agg.select("season", "game_id", "n_rows", names.alias("conflict_columns")).where(
        F.size("conflict_columns") > 0
    )


def ignored_corrections(match_feed: DataFrame, cutoff) -> DataFrame:
    """Matches stored from rows fetched by ``cutoff`` whose values the current feed changes."""
    stored = match_candidates(collapse_games(match_feed.where(F.col("fetched_at") <= literal(cutoff))))
    current = match_candidates(collapse_games(match_feed))
    values = ("home_score", "away_score", "home_xg", "away_xg")
    s = stored.select(*NATURAL_KEY, *[F.col(v).alias(f"stored_{v}") for v in values])
    c = current.select(*NATURAL_KEY, *[F.col(v).alias(f"feed_{v}") for v in values])
    joined = s.join(c, list(NATURAL_KEY), "inner")
    differs = F.lit(False)
    for v in values:
        differs = differs | ~F.col(f"stored_{v}").eqNullSafe(F.col(f"feed_{v}"))
    return joined.where(differs).select(
        *NATURAL_KEY,
        "stored_home_score", "stored_away_score", "feed_home_score", "feed_away_score",
        "stored_home_xg", "stored_away_xg", "feed_home_xg", "feed_away_xg",
    )


def repeated_player_rows(player_feed: DataFrame) -> DataFrame:
    """Groups of player rows equal in every column but src_row and fetched_at.

    Grouping treats null as equal to null and NaN as equal to NaN; the
    aggregation is partial, so a huge group of copies never sits in one task.
    """
    compared = [c for c in player_feed.columns if c not in ("src_row", "fetched_at")]
    return (
        player_feed.groupBy(*compared)
        .agg(F.min("src_row").alias("first_src_row"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("first_src_row", "season", "game_id", "team", F.col("player_name").alias("player"), "copies")
    )


def team_starters(lineup_feed: DataFrame, aliases: DataFrame, season: str, team: str, n: int = STARTERS) -> DataFrame:
    """The first ``n`` starter rows of one canonical team in a season, in delivery order."""
    rows = with_canonical(
        lineup_feed.where(F.col("season") == season), "team", canonical_lookup(aliases), "canonical_team"
    )
    starters = rows.where((F.col("canonical_team") == team) & starter_flag("position", SUBSTITUTE))
    return sample_rows(starters, ["src_row"], n).select("src_row", "game", "player", "position")


def match_sheet(
    match_feed: DataFrame,
    player_feed: DataFrame,
    lineup_links: DataFrame,
    season: str,
    game_id: int,
    match_id: int | None,
    n: int = 5,
) -> DataFrame:
    """Preview of one game: its collapsed match row, its first ``n`` player rows and lineup rows.

    One frame with a ``section`` column ('match', 'player', 'lineup'); player
    rows are found by game id, lineup rows through the same links the loader
    uses.  Each section is a small ordered top-n.
    """
    game = collapse_games(match_feed.where((F.col("season") == season) & (F.col("game_id") == game_id)))
    head = game.select(
        F.lit("match").alias("section"),
        F.lit(None).cast("long").alias("src_row"),
        F.concat_ws(" v ", "home_team", "away_team").alias("team"),
        F.lit(None).cast("string").alias("player"),
        F.concat_ws(
            " ",
            F.date_format("date", "yyyy-MM-dd HH:mm"),
            F.concat_ws("-", F.col("home_goals").cast("string"), F.col("away_goals").cast("string")),
            F.concat(F.lit("xg "), F.concat_ws("-", F.col("home_xg").cast("string"), F.col("away_xg").cast("string"))),
        ).alias("detail"),
    )
    players = (
        sample_rows(player_feed.where((F.col("season") == season) & (F.col("game_id") == game_id)), ["src_row"], n)
        .select(
            F.lit("player").alias("section"), "src_row", "team", F.col("player_name").alias("player"),
            F.concat(F.lit("minutes "), F.coalesce("minutes", F.lit("")), F.lit(" goals "),
                     F.coalesce("goals", F.lit("")), F.lit(" xg "), F.coalesce(F.col("xg").cast("string"), F.lit(""))).alias("detail"),
        )
    )
    lineups = (
        sample_rows(lineup_links.where(F.col("match_id") == F.lit(match_id)), ["src_row"], n)
        .select(
            F.lit("lineup").alias("section"), "src_row", F.col("canonical_team").alias("team"), "player_name",
            F.concat(F.lit("position "), F.coalesce("position", F.lit("")), F.lit(" fouls "),
                     F.coalesce(F.col("fouls_committed").cast("string"), F.lit(""))).alias("detail"),
        )
        .withColumnRenamed("player_name", "player")
    )
    return head.unionByName(players).unionByName(lineups)
