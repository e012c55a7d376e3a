"""League tables and player and team leaderboards over the warehouse tables.

Sums are exact decimals; thresholds compare the unrounded sum; rounding is half
away from zero and happens after subtracting; ranking uses the rounded value with
the grouping keys as tie-breakers, so every top-k is deterministic.  Per-season
variants rank inside a window partitioned by season, which Spark plans as a
partial top-k before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.columns import round_half_up
from matchlake.rules import MIN_MINUTES, MIN_XG, TOP_PLAYERS, TOP_TEAMS
from matchlake.sources.feeds import for_seasons


def _points(own: Column, other: Column) -> Column:
    return (
        F.when(own.isNull() | other.isNull(), 0)
        .when(own > other, 3)
        .when(own == other, 1)
        .otherwise(0)
    )


def side_rows(matches: DataFrame, *keep: str) -> DataFrame:
    """Each match read once and unpivoted into a home row and an away row per team.

    ``keep`` names further match columns to carry along.
    """
    sides = F.array(
        F.struct(
            F.lit("home").alias("side"),
            F.col("home_team").alias("team"),
            F.col("home_score").alias("gf"),
            F.col("away_score").alias("ga"),
        ),
        F.struct(
            F.lit("away").alias("side"),
            F.col("away_team").alias("team"),
            F.col("away_score").alias("gf"),
            F.col("home_score").alias("ga"),
        ),
    )
    return (
        matches.select("season", *keep, F.inline(sides))
        .withColumn("pts", _points(F.col("gf"), F.col("ga")))
    )


def side_points(matches: DataFrame, season: str, side: str) -> DataFrame:
    """Home or away table of one season: points (3/1/0), goals for and against per team."""
    if side not in ("home", "away"):
        raise ValueError("side must be 'home' or 'away'")
    rows = side_rows(for_seasons(matches, [season])).where(F.col("side") == side)
    return rows.groupBy("team").agg(
        F.sum("pts").cast("bigint").alias("pts"),
        F.sum("gf").cast("bigint").alias("gf"),
        F.sum("ga").cast("bigint").alias("ga"),
    )


def league_table(matches: DataFrame, include_one_sided: bool = False) -> DataFrame:
    """Per (season, team): points, gf, ga, gd, from home and away sums kept apart.

    A team must appear on both sides unless ``include_one_sided``.  Each side's
    goal sum is null when all its scores are null, which makes gf, ga and gd null.
    """
    rows = side_rows(matches)
    home, away = F.col("side") == "home", F.col("side") == "away"
    agg = rows.groupBy("season", "team").agg(
        F.count_if(home).alias("home_n"),
        F.count_if(away).alias("away_n"),
        F.sum(F.when(home, F.col("pts"))).alias("home_pts"),
        F.sum(F.when(away, F.col("pts"))).alias("away_pts"),
        F.sum(F.when(home, F.col("gf"))).alias("home_gf"),
        F.sum(F.when(away, F.col("gf"))).alias("away_gf"),
        F.sum(F.when(home, F.col("ga"))).alias("home_ga"),
        F.sum(F.when(away, F.col("ga"))).alias("away_ga"),
    )
    if include_one_sided:
        # A side without matches adds nothing; a side whose scores are all null stays null.
        for side in ("home", "away"):
            played = F.col(f"{side}_n") > 0
            agg = agg.select(
                *[c for c in agg.columns if not c.startswith(f"{side}_") or c == f"{side}_n"],
                *[F.when(played, F.col(f"{side}_{m}")).otherwise(F.lit(0)).alias(f"{side}_{m}")
                  for m in ("pts", "gf", "ga")],
            )
    else:
        agg = agg.where((F.col("home_n") > 0) & (F.col("away_n") > 0))
    gf = F.col("home_gf") + F.col("away_gf")
    ga = F.col("home_ga") + F.col("away_ga")
    return agg.select(
        "season",
        "team",
        (F.col("home_pts") + F.col("away_pts")).cast("bigint").alias("points"),
        gf.cast("bigint").alias("gf"),
        ga.cast("bigint").alias("ga"),
        (gf - ga).cast("bigint").alias("gd"),
    )


def standings_order() -> list[Column]:
    """Points descending, goal difference descending with nulls first, then team name."""
    return [F.col("points").desc(), F.col("gd").desc_nulls_first(), F.col("team").asc()]


def standings_all_seasons(matches: DataFrame) -> DataFrame:
    """Full table of every season, ranked from 1 within each season."""
    w = Window.partitionBy("season").orderBy(*standings_order())
    return league_table(matches).select(
        "season", F.row_number().over(w).alias("rank"), "team", "points", "gf", "ga", "gd"
    ).orderBy("season", "rank")


def standings(matches: DataFrame, season: str, k: int = TOP_TEAMS) -> DataFrame:
    """Top ``k`` teams of one season by points, then goal difference (nulls first), then name."""
    table = standings_all_seasons(for_seasons(matches, [season]))
    return table.where(F.col("rank") <= k).select("rank", "team", "points", "gf", "ga", "gd").orderBy("rank")


def champions_by_season(matches: DataFrame) -> DataFrame:
    """The rank-1 team of every season with its points and goal difference."""
    return standings_all_seasons(matches).where(F.col("rank") == 1).select(
        "season", "team", "points", "gd"
    ).orderBy("season")


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a distributed take-ordered."""
    return df.orderBy(*order).limit(k)


def ordered(df: DataFrame, keys: list[str], descending: tuple[str, ...] = ()) -> DataFrame:
    """A full sort with explicit null placement: nulls first when descending, last when ascending."""
    cols = [F.col(k).desc_nulls_first() if k in descending else F.col(k).asc_nulls_last() for k in keys]
    return df.orderBy(*cols)


def sample_rows(df: DataFrame, order: list[str], n: int) -> DataFrame:
    """The first ``n`` rows by ``order``, e.g. a few offenders of a check for display."""
    return df.orderBy(*order).limit(n)


def _top(df: DataFrame, order: list[Column], k: int, by_season: bool) -> DataFrame:
    if by_season:
        w = Window.partitionBy("season").orderBy(*order)
        ranked = df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
        return ranked.orderBy("season", "_r").drop("_r")
    return top_k(df, order, k)


def xg_underperformers(
    stats: DataFrame, min_xg: float = MIN_XG, k: int = TOP_PLAYERS, by_season: bool = False
) -> DataFrame:
    """Player-team pairs with summed xG above ``min_xg`` whose goals fall furthest below it."""
    keys = ["season", "player_name", "team"] if by_season else ["player_name", "team"]
    agg = stats.groupBy(*keys).agg(
        F.sum("goals").cast("bigint").alias("goals"), F.sum("xg").alias("sx")
    ).where(F.col("sx") > F.lit(min_xg))
    diff = F.col("goals").cast("decimal(19,0)") - F.col("sx").cast("decimal(30,18)")
    out = agg.select(
        *keys,
        "goals",
        round_half_up(F.col("sx"), 2).alias("total_xg"),
        round_half_up(diff, 2).alias("performance_vs_xg"),
    )
    order = [F.col("performance_vs_xg").asc(), F.col("player_name").asc(), F.col("team").asc()]
    return _top(out, order, k, by_season)


def buildup_leaders(
    stats: DataFrame, min_minutes: int = MIN_MINUTES, k: int = TOP_PLAYERS, by_season: bool = False
) -> DataFrame:
    """Player-team pairs with more than ``min_minutes`` minutes, by total xG build-up."""
    keys = ["season", "player_name", "team"] if by_season else ["player_name", "team"]
    agg = stats.groupBy(*keys).agg(
        F.sum("minutes").cast("bigint").alias("minutes_played"),
        F.sum("xg_buildup").alias("sb"),
    ).where(F.col("minutes_played") > F.lit(min_minutes))
    out = agg.select(*keys, "minutes_played", round_half_up(F.col("sb"), 2).alias("total_buildup"))
    order = [F.col("total_buildup").desc_nulls_first(), F.col("player_name").asc(), F.col("team").asc()]
    return _top(out, order, k, by_season)


def fouls_per_game(lineups: DataFrame, by_season: bool = False) -> DataFrame:
    """Teams by fouls committed per game played; only matches with lineup rows count."""
    keys = ["season", "team"] if by_season else ["team"]
    agg = lineups.groupBy(*keys).agg(
        F.count_distinct("match_id").alias("games_played"),
        F.sum("fouls_committed").cast("bigint").alias("total_fouls"),
    )
    ratio = F.try_divide(
        F.col("total_fouls").cast("decimal(20,0)"),
        F.nullif(F.col("games_played"), F.lit(0)).cast("decimal(20,0)"),
    )
    out = agg.select(*keys, "games_played", "total_fouls", round_half_up(ratio, 1).alias("avg_fouls_per_game"))
    return out.orderBy(F.col("avg_fouls_per_game").desc_nulls_first(), *[F.col(c).asc() for c in keys])


def player_season_totals(stats: DataFrame) -> DataFrame:
    """Per (season, team, player): games, minutes, goals, assists and exact xG, xA and build-up sums.

    Players are grouped by stored name and team, so a transferred player has one
    row per club.  Games count distinct linked matches.
    """
    return stats.groupBy("season", "team", "player_name").agg(
        F.count_distinct("match_id").alias("games"),
        F.sum("minutes").cast("bigint").alias("minutes"),
        F.sum("goals").cast("bigint").alias("goals"),
        F.sum("assists").cast("bigint").alias("assists"),
        F.sum("xg").alias("xg"),
        F.sum("xa").alias("xa"),
        F.sum("xg_buildup").alias("xg_buildup"),
    )


def table_counts(matches: DataFrame, stats: DataFrame, lineups: DataFrame) -> DataFrame:
    """One row with the row counts of the three tables (one scan each, no join)."""
    tagged = (
        matches.select(F.lit(0).alias("t"))
        .unionByName(stats.select(F.lit(1).alias("t")))
        .unionByName(lineups.select(F.lit(2).alias("t")))
    )
    return tagged.agg(
        F.count_if(F.col("t") == 0).cast("bigint").alias("match_count"),
        F.count_if(F.col("t") == 1).cast("bigint").alias("player_stat_count"),
        F.count_if(F.col("t") == 2).cast("bigint").alias("lineup_count"),
    )


def report(tables) -> DataFrame:
    """The report run as one long frame, one section after another.

    Sections: 'table_counts' (one row per table), 'xg_underperformers',
    'buildup_leaders' (top 10 each) and 'fouls_per_game' (every team), each row
    with its rank inside the section, the team, the player when there is one,
    the section's headline value and a readable detail.
    """
    counts = table_counts(tables.matches, tables.player_stats, tables.lineups).select(
        F.inline(F.array(*[
            F.struct(F.lit(name).alias("team"), F.col(name).cast("decimal(38,2)").alias("value"))
            for name in ("match_count", "player_stat_count", "lineup_count")
        ]))
    ).select(F.lit("table_counts").alias("section"), F.lit(None).cast("string").alias("player_name"),
             "team", "value", F.lit(None).cast("string").alias("detail"))

    def ranked(df: DataFrame, section: str, value: str, detail: Column, order: list[Column] | None) -> DataFrame:
        # Only the top-10 sections are ranked; their window holds ten rows.  The
        # fouls section covers every team, so it carries no rank and stays sorted.
        rank = F.row_number().over(Window.orderBy(*order)) if order else F.lit(None).cast("int")
        return df.select(
            F.lit(section).alias("section"),
            "player_name" if "player_name" in df.columns else F.lit(None).cast("string").alias("player_name"),
            "team",
            F.col(value).cast("decimal(38,2)").alias("value"),
            detail.alias("detail"),
            rank.alias("rank"),
        )

    under = xg_underperformers(tables.player_stats)
    build = buildup_leaders(tables.player_stats)
    fouls = fouls_per_game(tables.lineups)
    parts = [
        ranked(under, "xg_underperformers", "performance_vs_xg",
               F.format_string("goals %d, xG %s", "goals", F.col("total_xg").cast("string")),
               [F.col("performance_vs_xg").asc(), "player_name", "team"]),
        ranked(build, "buildup_leaders", "total_buildup",
               F.format_string("%d minutes", "minutes_played"),
               [F.col("total_buildup").desc_nulls_first(), "player_name", "team"]),
        ranked(fouls, "fouls_per_game", "avg_fouls_per_game",
               F.format_string("%d fouls in %d games", "total_fouls", "games_played"), None),
    ]
    out = counts.withColumn("rank", F.lit(None).cast("int"))
    for p in parts:
        out = out.unionByName(p)
    return out.select("section", "rank", "team", "player_name", "value", "detail")
