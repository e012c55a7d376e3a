"""What a team had shown before a match, and how formations fare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.columns import round_half_up
from matchlake.operators.clean import canonical_lookup
from matchlake.operators.load import canonical_sides
from matchlake.rules import FORM_MATCHES


def canonical_side_rows(matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each match as a home and an away row: canonical team, goals and xG for and against."""

    def side(own: str, other: str) -> Column:
        return F.struct(
            F.lit(own).alias("side"), F.col(f"{own}_canon").alias("team"),
            F.col(f"{own}_score").alias("gf"), F.col(f"{other}_score").alias("ga"),
            F.col(f"{own}_xg").alias("xgf"), F.col(f"{other}_xg").alias("xga"),
        )

    sides = canonical_sides(matches, canonical_lookup(aliases))
    return sides.select("id", "season", "date", "home_team", "away_team", F.inline(F.array(side("home", "away"), side("away", "home"))))


def pre_match_form(matches: DataFrame, aliases: DataFrame, n: int = FORM_MATCHES) -> DataFrame:
    """For both sides of every match, the team's ``n`` latest matches of the season before that date.

    A team's matches are grouped by date first, so a match never sees another one of its own
    date.  The last ``n`` dates always hold the last ``n`` matches, which bounds the window.
    """
    rows = canonical_side_rows(matches, aliases)
    game = F.struct("home_team", "away_team", "side", "gf", "ga", "xgf", "xga")
    days = rows.groupBy("season", "team", "date").agg(F.sort_array(F.collect_list(game)).alias("games"))
    before = Window.partitionBy("season", "team").orderBy("date").rowsBetween(-n, -1)
    days = days.select(
        "season", "team", "date", "games",
        F.slice(F.reverse(F.flatten(F.collect_list("games").over(before))), 1, n).alias("past"),
        F.date_diff("date", F.max("date").over(before)).alias("rest_days"),
    )

    def total(value) -> Column:
        return F.aggregate("past", F.lit(0).cast("bigint"), lambda sum_, g: sum_ + value(g).cast("bigint"))

    def xg(name: str) -> Column:
        known = F.filter(F.transform("past", lambda g: g[name]), lambda x: x.isNotNull())
        zero = F.lit(0).cast("decimal(38,18)")
        return F.when(F.size(known) > 0, F.aggregate(known, zero, lambda sum_, x: (sum_ + x).cast("decimal(38,18)")))

    return days.select(
        "season", "date", F.explode("games").alias("g"), "team", F.size("past").alias("played"),
        total(lambda g: F.when(g.gf > g.ga, 3).when(g.gf == g.ga, 1).otherwise(0)).alias("points"),
        total(lambda g: F.coalesce(g.gf, F.lit(0))).alias("goals_for"), total(lambda g: F.coalesce(g.ga, F.lit(0))).alias("goals_against"),
        xg("xgf").alias("xg_for"), xg("xga").alias("xg_against"), "rest_days",
    ).select(
        "season", "date", "g.home_team", "g.away_team", "g.side", "team", "played", "points",
        "goals_for", "goals_against", "xg_for", "xg_against", "rest_days",
    )


def formation_outcomes(matches: DataFrame, lineups: DataFrame, aliases: DataFrame) -> DataFrame:
    """Results, points and xG per game of every formation, by season.

    A formation counts a side's different starters in each line, so a lineup delivered twice
    counts once.  It is 'unknown' unless ten outfield players are known.
    """

    def line(position: str) -> Column:
        starter = F.col("is_starter") & (F.col("position") == position)
        return F.size(F.collect_set(F.when(starter, F.col("player_name"))))

    lines = lineups.where(F.col("match_id").isNotNull()).groupBy(F.col("match_id").alias("id"), "team").agg(
        *[line(position).alias(position) for position in ("Defender", "Midfielder", "Forward")]
    )
    known = F.col("Defender") + F.col("Midfielder") + F.col("Forward") == 10
    formation = F.when(known, F.concat_ws("-", "Defender", "Midfielder", "Forward")).otherwise("unknown")
    sides = canonical_side_rows(matches, aliases).join(lines, ["id", "team"]).withColumn("formation", formation)
    counted = sides.groupBy("season", "formation").agg(
        F.count(F.lit(1)).alias("team_games"),
        F.count_if(F.col("gf") > F.col("ga")).alias("wins"),
        F.count_if(F.col("gf") == F.col("ga")).alias("draws"),
        F.count_if(F.col("gf") < F.col("ga")).alias("losses"),
        F.sum("xgf").alias("xg"), F.count("xgf").alias("xg_games"),
    )

    def per_game(total: Column, games: str) -> Column:
        return round_half_up(F.try_divide(total, F.col(games).cast("decimal(19,0)")), 2)

    return counted.select(
        "season", "formation", "team_games", "wins", "draws", "losses",
        per_game((3 * F.col("wins") + F.col("draws")).cast("decimal(19,0)"), "team_games").alias("points_per_game"),
        per_game(F.col("xg"), "xg_games").alias("xg_per_game"),
    )
