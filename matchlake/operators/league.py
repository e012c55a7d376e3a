"""League tables over time and with the league's own tie-break."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.staging import stage
from matchlake.operators.analytics import league_table, side_rows


def standings_by_match_day(matches: DataFrame) -> DataFrame:
    """The table of every season after each of its match days.

    A team's results are summed by day before they are carried forward, so the running totals
    handle one row per team and match day, the size of the result.
    """
    days = matches.select("season", "date").distinct()
    teams = league_table(matches).select("season", "team")
    played = side_rows(matches, "date").groupBy("season", "date", "team").agg(
        F.count(F.lit(1)).alias("played"), F.sum("pts").alias("points"), F.sum("gf").alias("gf"), F.sum("ga").alias("ga")
    )
    so_far = Window.partitionBy("season", "team").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    totals = days.join(teams, "season").join(played, ["season", "date", "team"], "left").select(
        "season", "date", "team",
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(c) for c in ("played", "points", "gf", "ga")],
    ).withColumn("gd", F.col("gf") - F.col("ga"))
    order = Window.partitionBy("season", "date").orderBy(F.desc("points"), F.desc("gd"), "team")
    return totals.select("season", "date", F.row_number().over(order).alias("rank"), "team", "played", "points", "gf", "ga", "gd")


def head_to_head_standings(matches: DataFrame) -> DataFrame:
    """Every season's table, teams level on points ordered by the matches between them.

    A group of level teams is known by the place of its first one.  Each round counts the
    matches inside groups, orders every group by them, and so splits it into smaller groups;
    when no group splits any more, goal difference and goals of the whole season decide.
    Only the matches of teams that are still level take part in the next round.
    """
    table = league_table(matches)
    by_points = Window.partitionBy("season").orderBy(F.desc("points"))
    table = stage(table.withColumn("place", F.rank().over(by_points)), "head-to-head")
    within = Window.partitionBy("season", "place").orderBy(F.desc("small_points"), F.desc("small_gd"))
    inside = matches.select("season", "home_team", "away_team", "home_score", "away_score")
    while True:
        places = table.select("season", "team", "place")
        level = places.join(places.groupBy("season", "place").count().where("count > 1"), ["season", "place"], "left_semi").select("season", "team", "place")
        home, away = level.toDF("season", "home_team", "home_place"), level.toDF("season", "away_team", "away_place")
        inside = stage(
            inside.join(home, ["season", "home_team"]).join(away, ["season", "away_team"])
            .where("home_place = away_place").drop("home_place", "away_place"), "level-matches")
        small = side_rows(inside).groupBy("season", "team").agg(
            F.sum("pts").alias("small_points"), (F.sum("gf") - F.sum("ga")).alias("small_gd")
        )
        split = stage(
            table.join(small, ["season", "team"], "left").fillna(0, ["small_points", "small_gd"])
            .withColumn("next", F.col("place") + F.rank().over(within) - 1)
            .select(*[c for c in table.columns if c != "place"], F.col("next").alias("place"), (F.col("next") != F.col("place")).alias("moved")),
            "head-to-head")
        table = split.drop("moved")
        if split.where("moved").isEmpty():
            break
    order = Window.partitionBy("season").orderBy("place", F.desc("gd"), F.desc("gf"), "team")
    return table.select("season", F.row_number().over(order).alias("rank"), "team", "points", "gf", "ga", "gd")
