"""What the warehouse lacks: matches with missing rows, and fixtures it disagrees with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.clean import canonical_lookup, with_canonical
from matchlake.operators.load import canonical_sides


def coverage_gaps(tables, aliases: DataFrame) -> DataFrame:
    """(season, date, home_team, away_team, source, missing, rows): matches without rows of one side or both.

    A child table is reduced to its teams per match before it meets the matches.
    """
    lookup = canonical_lookup(aliases)
    sides = canonical_sides(tables.matches, lookup)

    def gaps(source: str) -> DataFrame:
        counts = tables.get(source).where("match_id is not null").groupBy("season", "match_id", "team").agg(F.count(F.lit(1)).alias("n"))
        named = with_canonical(counts, "team", lookup, "named") if source == "player_stats" else counts.withColumn("named", F.col("team"))
        held = named.groupBy("season", F.col("match_id").alias("id")).agg(F.collect_set("named").alias("teams"), F.sum("n").alias("rows"))
        checked = sides.join(held, ["season", "id"], "left")
        home, away = (~F.coalesce(F.array_contains("teams", F.col(f"{side}_canon")), F.lit(False)) for side in ("home", "away"))
        missing = F.when(home & away, "both").when(home, "home").when(away, "away")
        return checked.select(
            "season", "date", "home_team", "away_team", F.lit(source).alias("source"), missing.alias("missing"),
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        ).where("missing is not null")

    return gaps("player_stats").unionByName(gaps("lineups"))


def reconcile_fixtures(fixtures: DataFrame, matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Finished fixtures that no stored match answers, or whose match has another score.

    A fixture's match has the same date and canonical teams; of several, the first by season
    and raw names.  A missing score differs from every number.
    """
    lookup = canonical_lookup(aliases)
    stored = canonical_sides(matches, lookup).groupBy(F.col("date").alias("day"), "home_canon", "away_canon").agg(
        F.min(F.struct("season", "home_team", "away_team", "home_score", "away_score")).alias("m")
    )
    finished = fixtures.where(F.col("status") == "finished").select(
        "fixture_id", F.to_date("date").alias("day"), "home_team", "away_team", "home_score", "away_score"
    )
    found = canonical_sides(finished, lookup).join(stored, ["day", "home_canon", "away_canon"], "left")
    agree = F.col("home_score").eqNullSafe(F.col("m.home_score")) & F.col("away_score").eqNullSafe(F.col("m.away_score"))
    return found.select(
        "fixture_id", F.col("day").alias("date"), "home_team", "away_team",
        F.col("home_score").alias("fixture_home_score"), F.col("away_score").alias("fixture_away_score"),
        F.col("m.home_score").alias("stored_home_score"), F.col("m.away_score").alias("stored_away_score"),
        F.when(F.col("m").isNull(), "not_stored").when(~agree, "score_differs").alias("reason"),
    ).where("reason is not null")
