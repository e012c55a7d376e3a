"""Forecasts of match results from what was known before each match."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.staging import stage
from matchlake.operators.form import canonical_side_rows
from matchlake.sources.feeds import for_seasons

#: A team's form covers the matches of this many days before a match.
FORM_DAYS = 400
#: Average matches mixed into every team's form, so that a few results don't count as its strength.
AVERAGE_MATCHES = 6
#: Weight of the penalty on the model's coefficients.
PENALTY = 0.02

#: What a team's form is made of: per match, the mean of each over its earlier matches.
STRENGTHS = ("points", "goals", "xg", "starters")
OUTCOMES = ("p_home", "p_draw", "p_away")


def outcome(home: str = "home_score", away: str = "away_score") -> Column:
    """0 for a home win, 1 for a draw, 2 for an away win."""
    return F.when(F.col(home) > F.col(away), 0).when(F.col(home) == F.col(away), 1).otherwise(2)


def team_strengths(matches: DataFrame, aliases: DataFrame, players: DataFrame) -> DataFrame:
    """Each match with the form of both teams before its date, home minus away.

    ``players`` are linked player rows; they tell which part of a team's xG came from starters.
    The window ends the day before a match, so neither the match nor others of its date count.
    """
    sides = canonical_side_rows(matches, aliases)
    key = ["season", "date", "home_team", "away_team"]
    starters = players.where("is_starter").groupBy(
        "season", F.col("match_date").alias("date"), F.col("match_home_team").alias("home_team"),
        F.col("match_away_team").alias("away_team"), "team",
    ).agg(F.sum("xg").cast("double").alias("starters"))
    sides = sides.join(starters, [*key, "team"], "left")
    difference = (F.col("xgf") - F.col("xga")).cast("double")
    daily = sides.groupBy("team", "date").agg(
        F.sum(F.when(F.col("gf") > F.col("ga"), 3).when(F.col("gf") == F.col("ga"), 1).otherwise(0)).alias("points"),
        F.count(F.lit(1)).alias("points_n"),
        F.sum(F.col("gf") - F.col("ga")).alias("goals"), F.count("gf").alias("goals_n"),
        F.sum(difference).alias("xg"), F.count(difference).alias("xg_n"),
        F.sum("starters").alias("starters"), F.count("starters").alias("starters_n"),
    )
    # An average team: known in advance for points and differences, and 1.3 xG by its starters.
    usual = {"points": 1.37, "goals": 0.0, "xg": 0.0, "starters": 1.3}
    day = F.unix_date("date")
    before = Window.partitionBy("team").orderBy(day).rangeBetween(-FORM_DAYS, -1)
    form = daily.select("team", "date", *[
        ((F.coalesce(F.sum(c).over(before), F.lit(0)) + AVERAGE_MATCHES * usual[c])
         / (F.coalesce(F.sum(f"{c}_n").over(before), F.lit(0)) + AVERAGE_MATCHES)).alias(c)
        for c in STRENGTHS
    ])
    sign = F.when(F.col("side") == "home", 1).otherwise(-1)
    both = sides.select(*key, "side", "team").join(form, ["team", "date"])
    return both.groupBy(*key).agg(*[F.sum(sign * F.col(c)).alias(c) for c in STRENGTHS])


def predict_outcomes(matches: DataFrame, aliases: DataFrame, players: DataFrame, season: str | None = None) -> DataFrame:
    """(season, date, home_team, away_team, p_home, p_draw, p_away) for the matches of ``season``.

    The default is the latest stored season.  A logistic model learns from all matches before
    the season's first date how form turns into results; each match is then forecast from the
    form before its own date.  Three neutral matches, one per outcome, are always learned too,
    so that no outcome is ever impossible and a first season gets even chances.
    """
    season = season or matches.agg(F.max("season")).first()[0]
    start = for_seasons(matches, [season or ""]).agg(F.min("date")).first()[0]
    keys = ["season", "date", "home_team", "away_team"]
    strengths = stage(team_strengths(matches, aliases, players), "strengths")
    known = matches.where(F.col("date") < F.lit(start)).select(*keys, outcome().cast("double").alias("label"))
    neutral = matches.sparkSession.range(3).select(*[F.lit(0.0).alias(c) for c in STRENGTHS], F.col("id").cast("double").alias("label"))
    vector = VectorAssembler(inputCols=list(STRENGTHS), outputCol="features")
    learned = vector.transform(strengths.join(known, keys).select(*STRENGTHS, "label").unionByName(neutral))
    model = LogisticRegression(family="multinomial", regParam=PENALTY, maxIter=200, tol=1e-9).fit(learned)
    forecast = model.transform(vector.transform(strengths.where(F.col("season") == season)))
    chance = vector_to_array("probability")
    return forecast.select(*keys, *[chance[i].alias(name) for i, name in enumerate(OUTCOMES)])


def forecast_losses(forecast: DataFrame, matches: DataFrame) -> DataFrame:
    """(season, matches, forecast_loss, constant_loss): the mean surprise at the actual outcomes.

    The constant forecast gives each outcome its share among the matches of earlier seasons;
    without any, it has no loss.  A useful forecast has the smaller loss.
    """
    keys = ["season", "date", "home_team", "away_team"]
    actual = forecast.join(matches.withColumn("actual", outcome()), keys)
    season = forecast.select("season").distinct()
    earlier = matches.join(season.withColumnRenamed("season", "of"), F.col("season") < F.col("of")).groupBy("of").agg(
        *[F.avg(F.when(outcome() == i, 1.0).otherwise(0.0)).alias(f"share_{i}") for i in range(3)]
    )
    actual = actual.join(earlier, F.col("season") == F.col("of"), "left")

    def loss(names) -> Column:
        chance = F.element_at(F.array(*names), F.col("actual") + 1)
        return F.avg(-F.ln(chance))

    return actual.groupBy("season").agg(
        F.count(F.lit(1)).alias("matches"), loss(OUTCOMES).alias("forecast_loss"),
        loss([f"share_{i}" for i in range(3)]).alias("constant_loss"),
    )
