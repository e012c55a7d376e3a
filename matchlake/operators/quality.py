"""Audit jobs over the warehouse: volume, coverage, referential integrity, constraints.

Every check is computed for a frame of seasons at once (``seasons`` is a
one-column DataFrame), so auditing every season is one job, not a driver loop.
Checks return ``(season, check, status, observed, expected)`` rows; only those
rows ever reach the driver.

Children carry the season of the match they link to, so coverage joins use
``(season, match_id)`` and prune partitions; ghost checks compare against the
ids of every stored match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from matchlake.functions.frames import literal_rows
from matchlake.operators.analytics import ordered, standings_all_seasons
from matchlake.rules import EXPECTED_MATCHES_PER_SEASON
from matchlake.sources.feeds import for_seasons
from matchlake.sources.warehouse import CHILD_TABLES, Tables

SOURCES = ("matches", "player_stats", "lineups")
SEASONS = StructType([StructField("season", StringType())])
CHAMPIONS = StructType(
    [StructField("season", StringType()), StructField("team", StringType()), StructField("points", LongType())]
)


def season_frame(spark: SparkSession, seasons: Sequence[str]) -> DataFrame:
    """A one-column frame of requested season labels (parameters, not data)."""
    return literal_rows(spark, [(str(s),) for s in sorted(set(seasons))], SEASONS)


def _child_ids(child: DataFrame) -> DataFrame:
    """Distinct non-null (season, match_id) of a child table, reduced map-side first."""
    return child.where(F.col("match_id").isNotNull()).select("season", "match_id").distinct()


def coverage(tables: Tables, seasons: DataFrame) -> DataFrame:
    """Per requested season, in one pass: matches, coverage, missing and ghost counts.

    The stored match ids and each child table's distinct (season, match_id) are
    tagged, unioned and grouped once by (season, match_id); no join is needed.
    Child ids are reduced map-side first, so a match with a huge number of child
    rows contributes one row per partition.  Seasons with no rows get zeros.
    """
    tagged = (
        tables.matches.select("season", F.col("id").alias("match_id"), F.lit(0).alias("t"))
        .unionByName(_child_ids(tables.player_stats).withColumn("t", F.lit(1)))
        .unionByName(_child_ids(tables.lineups).withColumn("t", F.lit(2)))
    )
    per_id = tagged.groupBy("season", "match_id").agg(
        F.max(F.col("t") == 0).alias("m"), F.max(F.col("t") == 1).alias("s"), F.max(F.col("t") == 2).alias("l")
    )
    # A child row is a ghost only if no season stores its match.
    per_id = per_id.withColumn("any", F.max("m").over(Window.partitionBy("match_id"))).join(seasons, "season", "left_semi")
    m, st, li = F.col("m"), F.col("s"), F.col("l")
    counts = per_id.groupBy("season").agg(
        F.count_if(m).alias("total_matches"),
        F.count_if(m & st).alias("matches_with_stats"),
        F.count_if(m & li).alias("matches_with_lineups"),
        F.count_if(m & ~st).alias("missing_stats"),
        F.count_if(m & ~li).alias("missing_lineups"),
        F.count_if(st & ~F.col("any")).alias("ghost_stats"),
        F.count_if(li & ~F.col("any")).alias("ghost_lineups"),
    )
    names = ["total_matches", "matches_with_stats", "matches_with_lineups", "missing_stats",
             "missing_lineups", "ghost_stats", "ghost_lineups"]
    out = seasons.join(counts, "season", "left").fillna(0, subset=names)
    return out.select("season", *[F.col(n).cast("bigint").alias(n) for n in names])


def volume(tables: Tables, seasons: DataFrame) -> DataFrame:
    """Per requested season: total_matches, matches_with_stats, matches_with_lineups (zeros if none)."""
    return coverage(tables, seasons).select(
        "season", "total_matches", "matches_with_stats", "matches_with_lineups"
    )


def season_volume(tables: Tables, season: str) -> DataFrame:
    """Exactly one row for ``season``: its match count and coverage counts."""
    spark = tables.matches.sparkSession
    return volume(tables.for_seasons([season]), season_frame(spark, [season]))


def approx_season_volume(tables: Tables, lg_k: int = 12) -> DataFrame:
    """Coverage of every stored season with HyperLogLog sketches for the distinct counts.

    Each partition builds a compact DataSketches HLL sketch per season and the
    sketches merge, so no distinct shuffle is needed.  ``lg_k`` 12 gives a
    relative standard error near 1.6%, so estimates fall within 5% of the exact
    count in well over 95% of runs.  Child ids are first restricted to stored
    matches, as the exact counts are.
    """
    ids = tables.matches.select("season", F.col("id").alias("match_id"))

    def linked(child: DataFrame) -> DataFrame:
        return child.where(F.col("match_id").isNotNull()).select("season", "match_id").join(
            ids, ["season", "match_id"], "left_semi"
        )

    none = F.lit(None).cast("long")
    tagged = (
        ids.select("season", none.alias("s"), none.alias("l"), F.lit(1).alias("m"))
        .unionByName(linked(tables.player_stats).select("season", F.col("match_id").alias("s"), none.alias("l"), F.lit(0).alias("m")))
        .unionByName(linked(tables.lineups).select("season", none.alias("s"), F.col("match_id").alias("l"), F.lit(0).alias("m")))
    )
    return tagged.groupBy("season").agg(
        F.sum("m").cast("bigint").alias("total_matches"),
        F.hll_sketch_estimate(F.hll_sketch_agg("s", lg_k)).cast("double").alias("matches_with_stats"),
        F.hll_sketch_estimate(F.hll_sketch_agg("l", lg_k)).cast("double").alias("matches_with_lineups"),
    ).where(F.col("total_matches") > 0)


def _check(check: str, status: Column, observed: Column, expected: Column) -> Column:
    return F.struct(
        F.lit(check).alias("check"),
        status.alias("status"),
        observed.cast("string").alias("observed"),
        expected.cast("string").alias("expected"),
    )


def _rows(df: DataFrame, *checks: Column) -> DataFrame:
    return df.select("season", F.inline(F.array(*checks)))


def volume_checks(vol: DataFrame, expected: int = EXPECTED_MATCHES_PER_SEASON) -> DataFrame:
    """'volume' (PASS at ``expected`` matches, FAIL at 0, else WARN) and 'sync' per season."""
    t, s, l = F.col("total_matches"), F.col("matches_with_stats"), F.col("matches_with_lineups")
    vol_status = F.when(t == expected, "PASS").when(t == 0, "FAIL").otherwise("WARN")
    sync_status = F.when((t == s) & (t == l), "PASS").otherwise("FAIL")
    return _rows(
        vol,
        _check("volume", vol_status, t, F.lit(str(expected))),
        _check("sync", sync_status, F.concat_ws("/", t, s, l), F.concat_ws("/", t, t, t)),
    )


def check_volume(tables: Tables, season: str, expected: int = EXPECTED_MATCHES_PER_SEASON) -> DataFrame:
    return volume_checks(season_volume(tables, season), expected)


def consistency(tables: Tables, seasons: DataFrame) -> DataFrame:
    """Per season: stored matches, matches missing stats or lineups, and ghost child ids."""
    return coverage(tables, seasons).select(
        "season", F.col("total_matches").alias("matches"), "missing_stats", "missing_lineups",
        "ghost_stats", "ghost_lineups",
    )


def consistency_checks(cons: DataFrame) -> DataFrame:
    def zero(name: str) -> Column:
        c = F.col(name)
        return _check(name, F.when(c == 0, "PASS").otherwise("FAIL"), c, F.lit("0"))

    m = F.col("matches")
    return _rows(
        cons,
        _check("empty_season", F.when(m == 0, "FAIL").otherwise("PASS"), m, F.lit(">0")),
        zero("missing_stats"),
        zero("missing_lineups"),
        zero("ghost_stats"),
        zero("ghost_lineups"),
    )


def _scoped(tables: Tables, season: str) -> Tables:
    """Children pruned to one season; matches kept whole so ghost ids see every stored match."""
    return Tables(
        tables.matches,
        for_seasons(tables.player_stats, [season]),
        for_seasons(tables.lineups, [season]),
    )


def check_consistency(tables: Tables, season: str) -> DataFrame:
    spark = tables.matches.sparkSession
    return consistency_checks(consistency(_scoped(tables, season), season_frame(spark, [season])))


def champion_checks(matches: DataFrame, seasons: DataFrame, champions: DataFrame | None) -> DataFrame:
    """'champion' per season: FAIL without standings, WARN when the leader or points differ.

    ``champions`` holds (season, team, points) expectations and may lack seasons;
    a season without one passes as long as it has standings.
    """
    leaders = standings_all_seasons(matches.join(seasons, "season", "left_semi")).where(
        F.col("rank") == 1
    ).select("season", F.col("team").alias("l_team"), F.col("points").alias("l_points"))
    df = seasons.join(leaders, "season", "left")
    if champions is not None:
        exp = champions.select(
            "season", F.col("team").alias("e_team"), F.col("points").cast("bigint").alias("e_points")
        )
        df = df.join(exp, "season", "left")
    else:
        df = df.withColumn("e_team", F.lit(None).cast("string")).withColumn(
            "e_points", F.lit(None).cast("bigint")
        )
    has_exp = F.col("e_team").isNotNull()
    status = (
        F.when(F.col("l_team").isNull(), "FAIL")
        .when(~has_exp, "PASS")
        .when((F.col("l_team") == F.col("e_team")) & (F.col("l_points") == F.col("e_points")), "PASS")
        .otherwise("WARN")
    )
    observed = F.when(F.col("l_team").isNotNull(), F.concat_ws(":", "l_team", F.col("l_points").cast("string")))
    expected = F.when(has_exp, F.concat_ws(":", "e_team", F.col("e_points").cast("string")))
    return _rows(df, _check("champion", status, observed, expected))


def _expected_champion(spark: SparkSession, season: str, champion: tuple[str, int] | None) -> DataFrame | None:
    if champion is None:
        return None
    return literal_rows(spark, [(season, champion[0], int(champion[1]))], CHAMPIONS)


def check_champion(tables: Tables, season: str, champion: tuple[str, int] | None = None) -> DataFrame:
    spark = tables.matches.sparkSession
    return champion_checks(
        for_seasons(tables.matches, [season]), season_frame(spark, [season]),
        _expected_champion(spark, season, champion),
    )


def audit(
    tables: Tables,
    seasons: DataFrame,
    expected: int = EXPECTED_MATCHES_PER_SEASON,
    champions: DataFrame | None = None,
) -> DataFrame:
    """Every check for every season in ``seasons`` plus an 'overall' verdict per season.

    'overall' fails when any check of the season fails; WARN never fails it.
    """
    cov = coverage(tables, seasons)
    checks = (
        volume_checks(cov, expected)
        .unionByName(consistency_checks(cov.withColumnRenamed("total_matches", "matches")))
        .unionByName(champion_checks(tables.matches, seasons, champions))
    )
    overall = checks.groupBy("season").agg(F.count_if(F.col("status") == "FAIL").alias("fails"))
    overall = overall.select(
        "season",
        F.lit("overall").alias("check"),
        F.when(F.col("fails") == 0, "PASS").otherwise("FAIL").alias("status"),
        F.col("fails").cast("string").alias("observed"),
        F.lit("0").alias("expected"),
    )
    return checks.unionByName(overall)


def season_audit(
    tables: Tables,
    season: str,
    expected: int = EXPECTED_MATCHES_PER_SEASON,
    champion: tuple[str, int] | None = None,
) -> DataFrame:
    spark = tables.matches.sparkSession
    return audit(
        _scoped(tables, season),
        season_frame(spark, [season]),
        expected,
        _expected_champion(spark, season, champion),
    )


def audit_all_seasons(
    tables: Tables,
    requested: Sequence[str] = (),
    expected: int = EXPECTED_MATCHES_PER_SEASON,
    champions: DataFrame | None = None,
) -> DataFrame:
    """The season audit for every season with stored matches or requested, in one job."""
    spark = tables.matches.sparkSession
    seasons = tables.matches.select("season").distinct().unionByName(
        season_frame(spark, requested)
    ).distinct()
    return audit(tables, seasons, expected, champions)


def season_children(child: DataFrame, matches: DataFrame, season: str) -> DataFrame:
    """Rows of a child table whose match is a stored match of ``season``.

    A semi-join, equal to the inner join because match ids are unique; both
    sides are pruned to the season's partitions first.
    """
    ids = for_seasons(matches, [season]).select("season", F.col("id").alias("match_id"))
    return for_seasons(child, [season]).join(ids, ["season", "match_id"], "left_semi")


def tagged_match_ids(tables: Tables, season: str) -> DataFrame:
    """(source, match_id) of a season's matches and of every child row pointing at one."""
    out = for_seasons(tables.matches, [season]).select(F.lit("matches").alias("source"), F.col("id").alias("match_id"))
    for name in ("player_stats", "lineups"):
        rows = season_children(tables.get(name).select("season", "match_id"), tables.matches, season)
        out = out.unionByName(rows.select(F.lit(name).alias("source"), "match_id"))
    return out


def ids_per_source(tables: Tables, season: str) -> DataFrame:
    """Distinct match ids of a season in each of the three tables (0 when none)."""
    spark = tables.matches.sparkSession
    counts = tagged_match_ids(tables, season).groupBy("source").agg(
        F.count_distinct("match_id").cast("bigint").alias("distinct_ids")
    )
    names = literal_rows(spark, [(s,) for s in SOURCES], StructType([StructField("source", StringType())]))
    return names.join(counts, "source", "left").fillna(0, subset=["distinct_ids"])


def missing_ids(tables: Tables, season: str) -> DataFrame:
    """(source, match_id) for each match of the season with no row in player_stats or lineups."""
    t = tables.for_seasons([season])
    ids = t.matches.select("season", F.col("id").alias("match_id"))
    out = None
    for name in ("player_stats", "lineups"):
        miss = ids.join(_child_ids(t.get(name)), ["season", "match_id"], "left_anti").select(
            F.lit(name).alias("source"), "match_id"
        )
        out = miss if out is None else out.unionByName(miss)
    return out.distinct()


def ghost_ids(tables: Tables) -> DataFrame:
    """Distinct non-null child match ids that are the id of no stored match."""
    ids = tables.matches.select(F.col("id").alias("match_id"))
    out = None
    for name in ("player_stats", "lineups"):
        ghosts = (
            tables.get(name).where(F.col("match_id").isNotNull()).select("match_id").distinct()
            .join(ids, "match_id", "left_anti").select(F.lit(name).alias("source"), "match_id")
        )
        out = ghosts if out is None else out.unionByName(ghosts)
    return out


def matches_without(tables: Tables, season: str, child: str) -> DataFrame:
    """A season's stored matches with no row in ``child``, ordered by date then home team."""
    t = tables.for_seasons([season])
    missing = (
        t.matches.join(
            _child_ids(t.get(child)).withColumnRenamed("match_id", "id"), ["season", "id"], "left_anti"
        )
        .select("id", "date", "home_team", "away_team")
    )
    return ordered(missing, ["date", "home_team", "away_team"])


def check_constraints(tables: Tables) -> DataFrame:
    """Violations of the keys, uniqueness, not-null, length and reference rules per table.

    A child table is read once: each row looks up its match, then one grouping by id settles
    all three rules.
    """

    def any_null(*columns: str) -> Column:
        return F.greatest(*[F.col(c).isNull() for c in columns])

    def totals(groups: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
        summed = groups.agg(*[F.coalesce(F.sum(v), F.lit(0)).cast("bigint").alias(name) for name, v in rules.items()])
        rows = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("violations")) for name in rules])
        return summed.select(F.lit(table).alias("table_name"), F.inline(rows))

    count, repeated = F.count(F.lit(1)).alias("n"), F.when(F.col("n") > 1, F.col("n"))
    key = ["season", "date", "home_team", "away_team"]
    keys = tables.matches.groupBy(*key).agg(count, F.count_if(any_null("id", *key)).alias("nulls"))
    long_season = F.when(F.length("season") > 10, F.col("n"))
    ids = tables.matches.where("id is not null").groupBy("id").agg(count)
    out = totals(keys, "matches", {"unique_key": repeated, "not_null": F.col("nulls"), "season_length": long_season})
    out = out.unionByName(totals(ids, "matches", {"pk_id": repeated}))
    for name in CHILD_TABLES:
        # Rows without a match, which are legal, are spread over the join by their own id.
        rows = tables.get(name).select(
            "id", "match_id", F.coalesce("match_id", "id").alias("of"), any_null("id", "season", "team", "player_name").alias("null")
        )
        known = rows.join(ids.select(F.col("id").alias("of"), F.lit(True).alias("known")), "of", "left")
        ghost = F.col("match_id").isNotNull() & F.col("known").isNull()
        groups = known.groupBy("id").agg(count, F.count_if("null").alias("nulls"), F.count_if(ghost).alias("ghosts"))
        rules = {"pk_id": F.when(F.col("id").isNotNull(), repeated), "not_null": F.col("nulls"), "fk_match": F.col("ghosts")}
        out = out.unionByName(totals(groups, name, rules))
    return out


def quarantine_summary(rejects: DataFrame) -> DataFrame:
    """Rejected feed rows per season, feed and reason: the loader's data-quality trend."""
    return rejects.groupBy("season", "feed", "reason").agg(F.count(F.lit(1)).alias("rows"))
