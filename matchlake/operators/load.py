"""Linking and load-row jobs: matches, player_stats and lineups rows from the feeds.

Every function returns a lazy DataFrame; writes happen in ``matchlake.plans.ingest``.

Shuffle plan.  The player feed (the largest input) is joined exactly once, on
``(season, game_id)``, to a game-level table that already carries the resolved
match id and the teams that have stored rows for that match, so the
"skip stored pairs" rule costs no second shuffle of player rows.  The lineup
feed is joined once, on ``(season, date, team)``, to a side-level table of
(match, candidate date, canonical team).  Both right sides grow with the number of
games, not with rows per game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.columns import (
    child_id,
    date_token,
    day_text,
    exact_decimal,
    lenient_int,
    match_id,
    starter_flag,
)
from matchlake.operators.clean import (
    LINEUP_COUNTS,
    canonical_lookup,
    clean_player_feed,
    collapse_games,
    with_canonical,
)
from matchlake.rules import SUBSTITUTE
from matchlake.schemas import LINEUPS, MATCHES, PLAYER_STATS

NATURAL_KEY = ("season", "date", "home_team", "away_team")
#: The values of a stored match that later deliveries may correct.
CORRECTED = ("home_score", "away_score", "home_xg", "away_xg")
_REQUIRED = ("date", "home_team", "away_team", "home_goals", "away_goals")


def game_is_valid():
    """A collapsed game can be stored when its date, teams and scores are all known."""
    cond = F.lit(True)
    for c in _REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return cond


def valid_games(collapsed: DataFrame) -> DataFrame:
    """Collapsed games that can be stored, with the calendar date of the kickoff."""
    return collapsed.where(game_is_valid()).withColumn("date", F.to_date("date"))


def match_candidates(collapsed: DataFrame) -> DataFrame:
    """One match row per natural key: the values of its valid game with the smallest game_id."""
    best = F.min_by(
        F.struct("home_goals", "away_goals", "home_xg", "away_xg"), F.col("game_id")
    ).alias("g")
    rows = valid_games(collapsed).groupBy(*NATURAL_KEY).agg(best)
    return rows.select(
        match_id("season", "date", "home_team", "away_team").alias("id"),
        *NATURAL_KEY,
        F.col("g.home_goals").alias("home_score"),
        F.col("g.away_goals").alias("away_score"),
        exact_decimal("g.home_xg").alias("home_xg"),
        exact_decimal("g.away_xg").alias("away_xg"),
    )


def new_matches(collapsed: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Match rows for natural keys not stored yet (``stored`` None: an empty warehouse)."""
    rows = match_candidates(collapsed)
    if stored is not None:
        rows = rows.join(stored.select(*NATURAL_KEY), list(NATURAL_KEY), "left_anti")
    return rows.select(*MATCHES.fieldNames())


def corrections(match_feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored matches whose scores or xG differ from the latest delivered ones, with old and new values.

    Each value is the last non-null one of the match's game, so a null never replaces a value.
    """
    sources = dict(zip(CORRECTED, ("home_goals", "away_goals", "home_xg", "away_xg")))
    latest = match_feed.where(F.col("game_id").isNotNull()).groupBy("season", "game_id").agg(*[
        F.max_by(value, F.when(value.isNotNull(), F.col("src_row"))).alias(f"latest_{c}")
        for c, value in ((c, exact_decimal(source) if c.endswith("xg") else F.col(source)) for c, source in sources.items())
    ])
    games = valid_games(collapse_games(match_feed)).groupBy(*NATURAL_KEY).agg(F.min("game_id").alias("game_id"))
    both = stored.join(games, list(NATURAL_KEY)).join(latest, ["season", "game_id"])
    old_new = [
        column for c in CORRECTED
        for column in (F.col(c).alias(f"old_{c}"), F.coalesce(f"latest_{c}", c).alias(f"new_{c}"))
    ]
    differs = " or ".join(f"not (old_{c} <=> new_{c})" for c in CORRECTED)
    return both.select(*NATURAL_KEY, *old_new).where(differs)


def id_collisions(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Ids shared by two different natural keys among new rows or between new and stored rows."""
    keys = new.select("id", *NATURAL_KEY).unionByName(
        stored.join(new.select("id"), "id", "left_semi").select("id", *NATURAL_KEY)
    )
    return keys.groupBy("id").agg(F.count_distinct(F.struct(*NATURAL_KEY)).alias("keys")).where(
        F.col("keys") > 1
    )


def assert_unique_ids(new: DataFrame, stored: DataFrame) -> None:
    """Fail the load when two natural keys would share a match id."""
    clash = id_collisions(new, stored).limit(5).collect()
    if clash:
        raise ValueError(f"match id collision for ids {[r['id'] for r in clash]}")


def canonical_sides(matches: DataFrame, lookup: DataFrame) -> DataFrame:
    """Stored matches with the canonical names of both teams (``home_canon``, ``away_canon``)."""
    return with_canonical(
        with_canonical(matches, "home_team", lookup, "home_canon"), "away_team", lookup, "away_canon"
    )


def resolve_games(collapsed: DataFrame, matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Which stored match each valid game's player rows link to.

    Lookup is by season, calendar date and canonical home and away names; when
    several stored matches share that lookup key the one with the smallest raw
    (home_team, away_team) pair wins, so two spellings of a club can send two
    games to one match.
    """
    lookup = canonical_lookup(aliases)
    games = canonical_sides(
        valid_games(collapsed).select("season", "game_id", "date", "home_team", "away_team"), lookup
    )
    best = (
        canonical_sides(matches, lookup)
        .groupBy(
            "season",
            F.col("date").alias("m_date"),
            F.col("home_canon").alias("m_home_canon"),
            F.col("away_canon").alias("m_away_canon"),
        )
        .agg(F.min(F.struct("home_team", "away_team", "id")).alias("m"))
    )
    cond = (
        (games["season"] == best["season"])
        & (games["date"] == best["m_date"])
        & (games["home_canon"] == best["m_home_canon"])
        & (games["away_canon"] == best["m_away_canon"])
    )
    return games.join(best, cond, "inner").select(
        games["season"],
        "game_id",
        F.col("m.id").alias("match_id"),
        F.col("m_date").alias("match_date"),
        F.col("m.home_team").alias("match_home_team"),
        F.col("m.away_team").alias("match_away_team"),
    )


def attach_game(player_feed: DataFrame, collapsed: DataFrame) -> DataFrame:
    """Each player row with its game's date and raw team names, looked up by game id."""
    games = collapsed.select(
        "season", "game_id", F.to_date("date").alias("date"), "home_team", "away_team"
    )
    return player_feed.select("src_row", "season", "game_id").join(
        games, ["season", "game_id"], "inner"
    ).select("src_row", "season", "game_id", "date", "home_team", "away_team")


def _stored_teams(children: DataFrame) -> DataFrame:
    """Per stored match, the teams that already have child rows."""
    return (
        children.where(F.col("match_id").isNotNull())
        .select("season", "match_id", "team")
        .distinct()
        .groupBy("season", "match_id")
        .agg(F.collect_set("team").alias("stored_teams"))
    )


def rows_not_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Child rows whose feed row is not stored yet for the same match.

    A child id depends only on the feed row and the match, so it tells whether the row
    was added by an earlier load.
    """
    keys = ["season", "match_id", "id"]
    return rows.join(stored.select(*keys), keys, "left_anti").select(rows.columns)


def player_stats_rows(
    player_feed: DataFrame,
    collapsed: DataFrame,
    matches: DataFrame,
    aliases: DataFrame,
    stored_stats: DataFrame | None,
) -> DataFrame:
    """New player_stats rows: every row of a valid game, except for stored (match, team) pairs.

    Repeated deliveries each give a row, as the loader stores them.  ``id`` is the feed row's
    own number, since a row links to one match: it never collides and is the same in every run.
    """
    games = resolve_games(collapsed, matches, aliases).select("season", "game_id", "match_id")
    rows = clean_player_feed(player_feed.where(F.col("game_id").isNotNull()))
    if stored_stats is None:
        linked = rows.join(games, ["season", "game_id"], "inner")
    else:
        games = games.join(_stored_teams(stored_stats), ["season", "match_id"], "left")
        linked = rows.join(games, ["season", "game_id"], "inner").where(
            ~F.coalesce(F.array_contains("stored_teams", F.col("team")), F.lit(False))
        )
    return linked.select(
        F.col("src_row").alias("id"),
        *[c for c in PLAYER_STATS.fieldNames() if c != "id"],
    )


def lineup_rows(lineup_feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Lineup rows with the raw label and team kept beside their cleaned forms."""
    canon = with_canonical(lineup_feed, "team", canonical_lookup(aliases), "canonical_team")
    return canon.select(
        "src_row",
        "season",
        "game",
        F.col("team").alias("raw_team"),
        "canonical_team",
        date_token("game").alias("date_token"),
        F.col("player").alias("player_name"),
        "position",
        starter_flag("position", SUBSTITUTE).alias("is_starter"),
        *[lenient_int(c).alias(c) for c in LINEUP_COUNTS],
    )


def candidate_dates(matches: DataFrame, aliases: DataFrame, overrides: DataFrame) -> DataFrame:
    """For each stored match, the date texts on which the lineup provider may label it.

    A date_overrides row for the match's canonical home and away names and its
    YYYY-MM month replaces the match date with its listed dates, even if it lists
    none; otherwise the only candidate is the match date.  Repeated dates count once.
    """
    lookup = canonical_lookup(aliases)
    m = canonical_sides(matches, lookup).withColumn("day", day_text("date")).withColumn(
        "month", F.substring("day", 1, 7)
    )
    ov = (
        overrides.select(
            F.col("home_team").alias("ov_home"),
            F.col("away_team").alias("ov_away"),
            F.col("month").alias("ov_month"),
            "dates",
        )
        .groupBy("ov_home", "ov_away", "ov_month")
        .agg(F.array_compact(F.array_distinct(F.flatten(F.collect_list("dates")))).alias("ov_dates"))
    )
    cond = (
        (m["home_canon"] == ov["ov_home"])
        & (m["away_canon"] == ov["ov_away"])
        & (m["month"] == ov["ov_month"])
    )
    return m.join(ov, cond, "left").select(
        "id", "season", "date", "home_team", "away_team", "home_canon", "away_canon",
        F.explode(F.coalesce(F.col("ov_dates"), F.array("day"))).alias("candidate"),
    )


def match_sides(matches: DataFrame, aliases: DataFrame, overrides: DataFrame) -> DataFrame:
    """(season, candidate date, canonical team, match id): what a lineup row can link to."""
    return candidate_dates(matches, aliases, overrides).select(
        "season",
        "candidate",
        F.explode(F.array_distinct(F.array("home_canon", "away_canon"))).alias("side_team"),
        F.col("id").alias("match_id"),
    )


def lineup_links(
    lineup_feed: DataFrame,
    matches: DataFrame,
    aliases: DataFrame,
    overrides: DataFrame,
    stored_lineups: DataFrame | None = None,
    keep_unlinked: bool = False,
) -> DataFrame:
    """Every (lineup row, stored match) link, flagged ``stored`` when the pair already has rows.

    A row links to each match of its season whose canonical home or away name is
    its canonical team and one of whose candidate dates equals its label date,
    compared as text.  The opponent is not checked; a row links at most once per
    match.  The theta condition is turned into one equi-join on (season, date,
    team), so no nested-loop join is planned.  With ``keep_unlinked`` a row that
    links nowhere is kept once with a null ``match_id``; rows without a label
    bypass the join so null keys never pile up in one shuffle partition.
    """
    sides = match_sides(matches, aliases, overrides)
    if stored_lineups is not None:
        stored = (
            stored_lineups.where(F.col("match_id").isNotNull())
            .select("season", "match_id", F.col("team").alias("side_team"))
            .distinct()
            .withColumn("stored", F.lit(True))
        )
        sides = sides.join(stored, ["season", "match_id", "side_team"], "left")
    else:
        sides = sides.withColumn("stored", F.lit(None).cast("boolean"))
    all_rows = lineup_rows(lineup_feed, aliases)
    rows = all_rows.where(F.col("date_token").isNotNull())
    cond = (
        (rows["season"] == sides["season"])
        & (rows["date_token"] == sides["candidate"])
        & (rows["canonical_team"] == sides["side_team"])
    )
    linked = rows.join(sides, cond, "left" if keep_unlinked else "inner").select(
        rows["*"], "match_id", F.coalesce(F.col("stored"), F.lit(False)).alias("stored")
    )
    if keep_unlinked:
        unlabelled = all_rows.where(F.col("date_token").isNull()).select(
            "*", F.lit(None).cast("long").alias("match_id"), F.lit(False).alias("stored")
        )
        linked = linked.unionByName(unlabelled)
    return linked


def lineups_table_rows(links: DataFrame) -> DataFrame:
    """New lineups rows from links, skipping (match, team) pairs stored before the load."""
    return links.where(~F.col("stored")).select(
        child_id("lineups", "src_row", "match_id").alias("id"),
        "match_id",
        "season",
        F.col("canonical_team").alias("team"),
        *[c for c in LINEUPS.fieldNames() if c not in ("id", "match_id", "season", "team")],
    )


def unlinked_lineups(
    lineup_feed: DataFrame, matches: DataFrame, aliases: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Lineup rows that link to no stored match, with the reason.

    'no_label' when the label is null; 'no_team' when the canonical team plays no
    stored match of the season; else 'no_date'.
    """
    rows = lineup_links(lineup_feed, matches, aliases, overrides, keep_unlinked=True).where(F.col("match_id").isNull())
    teams = (
        match_sides(matches, aliases, overrides)
        .select("season", F.col("side_team").alias("canonical_team"))
        .distinct()
        .withColumn("plays", F.lit(True))
    )
    return rows.join(teams, ["season", "canonical_team"], "left").select(
        "src_row",
        "season",
        "game",
        F.col("raw_team").alias("team"),
        "canonical_team",
        F.when(F.col("game").isNull(), "no_label")
        .when(F.col("plays").isNull(), "no_team")
        .otherwise("no_date")
        .alias("reason"),
    )


def multi_linked_lineups(
    lineup_feed: DataFrame, matches: DataFrame, aliases: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Lineup rows that link to two or more stored matches."""
    links = lineup_links(lineup_feed, matches, aliases, overrides)
    return (
        links.groupBy("src_row", "season", "game", F.col("raw_team").alias("team"))
        .agg(F.count_distinct("match_id").alias("matches"))
        .where(F.col("matches") > 1)
    )


def unmatched_team_spellings(
    lineup_feed: DataFrame, matches: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Lineup team spellings whose canonical name plays no stored match of the season."""
    lookup = canonical_lookup(aliases)
    counts = lineup_feed.groupBy("season", F.col("team").alias("spelling")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    named = with_canonical(counts, "spelling", lookup, "canonical")
    sides = canonical_sides(matches, lookup)
    teams = (
        sides.select("season", F.col("home_canon").alias("canonical"))
        .unionByName(sides.select("season", F.col("away_canon").alias("canonical")))
        .distinct()
    )
    return named.join(teams, ["season", "canonical"], "left_anti").select(
        "season", "spelling", "canonical", "rows"
    )


def quarantine_rows(match_feed: DataFrame, player_feed: DataFrame, collapsed: DataFrame) -> DataFrame:
    """Match and player feed rows the loader rejects, each with its first applicable reason.

    Rows without a game_id are split off before any join, so a flood of null keys
    never lands in one shuffle partition.
    """
    games = collapsed.select("season", "game_id", game_is_valid().alias("valid"))

    def rejects(feed_name: str, feed: DataFrame, unknown: bool) -> DataFrame:
        nulls = feed.where(F.col("game_id").isNull()).select(
            F.lit(feed_name).alias("feed"), "src_row", "season", F.lit("null_game_id").alias("reason")
        )
        keyed = feed.where(F.col("game_id").isNotNull()).select("src_row", "season", "game_id")
        joined = keyed.join(games, ["season", "game_id"], "left")
        reason = F.when(F.col("valid").isNull(), "unknown_game" if unknown else None).when(
            ~F.col("valid"), "invalid_game"
        )
        bad = joined.select(
            F.lit(feed_name).alias("feed"), "src_row", "season", reason.alias("reason")
        ).where(F.col("reason").isNotNull())
        return nulls.unionByName(bad)

    return rejects("match_feed", match_feed, False).unionByName(
        rejects("player_feed", player_feed, True)
    )
