"""Ready-to-run jobs: each takes a SparkSession and a landing folder and returns a DataFrame.

The landing folder holds the feeds and rule tables as ``<name>.parquet``.  Jobs
that report on "the warehouse" run on the lazy plan of a first load
(``first_load``), so no write is needed to answer them; jobs about loading
itself (ingest, reload, resume, delete, streams) write a fresh warehouse under
the shared checkpoint folder and return what they read back.

Parameters a job needs beyond the data (a season, a cutoff, a team) default to
values derived from the data itself, so every job scales with its input.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.frames import literal
from matchlake.functions.staging import stage
from matchlake.operators import (
    analytics, diagnostics, documents, forecast, form, gaps, league, load, names, players, quality, search,
)
from matchlake.operators.clean import canonical_lookup
from matchlake.operators.clean import canonicalize_teams as _canonicalize
from matchlake.operators.clean import clean_lineup_feed as _clean_lineups
from matchlake.operators.clean import clean_player_feed as _clean_players
from matchlake.operators.clean import collapse_games as _collapse
from matchlake.plans import ingest
from matchlake.plans.side_feeds import store_articles, store_fixtures
from matchlake.rules import EMBEDDING_DIM, FORM_MATCHES
from matchlake.sources import feeds as src
from matchlake.sources.warehouse import Tables, Warehouse, register_views
from matchlake.streaming.feeds import start_feed_stream
from matchlake.streaming.fixtures import read_fixtures, start_fixture_stream
from matchlake.streaming.standings import read_standings, start_standings_stream

DEFAULT_SEASON = "2023"

log = logging.getLogger(__name__)


def _feeds(spark: SparkSession, root: str, seasons: Sequence[str] = ()) -> src.Feeds:
    return src.load_feeds(spark, root, seasons)


def _tables(spark: SparkSession, root: str) -> Tables:
    """The warehouse a load of every feed season into an empty store holds, as a lazy plan."""
    return ingest.first_load(_feeds(spark, root))


def _path(root: str, key: str) -> str:
    return src.table_path(root, src.FEED_FILES[key])


def fetch_cutoffs(feeds: src.Feeds, fractions: Sequence[float]) -> list:
    """Fetch-time cutoffs at the given fractions of the feeds' fetch-time span."""
    span = (
        feeds.match.select("fetched_at")
        .unionByName(feeds.player.select("fetched_at"))
        .unionByName(feeds.lineup.select("fetched_at"))
        .agg(F.min("fetched_at").alias("lo"), F.max("fetched_at").alias("hi"))
        .first()
    )
    lo, hi = span["lo"], span["hi"]
    return [hi if f >= 1 else lo + (hi - lo) * f for f in fractions]


# --- sources ---------------------------------------------------------------

def read_match_feed(spark: SparkSession, root: str) -> DataFrame:
    return src.read_match_feed(spark, _path(root, "match"))


def read_player_feed(spark: SparkSession, root: str) -> DataFrame:
    return src.read_player_feed(spark, _path(root, "player"))


def read_lineup_feed(spark: SparkSession, root: str) -> DataFrame:
    return src.read_lineup_feed(spark, _path(root, "lineup"))


# --- cleaning --------------------------------------------------------------

def collapse_games(spark: SparkSession, root: str) -> DataFrame:
    return _collapse(read_match_feed(spark, root))


def canonicalize_teams(spark: SparkSession, root: str) -> DataFrame:
    f = _feeds(spark, root)
    return _canonicalize(f.match, f.player, f.lineup, f.aliases)


def clean_player_feed(spark: SparkSession, root: str) -> DataFrame:
    return _clean_players(read_player_feed(spark, root))


def clean_lineup_feed(spark: SparkSession, root: str) -> DataFrame:
    f = _feeds(spark, root)
    return _clean_lineups(f.lineup, f.aliases)


def quarantine_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    f = _feeds(spark, root)
    return load.quarantine_rows(f.match, f.player, _collapse(f.match))


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.quarantine_summary(quarantine_feed_rows(spark, root))


# --- matches and linking ---------------------------------------------------

def insert_matches(spark: SparkSession, root: str) -> DataFrame:
    return _tables(spark, root).matches


def assign_match_ids(spark: SparkSession, root: str) -> DataFrame:
    return insert_matches(spark, root).select("season", "date", "home_team", "away_team", "id")


def candidate_dates(spark: SparkSession, root: str) -> DataFrame:
    f = _feeds(spark, root)
    matches = ingest.first_load(f).matches
    return load.candidate_dates(matches, f.aliases, f.overrides).select(
        "season", "date", "home_team", "away_team", "candidate"
    )


def attach_game(spark: SparkSession, root: str) -> DataFrame:
    f = _feeds(spark, root)
    return load.attach_game(f.player, _collapse(f.match))


def resolve_match_id(spark: SparkSession, root: str) -> DataFrame:
    f = _feeds(spark, root)
    resolved = load.resolve_games(_collapse(f.match), ingest.first_load(f).matches, f.aliases)
    return resolved.select("season", "game_id", "match_date", "match_home_team", "match_away_team")


def load_player_stats(spark: SparkSession, root: str) -> DataFrame:
    return _tables(spark, root).player_stats


def link_lineups(spark: SparkSession, root: str) -> DataFrame:
    return _tables(spark, root).lineups


def unlinked_lineups(spark: SparkSession, root: str) -> DataFrame:
    f = _feeds(spark, root)
    return load.unlinked_lineups(f.lineup, ingest.first_load(f).matches, f.aliases, f.overrides)


def multi_linked_lineups(spark: SparkSession, root: str) -> DataFrame:
    f = _feeds(spark, root)
    return load.multi_linked_lineups(f.lineup, ingest.first_load(f).matches, f.aliases, f.overrides)


def unmatched_team_spellings(spark: SparkSession, root: str) -> DataFrame:
    f = _feeds(spark, root)
    return load.unmatched_team_spellings(f.lineup, ingest.first_load(f).matches, f.aliases)


# --- diagnostics -----------------------------------------------------------

def conflicting_game_rows(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.conflicting_game_rows(read_match_feed(spark, root))


def ignored_corrections(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    f = _feeds(spark, root)
    cutoff = cutoff if cutoff is not None else fetch_cutoffs(f, [0.8])[0]
    return diagnostics.ignored_corrections(f.match, cutoff)


def apply_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Store the matches of the feed, then bring them up to date; returns what changed."""
    f = _feeds(spark, root)
    wh = _scratch(spark, "warehouse")
    Warehouse(spark, wh).append(ingest.first_load(f).matches, "matches")
    return ingest.apply_corrections(spark, f.match, wh)


def repeated_player_rows(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.repeated_player_rows(read_player_feed(spark, root))


def team_starters(spark: SparkSession, root: str, season: str = DEFAULT_SEASON, team: str | None = None) -> DataFrame:
    f = _feeds(spark, root)
    if team is None:
        first = (
            load.canonical_sides(ingest.first_load(f, [season]).matches, canonical_lookup(f.aliases))
            .orderBy("date", "home_team", "away_team")
            .select("home_canon")
            .first()
        )
        team = first["home_canon"] if first else ""
    return diagnostics.team_starters(f.lineup, f.aliases, season, team)


def match_sheet(spark: SparkSession, root: str, season: str = DEFAULT_SEASON, game_id: int | None = None) -> DataFrame:
    f = _feeds(spark, root)
    collapsed = _collapse(f.match)
    matches = ingest.first_load(f, [season]).matches
    resolved = load.resolve_games(collapsed, matches, f.aliases).where(F.col("season") == season)
    pick = resolved if game_id is None else resolved.where(F.col("game_id") == game_id)
    row = pick.orderBy("game_id").select("game_id", "match_id").first()
    chosen, match = (row["game_id"], row["match_id"]) if row else (game_id if game_id is not None else -1, None)
    links = load.lineup_links(f.lineup, matches, f.aliases, f.overrides)
    return diagnostics.match_sheet(f.match, f.player, links, season, chosen, match)


# --- audits ----------------------------------------------------------------

def matches_without_stats(spark: SparkSession, root: str, season: str = DEFAULT_SEASON) -> DataFrame:
    return quality.matches_without(_tables(spark, root), season, "player_stats")


def matches_without_lineups(spark: SparkSession, root: str, season: str = DEFAULT_SEASON) -> DataFrame:
    return quality.matches_without(_tables(spark, root), season, "lineups")


def tagged_match_ids(spark: SparkSession, root: str, season: str = DEFAULT_SEASON) -> DataFrame:
    return quality.tagged_match_ids(_tables(spark, root), season)


def missing_ids(spark: SparkSession, root: str, season: str = DEFAULT_SEASON) -> DataFrame:
    return quality.missing_ids(_tables(spark, root), season)


def ghost_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.ghost_ids(_tables(spark, root))


def ids_per_source(spark: SparkSession, root: str, season: str = DEFAULT_SEASON) -> DataFrame:
    return quality.ids_per_source(_tables(spark, root), season)


def season_volume(spark: SparkSession, root: str, season: str = DEFAULT_SEASON) -> DataFrame:
    return quality.season_volume(_tables(spark, root), season)


def check_volume(spark: SparkSession, root: str, season: str = DEFAULT_SEASON) -> DataFrame:
    return quality.check_volume(_tables(spark, root), season)


def check_consistency(spark: SparkSession, root: str, season: str = DEFAULT_SEASON) -> DataFrame:
    return quality.check_consistency(_tables(spark, root), season)


def check_champion(spark: SparkSession, root: str, season: str = DEFAULT_SEASON, champion=None) -> DataFrame:
    return quality.check_champion(_tables(spark, root), season, champion)


def season_audit(spark: SparkSession, root: str, season: str = DEFAULT_SEASON, champion=None) -> DataFrame:
    return quality.season_audit(_tables(spark, root), season, champion=champion)


def audit_all_seasons(spark: SparkSession, root: str, requested: Sequence[str] = (DEFAULT_SEASON,)) -> DataFrame:
    return quality.audit_all_seasons(_tables(spark, root), requested)


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_constraints(_tables(spark, root))


def approx_season_volume(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_season_volume(_tables(spark, root))


# --- reports ---------------------------------------------------------------

def player_season_totals(spark: SparkSession, root: str) -> DataFrame:
    return analytics.player_season_totals(_tables(spark, root).player_stats)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return analytics.table_counts(t.matches, t.player_stats, t.lineups)


def xg_underperformers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.xg_underperformers(_tables(spark, root).player_stats)


def buildup_leaders(spark: SparkSession, root: str) -> DataFrame:
    return analytics.buildup_leaders(_tables(spark, root).player_stats)


def fouls_per_game(spark: SparkSession, root: str) -> DataFrame:
    return analytics.fouls_per_game(_tables(spark, root).lineups)


def xg_underperformers_by_season(spark: SparkSession, root: str) -> DataFrame:
    return analytics.xg_underperformers(_tables(spark, root).player_stats, by_season=True)


def buildup_leaders_by_season(spark: SparkSession, root: str) -> DataFrame:
    return analytics.buildup_leaders(_tables(spark, root).player_stats, by_season=True)


def fouls_per_game_by_season(spark: SparkSession, root: str) -> DataFrame:
    return analytics.fouls_per_game(_tables(spark, root).lineups, by_season=True)


def side_points(spark: SparkSession, root: str, season: str = DEFAULT_SEASON, side: str = "home") -> DataFrame:
    return analytics.side_points(_tables(spark, root).matches, season, side)


def standings(spark: SparkSession, root: str, season: str = DEFAULT_SEASON, k: int = 5) -> DataFrame:
    return analytics.standings(_tables(spark, root).matches, season, k)


def standings_all_seasons(spark: SparkSession, root: str) -> DataFrame:
    return analytics.standings_all_seasons(_tables(spark, root).matches)


def champions_by_season(spark: SparkSession, root: str) -> DataFrame:
    return analytics.champions_by_season(_tables(spark, root).matches)


def analytics_report(spark: SparkSession, root: str) -> DataFrame:
    """The report run as one frame: row counts, xG under-performers, build-up leaders, fouls."""
    return analytics.report(_tables(spark, root))


def standings_by_match_day(spark: SparkSession, root: str) -> DataFrame:
    return league.standings_by_match_day(_tables(spark, root).matches)


def head_to_head_standings(spark: SparkSession, root: str) -> DataFrame:
    return league.head_to_head_standings(_tables(spark, root).matches)


def formation_outcomes(spark: SparkSession, root: str) -> DataFrame:
    f = _feeds(spark, root)
    t = ingest.first_load(f)
    return form.formation_outcomes(t.matches, t.lineups, f.aliases)


# --- players and forecasts ---------------------------------------------------

def link_players(spark: SparkSession, root: str) -> DataFrame:
    """Both providers' data on every player of every match."""
    f = _feeds(spark, root)
    return _linked_players(f, ingest.first_load(f).matches)


def lineup_strength(spark: SparkSession, root: str) -> DataFrame:
    """What the starters of every match had produced before it."""
    f = _feeds(spark, root)
    t = ingest.first_load(f)
    return players.lineup_strength(t.matches, t.player_stats, t.lineups, f.aliases)


def _linked_players(f: src.Feeds, matches: DataFrame) -> DataFrame:
    links = load.lineup_links(f.lineup, matches, f.aliases, f.overrides)
    return players.link_players(f.player, _collapse(f.match), matches, f.aliases, links)


def pre_match_form(spark: SparkSession, root: str, n: int = FORM_MATCHES) -> DataFrame:
    f = _feeds(spark, root)
    return form.pre_match_form(ingest.first_load(f).matches, f.aliases, n)


def predict_match_outcomes(spark: SparkSession, root: str, season: str | None = None) -> DataFrame:
    """Chances of every match of a season; the log tells how they compare with a constant forecast."""
    f = _feeds(spark, root)
    matches = stage(ingest.first_load(f).matches, "matches")
    chances = stage(forecast.predict_outcomes(matches, f.aliases, _linked_players(f, matches), season), "forecast")
    for row in forecast.forecast_losses(chances, matches).collect():
        log.info("season %s: mean loss %s, constant forecast %s", row["season"], row["forecast_loss"], row["constant_loss"])
    return chances


def forecast_losses(spark: SparkSession, root: str, season: str | None = None) -> DataFrame:
    """How far a season's forecast was off, beside a constant forecast."""
    return forecast.forecast_losses(predict_match_outcomes(spark, root, season), _tables(spark, root).matches)


# --- what is missing ---------------------------------------------------------

def coverage_gaps(spark: SparkSession, root: str, seasons: Sequence[str] = ()) -> DataFrame:
    f = _feeds(spark, root)
    return gaps.coverage_gaps(ingest.first_load(f, seasons), f.aliases)


def reconcile_fixtures(spark: SparkSession, root: str) -> DataFrame:
    f = _feeds(spark, root)
    fixtures = documents.latest_fixtures(src.read_fixture_feed(spark, _path(root, "fixtures")))
    return gaps.reconcile_fixtures(fixtures, ingest.first_load(f).matches, f.aliases)


def suggest_team_aliases(spark: SparkSession, root: str) -> DataFrame:
    f = _feeds(spark, root)
    return names.suggest_team_aliases(f.lineup, ingest.first_load(f).matches, f.aliases)


# --- loading into a warehouse ------------------------------------------------

def _scratch(spark: SparkSession, name: str) -> str:
    return ingest.scratch_folder(spark, name)


def ingest_seasons(spark: SparkSession, root: str, seasons: Sequence[str] = ()) -> DataFrame:
    return ingest.ingest_seasons(spark, _feeds(spark, root), _scratch(spark, "warehouse"), seasons)


def reset_and_ingest(spark: SparkSession, root: str, seasons: Sequence[str] = ()) -> DataFrame:
    """Load once, then reset and load again: the second summary equals a load into an empty store."""
    wh = _scratch(spark, "warehouse")
    f = _feeds(spark, root)
    ingest.ingest_seasons(spark, f, wh, seasons)
    return ingest.reset_and_ingest(spark, f, wh, seasons, reset=True)


def resume_ingest(spark: SparkSession, root: str, seasons: Sequence[str] = (), stopped_after: str = "player_stats") -> DataFrame:
    """Complete a load that stopped after one of its table writes; returns the final row counts."""
    wh = _scratch(spark, "warehouse")
    f = _feeds(spark, root)
    ingest.ingest_seasons(spark, f, wh, seasons, stop_after=stopped_after)
    ingest.ingest_seasons(spark, f, wh, seasons)
    return Warehouse(spark, wh).row_counts()


def reload_season(spark: SparkSession, root: str, seasons: Sequence[str] = (), cutoff=None) -> DataFrame:
    """Load the rows fetched by ``cutoff``, then reload from the full feeds."""
    wh = _scratch(spark, "warehouse")
    f = _feeds(spark, root)
    cutoff = cutoff if cutoff is not None else fetch_cutoffs(f, [0.8])[0]
    first = ingest.first_seasons(f, seasons)
    ingest.ingest_seasons(spark, f.where(F.col("fetched_at") <= literal(cutoff)), wh, first)
    return ingest.ingest_seasons(spark, f, wh, first)


def incremental_ingest(spark: SparkSession, root: str, fractions: Sequence[float] = (0.25, 0.5, 0.75, 1.0)) -> DataFrame:
    f = _feeds(spark, root)
    return ingest.incremental_ingest(spark, f, _scratch(spark, "warehouse"), fetch_cutoffs(f, fractions))


def delete_matches(spark: SparkSession, root: str, season: str = DEFAULT_SEASON, n: int = 5) -> DataFrame:
    """Load every season, then delete the ``n`` earliest matches of ``season`` with their children."""
    wh = _scratch(spark, "warehouse")
    ingest.ingest_seasons(spark, _feeds(spark, root), wh)
    keys = (
        Warehouse(spark, wh).read("matches").where(F.col("season") == season)
        .orderBy("date", "home_team", "away_team").limit(n)
        .select("season", "date", "home_team", "away_team")
    )
    return ingest.delete_matches(spark, wh, keys)


def stream_ingest_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Run the continuous feed ingest over the landed feeds until they are consumed."""
    wh = _scratch(spark, "warehouse")
    q = start_feed_stream(spark, root, wh, f"{wh}/_stream_checkpoint")
    q.awaitTermination()
    return Warehouse(spark, wh).row_counts()


def stream_standings(spark: SparkSession, root: str) -> DataFrame:
    """Run the live league table over the landed match feed until it is consumed."""
    store = _scratch(spark, "live-standings")
    start_standings_stream(spark, src.stream_path(root, src.FEED_FILES["match"]), store, f"{store}/_stream_checkpoint").awaitTermination()
    return read_standings(spark, store)


# --- side feeds ------------------------------------------------------------

def load_fixtures(spark: SparkSession, root: str) -> DataFrame:
    ingest.checkpoint_root(spark)
    snapshots = src.read_fixture_feed(spark, _path(root, "fixtures"))
    return store_fixtures(spark, snapshots, _scratch(spark, "fixtures"))


def stream_fixture_status(spark: SparkSession, root: str) -> DataFrame:
    store = _scratch(spark, "fixtures")
    ingest.checkpoint_root(spark)
    q = start_fixture_stream(spark, src.stream_path(root, src.FEED_FILES["fixtures"]), store, f"{store}/_stream_checkpoint")
    q.awaitTermination()
    return read_fixtures(spark, store)


def load_articles(spark: SparkSession, root: str, dim: int = 1536) -> DataFrame:
    """Store the news feed as articles unique by url and read the table back."""
    feed = src.read_news_feed(spark, _path(root, "news"))
    return store_articles(spark, feed, _scratch(spark, "articles"), dim)


def search_articles(spark: SparkSession, root: str, url: str | None = None, k: int = 10) -> DataFrame:
    """The articles closest in meaning to the one at ``url``, by default the first stored one."""
    articles = load_articles(spark, root)
    return search.search_articles(articles, url or articles.agg(F.min("url")).first()[0] or "", k)


def fixture_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Each snapshot set aside for invalid JSON, once."""
    feed = src.read_fixture_feed(spark, _path(root, "fixtures"))
    return documents.fixture_rejects(feed).select("snapshot_id", "fixture_id", "polled_at").distinct()


def article_rejects(spark: SparkSession, root: str, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Each news row set aside, with the first reason that applies."""
    feed = src.read_news_feed(spark, _path(root, "news"))
    checked = documents.article_checks(feed, dim).where(F.col("reason").isNotNull())
    return checked.select("url", "title", "published_date", "reason")


# --- free queries ------------------------------------------------------------

#: Goals and expected goals of every team by season, as an example of a free query.
TEAM_ATTACK = """
SELECT m.season, p.team, count(DISTINCT m.id) AS games, sum(p.goals) AS goals, sum(p.xg) AS xg
FROM player_stats p JOIN matches m ON m.id = p.match_id
GROUP BY m.season, p.team
"""


def warehouse_sql(spark: SparkSession, root: str, statement: str = TEAM_ATTACK) -> DataFrame:
    """Run a SQL statement over the tables matches, player_stats and lineups."""
    register_views(_tables(spark, root))
    return spark.sql(statement)
