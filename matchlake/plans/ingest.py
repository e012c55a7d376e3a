"""The loader: clean, link and load the three feeds into the season-partitioned warehouse.

``first_load`` is the pure plan of a load into an empty warehouse; the report and
audit jobs run on it directly when no warehouse has been written.  The writing
jobs (``ingest_seasons`` and the entry points built on it) store matches first,
then player_stats, then lineups, and only ever add rows for natural keys and
(match, team) pairs not stored yet.  That makes every run idempotent: a rerun, a
resume after a stop, and a reload from newer feeds all converge on the same
tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.functions.frames import literal, literal_rows
from matchlake.functions.joins import bounded_broadcast
from matchlake.functions.metrics import SeasonCounter
from matchlake.functions.staging import checkpoint_root, scratch_folder, stage
from matchlake.operators.clean import Lookup, canonical_lookup, collapse_games
from matchlake.operators.load import (
    CORRECTED,
    NATURAL_KEY,
    assert_unique_ids,
    corrections,
    lineup_links,
    lineups_table_rows,
    new_matches,
    player_stats_rows,
    quarantine_rows,
    rows_not_stored,
)
from matchlake.sources.feeds import Feeds, for_seasons
from matchlake.sources.warehouse import CHILD_TABLES, PENDING_TABLE, RUN_LOG_TABLE, Tables, Warehouse, by_season

QUARANTINE_TABLE = "quarantine"


def first_load(feeds: Feeds, seasons: Sequence[str] = ()) -> Tables:
    """The three tables a load of ``seasons`` into an empty warehouse stores, as lazy plans."""
    feeds = restrict(feeds, seasons)
    collapsed = collapse_games(feeds.match)
    state = {}

    def matches() -> DataFrame:
        if "m" not in state:
            state["m"] = new_matches(collapsed, None)
        return state["m"]

    return Tables(
        matches,
        lambda: player_stats_rows(feeds.player, collapsed, matches(), feeds.aliases, None),
        lambda: lineups_table_rows(lineup_links(feeds.lineup, matches(), feeds.aliases, feeds.overrides)),
    )


def restrict(feeds: Feeds, seasons: Sequence[str]) -> Feeds:
    """The feeds limited to ``seasons`` (all when empty)."""
    if not seasons:
        return feeds
    return Feeds(
        for_seasons(feeds.match, seasons), for_seasons(feeds.player, seasons),
        for_seasons(feeds.lineup, seasons), feeds.aliases, feeds.overrides,
    )


def feed_seasons(feeds: Feeds) -> list[str]:
    """Every season label present in the three feeds (a one-column scan)."""
    labels = (
        feeds.match.select("season")
        .unionByName(feeds.player.select("season"))
        .unionByName(feeds.lineup.select("season"))
        .where(F.col("season").isNotNull())
        .distinct()
        .collect()
    )
    return sorted(r["season"] for r in labels)


def first_seasons(feeds: Feeds, seasons: Sequence[str]) -> list[str]:
    """``seasons`` as a sorted list, or every feed season when empty."""
    return sorted({str(s) for s in seasons}) or feed_seasons(feeds)


def ingest_seasons(
    spark: SparkSession,
    feeds: Feeds,
    root: str,
    seasons: Sequence[str] = (),
    on_error: str = "quarantine",
    stop_after: str | None = None,
    complete_teams: bool = True,
) -> DataFrame:
    """Load ``seasons`` (all feed seasons when empty) into the warehouse at ``root``.

    Returns one row per season: rows added to each table by this run, the
    season's quarantined feed rows and its unlinked lineup rows.  With
    ``on_error='raise'`` any rejected feed row raises before the first write;
    with ``'quarantine'`` rejects are written to the ``quarantine`` table.
    ``stop_after`` ('matches' or 'player_stats') ends the run after that table,
    for staged loads; a later full run completes it.

    A team that has rows for a match is taken as complete and gets no more.  Where a
    team's rows may arrive in parts, ``complete_teams=False`` compares row by row instead
    and adds those not stored yet.
    """
    if on_error not in ("quarantine", "raise"):
        raise ValueError("on_error must be 'quarantine' or 'raise'")
    wh = Warehouse(spark, root)
    checkpoint_root(spark)
    season_list = sorted({str(s) for s in seasons}) or feed_seasons(feeds)
    feeds = restrict(feeds, season_list)
    # Rule tables are reduced once, kept, and broadcast to every join after a size check.
    lookup = canonical_lookup(feeds.aliases).persist(StorageLevel.MEMORY_AND_DISK)
    overrides = feeds.overrides.persist(StorageLevel.MEMORY_AND_DISK)
    aliases = Lookup(bounded_broadcast(lookup))
    overrides_hinted = bounded_broadcast(overrides)
    # Collapsed games feed four later jobs; they are small (one row per game), so
    # they are kept in memory and spill to disk, and a lost block is recomputed.
    collapsed = collapse_games(feeds.match).persist(StorageLevel.MEMORY_AND_DISK)
    kept = [collapsed, lookup, overrides]
    counts = {s: dict.fromkeys(schemas.INGEST_SUMMARY.fieldNames()[1:], 0) for s in season_list}

    try:
        rejects = quarantine_rows(feeds.match, feeds.player, collapsed)
        if on_error == "raise":
            first = rejects.limit(5).collect()
            if first:
                raise ValueError(f"rejected feed rows, first: {[r.asDict() for r in first]}")
        else:
            for s, n in wh.replace_seasons(rejects, QUARANTINE_TABLE, season_list).items():
                counts[s]["quarantined_rows"] = n

        stored = wh.tables(season_list)

        # 1. matches: only natural keys not stored yet, ids checked for collisions first.
        added = new_matches(collapsed, stored.matches).persist(StorageLevel.MEMORY_AND_DISK)
        kept.append(added)
        assert_unique_ids(added, wh.read("matches"))
        counter = SeasonCounter("matches", season_list)
        wh.append(counter.attach(by_season(added)), "matches")
        for s, n in counter.counts().items():
            counts[s]["matches_added"] = n
        matches_now = wh.tables(season_list).matches

        # 2. player_stats, skipping (match, team) pairs stored before this run.
        if stop_after != "matches":
            known = stored.player_stats if complete_teams else None
            rows = player_stats_rows(feeds.player, collapsed, matches_now, aliases, known)
            if not complete_teams:
                rows = rows_not_stored(rows, stored.player_stats)
            counter = SeasonCounter("player_stats", season_list)
            wh.append(counter.attach(by_season(rows)), "player_stats")
            for s, n in counter.counts().items():
                counts[s]["player_rows_added"] = n

        # 3. lineups; unlinked rows are counted during the same pass.
        if stop_after not in ("matches", "player_stats"):
            links = lineup_links(
                feeds.lineup, matches_now, aliases, overrides_hinted,
                stored.lineups if complete_teams else None, keep_unlinked=True,
            )
            unlinked = SeasonCounter("unlinked", season_list, F.col("match_id").isNull())
            links = unlinked.attach(by_season(links)).where(F.col("match_id").isNotNull())
            counter = SeasonCounter("lineups", season_list)
            rows = lineups_table_rows(links)
            if not complete_teams:
                rows = rows_not_stored(rows, stored.lineups)
            wh.append(counter.attach(rows), "lineups")
            for s, n in counter.counts().items():
                counts[s]["lineup_rows_added"] = n
            for s, n in unlinked.counts().items():
                counts[s]["unlinked_lineup_rows"] = n

    finally:
        for df in kept:
            df.unpersist()
    return summary_frame(spark, counts)


def summary_frame(spark: SparkSession, counts: dict[str, dict[str, int]]) -> DataFrame:
    names = schemas.INGEST_SUMMARY.fieldNames()
    rows = [(s, *(int(c[n]) for n in names[1:])) for s, c in sorted(counts.items())]
    return literal_rows(spark, rows, schemas.INGEST_SUMMARY)


def reset_and_ingest(
    spark: SparkSession, feeds: Feeds, root: str, seasons: Sequence[str] = (), reset: bool = False,
    on_error: str = "quarantine",
) -> DataFrame:
    """Loader entry point: optionally empty the warehouse, then ingest ``seasons``."""
    if reset:
        Warehouse(spark, root).reset()
    return ingest_seasons(spark, feeds, root, seasons, on_error=on_error)


def incremental_ingest(
    spark: SparkSession, feeds: Feeds, root: str, cutoffs: Sequence, column: str = "fetched_at"
) -> DataFrame:
    """Load the feeds in successive runs by fetch-time cutoffs, resuming after a stop.

    Run i ingests every season from the feed rows fetched at or before cutoff i on
    top of the warehouse of run i-1.  Each finished run is logged in the
    warehouse, so a restarted job skips the cutoffs already loaded.  Returns the
    final (table_name, season, rows).
    """
    wh = Warehouse(spark, root)
    done = _completed_cutoffs(wh)
    for cutoff in sorted(cutoffs):
        if done is not None and cutoff <= done:
            continue
        ingest_seasons(spark, feeds.where(F.col(column) <= literal(cutoff)), root)
        literal_rows(spark, [(cutoff,)], schemas.INGEST_RUN_LOG).write.mode("append").parquet(
            wh.path(RUN_LOG_TABLE)
        )
        done = cutoff
    return wh.row_counts()


def _completed_cutoffs(wh: Warehouse):
    """The last cutoff a finished incremental run loaded, or None."""
    row = wh.read(RUN_LOG_TABLE, schema=schemas.INGEST_RUN_LOG).agg(F.max("cutoff").alias("c")).first()
    return row["c"]


def delete_matches(spark: SparkSession, root: str, keys: DataFrame) -> DataFrame:
    """Delete matches by natural key with all their player and lineup rows.

    Children go first, then matches.  Affected season partitions are staged in
    the checkpoint folder and rewritten; a season left empty reads as absent.
    Returns (table_name, season, rows) of what is left.
    """
    checkpoint_root(spark)
    wh = Warehouse(spark, root)
    finish_update(wh)
    matches = wh.read("matches")
    doomed = stage(
        matches.join(keys.select(*NATURAL_KEY).distinct(), list(NATURAL_KEY), "left_semi")
        .select("season", F.col("id").alias("match_id")),
        "deleted-ids",
    )
    seasons = sorted(r["season"] for r in doomed.select("season").distinct().collect())
    if seasons:
        for name in CHILD_TABLES:
            table = for_seasons(wh.read(name), seasons)
            kept = stage(table.join(doomed, ["season", "match_id"], "left_anti"), f"kept-{name}")
            wh.replace_seasons(kept, name, seasons)
        table = for_seasons(matches, seasons)
        kept = stage(
            table.join(doomed.withColumnRenamed("match_id", "id"), ["season", "id"], "left_anti"),
            "kept-matches",
        )
        wh.replace_seasons(kept, "matches", seasons)
    return wh.row_counts()


def apply_corrections(spark: SparkSession, match_feed: DataFrame, root: str) -> DataFrame:
    """Give stored matches the latest scores and xG of the feed; returns the matches that changed.

    Keys and ids stay, so player and lineup rows still link.  The new rows are written aside
    first, and a run that stopped while it replaced seasons is completed by the next one,
    which then reports only its own changes.
    """
    checkpoint_root(spark)
    wh = Warehouse(spark, root)
    finish_update(wh)
    stored = wh.read("matches")
    changes = stage(corrections(match_feed, stored), "corrections")
    seasons = sorted(r["season"] for r in changes.select("season").distinct().collect())
    if seasons:
        changed = F.col("new_home_score").isNotNull()
        values = [F.when(changed, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in CORRECTED]
        updated = for_seasons(stored, seasons).join(changes, list(NATURAL_KEY), "left").select("id", *NATURAL_KEY, *values)
        updated.write.mode("overwrite").parquet(wh.path(PENDING_TABLE))
        finish_update(wh)
    return changes


def finish_update(wh: Warehouse) -> None:
    """Put pending match rows in place of the stored ones with their keys; other matches stay."""
    pending = wh.read(PENDING_TABLE, schema=schemas.MATCHES)
    seasons = sorted(r["season"] for r in pending.select("season").distinct().collect())
    if seasons:
        others = for_seasons(wh.read("matches"), seasons).join(pending.select(*NATURAL_KEY), list(NATURAL_KEY), "left_anti")
        wh.replace_seasons(stage(pending.unionByName(others), "updated-matches"), "matches", seasons)
        wh.clear_pending()
