"""Physical plans: equi-joins only, no Python UDFs, pushed filters and pruned partitions."""

from __future__ import annotations

import tempfile

import pytest

from matchlake.operators import load
from matchlake.plans import ingest, jobs
from matchlake.sources.feeds import read_player_feed, table_path
from matchlake.sources.warehouse import Warehouse

from . import golden

BAD_OPERATORS = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["link_lineups", "load_player_stats", "unlinked_lineups", "standings_all_seasons", "audit_all_seasons",
     "xg_underperformers", "fouls_per_game", "check_constraints", "candidate_dates", "resolve_match_id"],
)
def test_no_nested_loops_or_python(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert not [op for op in BAD_OPERATORS if op in text], text


def test_season_filter_reaches_the_feed_scan(spark, sf001):
    df = read_player_feed(spark, table_path(sf001, "player_feed"), ["2023"])
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(season), In(season, [2023])]" in text or "EqualTo(season,2023)" in text


def test_season_filter_prunes_warehouse_partitions(spark):
    root = tempfile.mkdtemp(prefix="matchlake-wh-")
    ingest.ingest_seasons(spark, golden.feeds(spark), root)
    text = plan_text(Warehouse(spark, root).tables(["2023"]).player_stats)
    assert "PartitionFilters: [isnotnull(season" in text and "2023" in text


def test_link_plan_is_one_equi_join_on_date_and_team(spark):
    feeds = golden.feeds(spark)
    matches = ingest.first_load(feeds).matches
    text = plan_text(load.lineup_links(feeds.lineup, matches, feeds.aliases, feeds.overrides))
    assert "date_token" in text and "candidate" in text
    assert "BroadcastNestedLoopJoin" not in text
