"""League tables by day and by tie-break, the live table, form and formations, on small invented seasons."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from matchlake import schemas
from matchlake.operators import form, league
from matchlake.operators.analytics import standings_all_seasons
from matchlake.operators.clean import collapse_games
from matchlake.operators.load import match_candidates
from matchlake.streaming.standings import read_standings, start_standings_stream

DAY = date(2020, 8, 1)


def matches(spark, results, season="2020"):
    """Stored matches from (day, home, away, home goals, away goals[, home xG, away xG])."""
    rows = []
    for i, (day, home, away, *values) in enumerate(results):
        scores, xg = values[:2], [None if x is None else Decimal(str(x)) for x in values[2:] or (None, None)]
        rows.append((i, season, DAY + timedelta(day), home, away, *scores, *xg))
    return spark.createDataFrame(rows, schemas.MATCHES)


def no_aliases(spark):
    return spark.createDataFrame([], schemas.TEAM_ALIASES)


def test_two_level_teams_are_ordered_by_their_own_matches(spark):
    # A and B both have 7 points; B won one of their matches and drew the other, though A scored far more against C.
    table = league.head_to_head_standings(matches(spark, [
        (0, "B", "A", 1, 0), (1, "A", "C", 9, 0), (2, "C", "B", 1, 0), (3, "A", "B", 0, 0), (4, "C", "A", 0, 1), (5, "B", "C", 0, 3),
        (6, "B", "C", 2, 0),
    ])).orderBy("rank").collect()
    assert [(r.team, r.points) for r in table] == [("B", 7), ("A", 7), ("C", 6)]


def test_three_level_teams_split_and_start_anew(spark):
    # Among themselves all three have six points; goal difference orders them.
    results = [
        (0, "A", "B", 1, 0), (1, "B", "A", 2, 0), (2, "A", "C", 1, 0), (3, "C", "A", 1, 0),
        (4, "B", "C", 1, 0), (5, "C", "B", 2, 0),
    ]
    table = league.head_to_head_standings(matches(spark, results)).orderBy("rank").collect()
    assert [r.team for r in table] == ["C", "B", "A"]
    # With matches against a fourth team, groups split in several steps.
    results[0], results[3] = (0, "A", "B", 1, 0), (3, "C", "A", 0, 0)
    results += [(6, "D", "C", 0, 1), (7, "A", "D", 0, 1), (8, "D", "A", 9, 0), (9, "C", "D", 0, 0)]
    assert plain_order(results) == [r.team for r in league.head_to_head_standings(matches(spark, results)).orderBy("rank").collect()]


def plain_order(results) -> list[str]:
    """The tie-break worked out recursively."""

    def table(teams):
        out = {t: [0, 0, 0] for t in teams}
        for _, home, away, a, b in results:
            if home in out and away in out:
                for team, own, other in ((home, a, b), (away, b, a)):
                    out[team][0] += 3 if own > other else own == other
                    out[team][1] += own - other
                    out[team][2] += own
        return out

    teams = {r[1] for r in results} & {r[2] for r in results}
    whole = table({r[1] for r in results} | {r[2] for r in results})

    def order(group):
        small = table(group)
        keys = sorted({tuple(small[t][:2]) for t in group}, reverse=True)
        if len(keys) == 1:
            return sorted(group, key=lambda t: (-whole[t][1], -whole[t][2], t))
        return [t for key in keys for t in order([t for t in group if tuple(small[t][:2]) == key])]

    points = sorted({whole[t][0] for t in teams}, reverse=True)
    return [t for p in points for t in order([t for t in teams if whole[t][0] == p])]


def test_tie_break_equals_recursion_and_days_end_in_the_final_table(spark):
    rng = random.Random(4)
    teams = "ABCDEFGH"
    results = [(i // 4, *rng.sample(teams, 2), rng.randrange(2), rng.randrange(2)) for i in range(90)]
    stored = matches(spark, results)
    assert plain_order(results) == [r.team for r in league.head_to_head_standings(stored).orderBy("rank").collect()]
    days = league.standings_by_match_day(stored).collect()
    last = max(r["date"] for r in days)
    columns = ["season", "rank", "team", "points", "gf", "ga", "gd"]
    final = {tuple(r[c] for c in columns) for r in days if r["date"] == last}
    assert final == {tuple(r[c] for c in columns) for r in standings_all_seasons(stored).collect()}
    middle = DAY + timedelta(9)
    for row in (r for r in days if r["date"] == middle):
        own = [(a, b) if home == row.team else (b, a) for day, home, away, a, b in results if day <= 9 and row.team in (home, away)]
        assert (row.played, row.gf, row.ga) == (len(own), sum(a for a, _ in own), sum(b for _, b in own))
        assert row.points == sum(3 if a > b else a == b for a, b in own)
    assert len(days) == len({r[0] for r in results}) * len(teams)


def test_form_never_sees_its_own_day(spark):
    stored = matches(spark, [
        (0, "A", "B", 2, 1, 1.5, 0.5), (3, "C", "Á", 0, 0, None, 0.7), (3, "A", "D", 5, 0, 3, 0), (7, "A", "C", 1, 1, 1, 1),
    ])
    aliases = spark.createDataFrame([("Á", "A")], schemas.TEAM_ALIASES)
    rows = {(r["date"], r.home_team, r.side): r for r in form.pre_match_form(stored, aliases, 2).collect()}
    first = rows[DAY, "A", "home"]
    assert (first.played, first.points, first.goals_for, first.xg_for, first.rest_days) == (0, 0, 0, None, None)
    for key in ((DAY + timedelta(3), "C", "away"), (DAY + timedelta(3), "A", "home")):
        assert (rows[key].team, rows[key].played, rows[key].points, rows[key].rest_days) == ("A", 1, 3, 3)
    # The two latest of three: of one date, C-Á is later than A-D.
    last = rows[DAY + timedelta(7), "A", "home"]
    assert (last.played, last.points, last.goals_for, last.goals_against, last.rest_days) == (2, 4, 5, 0, 4)
    assert (last.xg_for, last.xg_against) == (Decimal("3.7"), Decimal(0))
    assert form.pre_match_form(stored, aliases, 1).where("date = '2020-08-08' and side = 'home'").first().points == 1


def test_formations_count_starters_once(spark):
    stored = matches(spark, [(0, "A", "B", 2, 1, 1.25, 0.5), (1, "B", "A", 0, 0, 0.1, None)])
    lines = ["Goalkeeper"] + ["Defender"] * 4 + ["Midfielder"] * 3 + ["Forward"] * 3
    squad = [(f"p{i}", line, True) for i, line in enumerate(lines)] + [("sub", "Substitute", False), ("odd", None, True)]
    lineups = [(0, "A", *p) for p in squad + squad] + [(1, "A", *p) for p in squad] + [(0, "B", *p) for p in squad[:9]]
    frame = spark.createDataFrame(lineups, "match_id long, team string, player_name string, position string, is_starter boolean")
    rows = {r.formation: tuple(r)[2:] for r in form.formation_outcomes(stored, frame, no_aliases(spark)).collect()}
    assert rows == {
        "4-3-3": (2, 1, 1, 0, Decimal("2.00"), Decimal("1.25")), "unknown": (1, 0, 0, 1, Decimal("0.00"), Decimal("0.50")),
    }


@pytest.mark.parametrize("parts", [1, 4])
def test_live_table_equals_the_batch_table_after_restarts(spark, tmp_path, parts):
    """Invented deliveries: repeats, corrections, values that come late, and two games with one key."""
    rng = random.Random(7)
    rows = []
    for game in range(60):
        home, away = rng.sample("ABCDE", 2)
        row = [game, datetime(2020, 8, 1 + game % 20, 20), home, away, rng.randrange(4), rng.randrange(4), 1.0, 1.0]
        for _ in range(rng.randrange(1, 4)):
            later = list(row)
            later[rng.randrange(4, 6)] = rng.choice([None, 7])
            rows += [rng.choice([row, later, later])]
    rows += [[99, *rows[0][1:]], [-1, *rows[0][1:4], 0, 9, 1.0, 1.0], [None, *rows[0][1:]]]
    names = ["game_id", "date", "home_team", "away_team", "home_goals", "away_goals", "home_xg", "away_xg"]
    feed = [{"src_row": i, "season": str(2020 + i % 2), "fetched_at": datetime(2021, 1, 1), **dict(zip(names, r))} for i, r in enumerate(rows)]
    feed = spark.createDataFrame([tuple(r.get(f.name) for f in schemas.MATCH_FEED) for r in feed], schemas.MATCH_FEED)
    landing, store = str(tmp_path / "feed"), str(tmp_path / "store")
    for part in range(parts):
        feed.where(f"src_row % {parts} = {part}").coalesce(1).write.mode("append").parquet(landing)
        if part != 1:
            start_standings_stream(spark, landing, store, f"{store}/_progress", files_per_batch=1).awaitTermination()
    expected = standings_all_seasons(match_candidates(collapse_games(feed)))
    assert sorted(map(tuple, read_standings(spark, store).collect())) == sorted(map(tuple, expected.collect()))
