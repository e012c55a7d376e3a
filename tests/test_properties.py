"""Properties of the league table on generated seasons."""

from __future__ import annotations

from datetime import date, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from matchlake.operators import analytics

TEAMS = [f"T{i}" for i in range(6)]

games = st.lists(
    st.tuples(
        st.sampled_from(TEAMS), st.sampled_from(TEAMS), st.integers(0, 5), st.integers(0, 5)
    ).filter(lambda g: g[0] != g[1]),
    min_size=1,
    max_size=30,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(games)
def test_points_and_goal_difference_balance(spark, rows):
    data = [("2023", date(2023, 8, 1) + timedelta(days=i), h, a, hs, as_) for i, (h, a, hs, as_) in enumerate(rows)]
    matches = spark.createDataFrame(
        data, "season string, date date, home_team string, away_team string, home_score int, away_score int"
    )
    table = analytics.league_table(matches, include_one_sided=True).collect()
    decisive = sum(1 for _, _, hs, as_ in rows if hs != as_)
    draws = len(rows) - decisive
    assert sum(r["gd"] for r in table) == 0
    assert sum(r["points"] for r in table) == 3 * decisive + 2 * draws
    reshuffled = analytics.league_table(matches.repartition(3), include_one_sided=True).collect()
    assert sorted(map(tuple, reshuffled)) == sorted(map(tuple, table))
