WITH rows AS (
    SELECT season, game_id, date, home_team, away_team, home_goals, away_goals,
           CASE WHEN isnan(home_xg) THEN NULL ELSE home_xg END AS home_xg,
           CASE WHEN isnan(away_xg) THEN NULL ELSE away_xg END AS away_xg
    FROM match_feed WHERE game_id IS NOT NULL
),
per_game AS (
    SELECT season, game_id, count(*) AS n_rows,
           list_filter([
               CASE WHEN count(DISTINCT away_goals) > 1 THEN 'away_goals' END,
               CASE WHEN count(DISTINCT away_team) > 1 THEN 'away_team' END,
               CASE WHEN count(DISTINCT away_xg) > 1 THEN 'away_xg' END,
               CASE WHEN count(DISTINCT date) > 1 THEN 'date' END,
               CASE WHEN count(DISTINCT home_goals) > 1 THEN 'home_goals' END,
               CASE WHEN count(DISTINCT home_team) > 1 THEN 'home_team' END,
               CASE WHEN count(DISTINCT home_xg) > 1 THEN 'home_xg' END
           ], lambda x: x IS NOT NULL) AS conflict_columns
    FROM rows GROUP BY season, game_id
)
SELECT season, game_id, n_rows, conflict_columns FROM per_game WHERE len(conflict_columns) > 0
