WITH {warehouse},
per_pair AS (
    SELECT player_name, team, CAST(sum(minutes) AS BIGINT) AS minutes_played,
           CAST(round(sum(xg_buildup), 2) AS DECIMAL(38,2)) AS total_buildup
    FROM player_stats GROUP BY player_name, team
),
kept AS (SELECT * FROM per_pair WHERE minutes_played > 900)
SELECT player_name, team, minutes_played, total_buildup FROM kept
ORDER BY total_buildup DESC NULLS FIRST, player_name, team LIMIT 10
