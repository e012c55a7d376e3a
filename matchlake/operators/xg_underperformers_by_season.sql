WITH {warehouse},
per_pair AS (
    SELECT season, player_name, team, CAST(sum(goals) AS BIGINT) AS goals, sum(xg) AS sx
    FROM player_stats GROUP BY season, player_name, team
),
scored AS (
    SELECT season, player_name, team, goals,
           CAST(round(sx, 2) AS DECIMAL(38,2)) AS total_xg,
           CAST(round(CAST(goals AS DECIMAL(38,18)) - sx, 2) AS DECIMAL(38,2)) AS performance_vs_xg
    FROM per_pair WHERE sx > 5
)
SELECT season, player_name, team, goals, total_xg, performance_vs_xg FROM (
    SELECT *, row_number() OVER (PARTITION BY season ORDER BY performance_vs_xg, player_name, team) AS r FROM scored
) WHERE r <= 10
ORDER BY season, r
