WITH {warehouse},
per_team AS (
    SELECT team,
           count(DISTINCT strftime(match_date, '%Y-%m-%d') || chr(1) || match_home_team || chr(1) || match_away_team) AS games_played,
           CAST(sum(fouls_committed) AS BIGINT) AS total_fouls
    FROM lineups GROUP BY team
),
rated AS (
    SELECT team, games_played, total_fouls,
           CASE WHEN games_played > 0 THEN
               CAST(CAST(sign(total_fouls) * ((abs(total_fouls) * 20 + games_played) // (2 * games_played)) AS DECIMAL(38,1)) * 0.1 AS DECIMAL(38,1))
           END AS avg_fouls_per_game
    FROM per_team
)
SELECT team, games_played, total_fouls, avg_fouls_per_game FROM rated
ORDER BY avg_fouls_per_game DESC NULLS FIRST, team
