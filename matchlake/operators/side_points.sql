WITH {warehouse}
SELECT home_team AS team,
       CAST(sum(CASE WHEN home_score IS NULL OR away_score IS NULL THEN 0
                     WHEN home_score > away_score THEN 3 WHEN home_score = away_score THEN 1 ELSE 0 END) AS BIGINT) AS pts,
       CAST(sum(home_score) AS BIGINT) AS gf, CAST(sum(away_score) AS BIGINT) AS ga
FROM matches WHERE season = '2023'
GROUP BY home_team
