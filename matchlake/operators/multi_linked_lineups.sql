WITH {warehouse}
SELECT src_row, season, game, raw_team AS team, count(*) AS matches
FROM links GROUP BY src_row, season, game, raw_team
HAVING count(*) > 1
