WITH {warehouse}
SELECT p.src_row, p.season, p.game_id, CAST(g.date AS DATE) AS date, g.home_team, g.away_team
FROM player_feed p JOIN games g ON p.season = g.season AND p.game_id = g.game_id
