WITH {warehouse}
SELECT season, game_id, date, home_team, away_team, home_goals, away_goals, home_xg, away_xg, n_rows
FROM games
