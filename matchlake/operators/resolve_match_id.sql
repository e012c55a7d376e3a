WITH {warehouse}
SELECT season, game_id, match_date, match_home_team, match_away_team FROM resolved
