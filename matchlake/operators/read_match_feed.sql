SELECT src_row, season, game_id, date, home_team, away_team, home_goals, away_goals,
       home_xg, away_xg, fetched_at
FROM match_feed
