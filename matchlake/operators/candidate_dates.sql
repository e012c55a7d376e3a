WITH {warehouse}
SELECT DISTINCT season, date, home_team, away_team, candidate FROM candidates
