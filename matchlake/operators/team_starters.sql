WITH {warehouse},
pick AS (
    SELECT hc FROM match_canon WHERE season = '2023'
    ORDER BY date, home_team, away_team LIMIT 1
)
SELECT l.src_row, l.game, l.player_name AS player, l.position
FROM lineup_rows l
WHERE l.season = '2023' AND l.is_starter AND l.canonical_team = (SELECT hc FROM pick)
ORDER BY l.src_row LIMIT 11
