SELECT min(src_row) AS first_src_row, season, game_id, team, player, count(*) AS copies
FROM player_feed
GROUP BY season, game_id, team, player, time, goals, assists, shots, xg, xa, xgchain, xgbuildup,
         kp, yellow_cards, red_cards
HAVING count(*) > 1
