SELECT src_row, season, game_id, team, player AS player_name, time AS minutes, goals, assists, shots,
       xg, xa, xgchain AS xg_chain, xgbuildup AS xg_buildup, kp AS key_passes,
       yellow_cards AS yellow_card, red_cards AS red_card, fetched_at
FROM player_feed
