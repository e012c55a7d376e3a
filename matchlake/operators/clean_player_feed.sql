SELECT src_row, season, game_id, team, player AS player_name,
       LENIENT(time) AS minutes, LENIENT(goals) AS goals, LENIENT(assists) AS assists,
       LENIENT(shots) AS shots,
       CASE WHEN isnan(xg) THEN NULL ELSE CAST(CAST(xg AS VARCHAR) AS DECIMAL(28,18)) END AS xg,
       CASE WHEN isnan(xa) THEN NULL ELSE CAST(CAST(xa AS VARCHAR) AS DECIMAL(28,18)) END AS xa,
       CASE WHEN isnan(xgchain) THEN NULL ELSE CAST(CAST(xgchain AS VARCHAR) AS DECIMAL(28,18)) END AS xg_chain,
       CASE WHEN isnan(xgbuildup) THEN NULL ELSE CAST(CAST(xgbuildup AS VARCHAR) AS DECIMAL(28,18)) END AS xg_buildup,
       LENIENT(kp) AS key_passes, LENIENT(yellow_cards) AS yellow_card, LENIENT(red_cards) AS red_card
FROM player_feed
