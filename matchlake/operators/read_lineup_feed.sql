SELECT src_row, season, game, team, player, position, shots_on_target, fouls_committed,
       fouls_suffered, offsides, saves, goals_conceded, fetched_at
FROM lineup_feed
