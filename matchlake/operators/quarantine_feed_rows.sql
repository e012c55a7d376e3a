WITH {warehouse},
game_valid AS (
    SELECT season, game_id,
           (date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
            AND home_goals IS NOT NULL AND away_goals IS NOT NULL) AS valid
    FROM games
)
SELECT 'match_feed' AS feed, m.src_row, m.season,
       CASE WHEN m.game_id IS NULL THEN 'null_game_id' ELSE 'invalid_game' END AS reason
FROM match_feed m LEFT JOIN game_valid v ON m.season = v.season AND m.game_id = v.game_id
WHERE m.game_id IS NULL OR NOT v.valid
UNION ALL
SELECT 'player_feed', p.src_row, p.season,
       CASE WHEN p.game_id IS NULL THEN 'null_game_id'
            WHEN v.valid IS NULL THEN 'unknown_game' ELSE 'invalid_game' END
FROM player_feed p LEFT JOIN game_valid v ON p.season = v.season AND p.game_id = v.game_id
WHERE p.game_id IS NULL OR v.valid IS NULL OR NOT v.valid
