WITH {warehouse},
feed_seasons AS (
    SELECT season FROM match_feed UNION SELECT season FROM player_feed UNION SELECT season FROM lineup_feed
),
game_valid AS (
    SELECT season, game_id,
           (date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
            AND home_goals IS NOT NULL AND away_goals IS NOT NULL) AS valid
    FROM games
),
rejected AS (
    SELECT m.season FROM match_feed m LEFT JOIN game_valid v ON m.season = v.season AND m.game_id = v.game_id
    WHERE m.game_id IS NULL OR NOT v.valid
    UNION ALL
    SELECT p.season FROM player_feed p LEFT JOIN game_valid v ON p.season = v.season AND p.game_id = v.game_id
    WHERE p.game_id IS NULL OR v.valid IS NULL OR NOT v.valid
),
unlinked AS (SELECT season FROM lineup_rows WHERE src_row NOT IN (SELECT src_row FROM links))
SELECT s.season,
       (SELECT count(*) FROM matches x WHERE x.season = s.season) AS matches_added,
       (SELECT count(*) FROM player_stats x WHERE x.season = s.season) AS player_rows_added,
       (SELECT count(*) FROM lineups x WHERE x.season = s.season) AS lineup_rows_added,
       (SELECT count(*) FROM rejected x WHERE x.season = s.season) AS quarantined_rows,
       (SELECT count(*) FROM unlinked x WHERE x.season = s.season) AS unlinked_lineup_rows
FROM feed_seasons s WHERE s.season IS NOT NULL
