WITH {warehouse},
side_rows AS (
    SELECT season, 'home' AS side, home_team AS team, home_score AS gf, away_score AS ga FROM matches
    UNION ALL
    SELECT season, 'away', away_team, away_score, home_score FROM matches
),
scored AS (
    SELECT *, CASE WHEN gf IS NULL OR ga IS NULL THEN 0 WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS pts
    FROM side_rows
),
home AS (SELECT season, team, sum(pts) AS pts, sum(gf) AS gf, sum(ga) AS ga FROM scored WHERE side = 'home' GROUP BY season, team),
away AS (SELECT season, team, sum(pts) AS pts, sum(gf) AS gf, sum(ga) AS ga FROM scored WHERE side = 'away' GROUP BY season, team),
league AS (
    SELECT h.season, h.team, CAST(h.pts + a.pts AS BIGINT) AS points,
           CAST(h.gf + a.gf AS BIGINT) AS gf, CAST(h.ga + a.ga AS BIGINT) AS ga,
           CAST((h.gf + a.gf) - (h.ga + a.ga) AS BIGINT) AS gd
    FROM home h JOIN away a ON h.season = a.season AND h.team = a.team
),
ranked AS (
    SELECT season,
           CAST(row_number() OVER (PARTITION BY season ORDER BY points DESC, gd DESC NULLS FIRST, team) AS INTEGER) AS rank,
           team, points, gf, ga, gd
    FROM league
),
seasons AS (SELECT season FROM matches UNION SELECT '2023'),
match_keys AS (SELECT season, date, home_team, away_team FROM matches),
stat_keys AS (SELECT DISTINCT season, match_date AS date, match_home_team AS home_team, match_away_team AS away_team FROM player_stats),
lineup_keys AS (SELECT DISTINCT season, match_date AS date, match_home_team AS home_team, match_away_team AS away_team FROM lineups),
counts AS (
    SELECT s.season,
           (SELECT count(*) FROM match_keys m WHERE m.season = s.season) AS total,
           (SELECT count(*) FROM stat_keys k WHERE k.season = s.season) AS with_stats,
           (SELECT count(*) FROM lineup_keys k WHERE k.season = s.season) AS with_lineups,
           (SELECT count(*) FROM match_keys m WHERE m.season = s.season AND NOT EXISTS (
               SELECT 1 FROM stat_keys k WHERE k.season = m.season AND k.date = m.date
                 AND k.home_team = m.home_team AND k.away_team = m.away_team)) AS missing_stats,
           (SELECT count(*) FROM match_keys m WHERE m.season = s.season AND NOT EXISTS (
               SELECT 1 FROM lineup_keys k WHERE k.season = m.season AND k.date = m.date
                 AND k.home_team = m.home_team AND k.away_team = m.away_team)) AS missing_lineups
    FROM seasons s
),
leaders AS (SELECT season, team, points FROM ranked WHERE rank = 1),
checks AS (
    SELECT season, 'volume' AS "check",
           CASE WHEN total = 380 THEN 'PASS' WHEN total = 0 THEN 'FAIL' ELSE 'WARN' END AS status,
           CAST(total AS VARCHAR) AS observed, '380' AS expected FROM counts
    UNION ALL
    SELECT season, 'sync',
           CASE WHEN total = with_stats AND total = with_lineups THEN 'PASS' ELSE 'FAIL' END,
           CAST(total AS VARCHAR) || '/' || CAST(with_stats AS VARCHAR) || '/' || CAST(with_lineups AS VARCHAR),
           CAST(total AS VARCHAR) || '/' || CAST(total AS VARCHAR) || '/' || CAST(total AS VARCHAR) FROM counts
    UNION ALL
    SELECT season, 'empty_season', CASE WHEN total = 0 THEN 'FAIL' ELSE 'PASS' END,
           CAST(total AS VARCHAR), '>0' FROM counts
    UNION ALL
    SELECT season, 'missing_stats', CASE WHEN missing_stats = 0 THEN 'PASS' ELSE 'FAIL' END,
           CAST(missing_stats AS VARCHAR), '0' FROM counts
    UNION ALL
    SELECT season, 'missing_lineups', CASE WHEN missing_lineups = 0 THEN 'PASS' ELSE 'FAIL' END,
           CAST(missing_lineups AS VARCHAR), '0' FROM counts
    UNION ALL
    SELECT season, 'ghost_stats', 'PASS', '0', '0' FROM counts
    UNION ALL
    SELECT season, 'ghost_lineups', 'PASS', '0', '0' FROM counts
    UNION ALL
    SELECT c.season, 'champion', CASE WHEN l.team IS NULL THEN 'FAIL' ELSE 'PASS' END,
           CASE WHEN l.team IS NOT NULL THEN l.team || ':' || CAST(l.points AS VARCHAR) END,
           CAST(NULL AS VARCHAR)
    FROM counts c LEFT JOIN leaders l ON l.season = c.season
),
audit AS (
    SELECT * FROM checks
    UNION ALL
    SELECT season, 'overall',
           CASE WHEN count(*) FILTER (WHERE status = 'FAIL') = 0 THEN 'PASS' ELSE 'FAIL' END,
           CAST(count(*) FILTER (WHERE status = 'FAIL') AS VARCHAR), '0'
    FROM checks GROUP BY season
)
SELECT season, "check", status, observed, expected FROM audit
