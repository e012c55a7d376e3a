WITH {warehouse},
teams AS (
    SELECT season, hc AS canonical FROM match_canon
    UNION SELECT season, ac FROM match_canon
),
counts AS (SELECT season, team AS spelling, count(*) AS rows FROM lineup_feed GROUP BY season, team),
named AS (
    SELECT c.season, c.spelling, coalesce(k.canonical, c.spelling) AS canonical, c.rows
    FROM counts c LEFT JOIN lookup k ON k.spelling = c.spelling
)
SELECT n.season, n.spelling, n.canonical, n.rows FROM named n
WHERE NOT EXISTS (SELECT 1 FROM teams t WHERE t.season = n.season AND t.canonical = n.canonical)
