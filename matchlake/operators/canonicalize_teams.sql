WITH {warehouse},
spellings AS (
    SELECT home_team AS spelling FROM match_feed
    UNION SELECT away_team FROM match_feed
    UNION SELECT team FROM player_feed
    UNION SELECT team FROM lineup_feed
)
SELECT s.spelling, coalesce(k.canonical, s.spelling) AS canonical, k.spelling IS NOT NULL AS aliased
FROM spellings s LEFT JOIN lookup k ON k.spelling = s.spelling
WHERE s.spelling IS NOT NULL
