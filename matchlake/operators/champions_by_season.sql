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
)
SELECT season, team, points, gd FROM ranked WHERE rank = 1
ORDER BY season
