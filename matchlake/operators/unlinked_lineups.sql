WITH {warehouse},
linked AS (SELECT DISTINCT src_row FROM links),
teams AS (SELECT DISTINCT season, side_team FROM sides)
SELECT l.src_row, l.season, l.game, l.raw_team AS team, l.canonical_team,
       CASE WHEN l.game IS NULL THEN 'no_label'
            WHEN t.side_team IS NULL THEN 'no_team' ELSE 'no_date' END AS reason
FROM lineup_rows l LEFT JOIN teams t ON t.season = l.season AND t.side_team = l.canonical_team
WHERE l.src_row NOT IN (SELECT src_row FROM linked)
