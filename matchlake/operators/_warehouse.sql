-- Tables a load of every feed season into an empty warehouse stores.
games AS (
    SELECT season, game_id,
           arg_min(date, src_row) FILTER (WHERE date IS NOT NULL) AS date,
           arg_min(home_team, src_row) FILTER (WHERE home_team IS NOT NULL) AS home_team,
           arg_min(away_team, src_row) FILTER (WHERE away_team IS NOT NULL) AS away_team,
           arg_min(home_goals, src_row) FILTER (WHERE home_goals IS NOT NULL) AS home_goals,
           arg_min(away_goals, src_row) FILTER (WHERE away_goals IS NOT NULL) AS away_goals,
           arg_min(home_xg, src_row) FILTER (WHERE home_xg IS NOT NULL AND NOT isnan(home_xg)) AS home_xg,
           arg_min(away_xg, src_row) FILTER (WHERE away_xg IS NOT NULL AND NOT isnan(away_xg)) AS away_xg,
           count(*) AS n_rows
    FROM match_feed WHERE game_id IS NOT NULL
    GROUP BY season, game_id
),
valid_games AS (
    SELECT season, game_id, CAST(date AS DATE) AS date, home_team, away_team,
           home_goals, away_goals, home_xg, away_xg
    FROM games
    WHERE date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
      AND home_goals IS NOT NULL AND away_goals IS NOT NULL
),
first_game AS (
    SELECT season, date, home_team, away_team, min(game_id) AS game_id
    FROM valid_games GROUP BY season, date, home_team, away_team
),
matches AS (
    SELECT v.season, v.date, v.home_team, v.away_team,
           v.home_goals AS home_score, v.away_goals AS away_score,
           CAST(CAST(v.home_xg AS VARCHAR) AS DECIMAL(28,18)) AS home_xg,
           CAST(CAST(v.away_xg AS VARCHAR) AS DECIMAL(28,18)) AS away_xg
    FROM valid_games v JOIN first_game f USING (season, date, home_team, away_team, game_id)
),
lookup AS (
    SELECT spelling, min(canonical) AS canonical FROM team_aliases
    WHERE spelling IS NOT NULL GROUP BY spelling
),
match_canon AS (
    SELECT m.*, coalesce(h.canonical, m.home_team) AS hc, coalesce(a.canonical, m.away_team) AS ac
    FROM matches m LEFT JOIN lookup h ON h.spelling = m.home_team
                   LEFT JOIN lookup a ON a.spelling = m.away_team
),
game_canon AS (
    SELECT g.*, coalesce(h.canonical, g.home_team) AS hc, coalesce(a.canonical, g.away_team) AS ac
    FROM valid_games g LEFT JOIN lookup h ON h.spelling = g.home_team
                       LEFT JOIN lookup a ON a.spelling = g.away_team
),
lookup_winner AS (
    SELECT * FROM (
        SELECT mc.*, row_number() OVER (PARTITION BY season, date, hc, ac
                                        ORDER BY home_team, away_team) AS rn
        FROM match_canon mc) WHERE rn = 1
),
resolved AS (
    SELECT g.season, g.game_id, w.date AS match_date,
           w.home_team AS match_home_team, w.away_team AS match_away_team
    FROM game_canon g JOIN lookup_winner w
      ON g.season = w.season AND g.date = w.date AND g.hc = w.hc AND g.ac = w.ac
),
player_stats AS (
    SELECT p.src_row, p.season, r.match_date, r.match_home_team, r.match_away_team,
           p.team, p.player AS player_name,
           LENIENT(p.time) AS minutes, LENIENT(p.goals) AS goals,
           LENIENT(p.assists) AS assists, LENIENT(p.shots) AS shots,
           CASE WHEN isnan(p.xg) THEN NULL ELSE CAST(CAST(p.xg AS VARCHAR) AS DECIMAL(28,18)) END AS xg,
           CASE WHEN isnan(p.xa) THEN NULL ELSE CAST(CAST(p.xa AS VARCHAR) AS DECIMAL(28,18)) END AS xa,
           CASE WHEN isnan(p.xgchain) THEN NULL ELSE CAST(CAST(p.xgchain AS VARCHAR) AS DECIMAL(28,18)) END AS xg_chain,
           CASE WHEN isnan(p.xgbuildup) THEN NULL ELSE CAST(CAST(p.xgbuildup AS VARCHAR) AS DECIMAL(28,18)) END AS xg_buildup,
           LENIENT(p.kp) AS key_passes, LENIENT(p.yellow_cards) AS yellow_card,
           LENIENT(p.red_cards) AS red_card
    FROM player_feed p JOIN resolved r ON p.season = r.season AND p.game_id = r.game_id
),
lineup_rows AS (
    SELECT l.src_row, l.season, l.game, l.team AS raw_team,
           coalesce(k.canonical, l.team) AS canonical_team,
           split_part(l.game, ' ', 1) AS date_token,
           l.player AS player_name, l.position,
           (l.position IS NULL OR l.position <> 'Substitute') AS is_starter,
           LENIENT(l.shots_on_target) AS shots_on_target, LENIENT(l.fouls_committed) AS fouls_committed,
           LENIENT(l.fouls_suffered) AS fouls_suffered, LENIENT(l.offsides) AS offsides,
           LENIENT(l.saves) AS saves, LENIENT(l.goals_conceded) AS goals_conceded
    FROM lineup_feed l LEFT JOIN lookup k ON k.spelling = l.team
),
override_dates AS (
    SELECT DISTINCT home_team AS ov_home, away_team AS ov_away, month AS ov_month, d AS ov_date
    FROM (SELECT home_team, away_team, month, unnest(dates) AS d FROM date_overrides)
    WHERE d IS NOT NULL
),
candidates AS (
    SELECT mc.season, mc.date, mc.home_team, mc.away_team, mc.hc, mc.ac,
           coalesce(o.ov_date, strftime(mc.date, '%Y-%m-%d')) AS candidate
    FROM match_canon mc LEFT JOIN override_dates o
      ON o.ov_home = mc.hc AND o.ov_away = mc.ac
     AND o.ov_month = substr(strftime(mc.date, '%Y-%m-%d'), 1, 7)
),
sides AS (
    SELECT season, date, home_team, away_team, candidate, hc AS side_team FROM candidates
    UNION
    SELECT season, date, home_team, away_team, candidate, ac AS side_team FROM candidates
),
links AS (
    SELECT l.*, s.date AS match_date, s.home_team AS match_home_team, s.away_team AS match_away_team
    FROM lineup_rows l JOIN sides s
      ON l.season = s.season AND l.date_token = s.candidate AND l.canonical_team = s.side_team
),
lineups AS (
    SELECT src_row, season, match_date, match_home_team, match_away_team,
           canonical_team AS team, player_name, position, is_starter,
           shots_on_target, fouls_committed, fouls_suffered, offsides, saves, goals_conceded
    FROM links
)
