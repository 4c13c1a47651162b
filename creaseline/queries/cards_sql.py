"""DuckDB SQL equivalents of the queries in `cards`."""

from creaseline.queries.matches_sql import (
    GRADE_NUMBER,
    MATCH_KEY_SQL,
    WINNER_BY_BEST_INNINGS,
    detailed_dismissal_type_sql,
    finite_or_zero_sql,
    legal_balls,
    trim_sql,
)

_INNINGS_KEY = f"{MATCH_KEY_SQL}, batting_team"
_LEGAL_BALLS_EXPR = f"sum({legal_balls(finite_or_zero_sql('overs'))})::BIGINT"
_OVERS_EXPR = f"({_LEGAL_BALLS_EXPR} / 6 + 1e-1)"

CLASSIFY_DISMISSALS = f"""
SELECT row_id, {detailed_dismissal_type_sql("how_out")} AS fine,
    CASE WHEN regexp_matches(lower(how_out), 'did not bat|not out') THEN 'not_out'
        WHEN regexp_matches(lower(how_out), 'run out') THEN 'run_out'
        WHEN regexp_matches(lower(how_out), '^(c|c&b):') THEN 'caught'
        WHEN regexp_matches(lower(how_out), '^(b|lbw):') THEN 'bowled_lbw'
        ELSE 'other' END AS coarse,
    coalesce(how_out NOT ILIKE '%not out%', false) AS is_out
FROM batting_data
"""

TOP_SCORERS = f"""
SELECT {_INNINGS_KEY}, (row_number() OVER by_runs)::INT AS rank, row_id, batsman_name,
    coalesce(runs, 0) AS runs
FROM batting_data
WHERE grade IS NOT NULL AND batting_team IS NOT NULL AND how_out IS DISTINCT FROM 'did not bat'
WINDOW by_runs AS (PARTITION BY {_INNINGS_KEY} ORDER BY coalesce(runs, 0) DESC, row_id)
QUALIFY rank <= 3
"""

TEAM_BOWLING_RATES = f"""
SELECT {MATCH_KEY_SQL}, bowling_team, {_LEGAL_BALLS_EXPR} AS legal_balls,
    coalesce(sum(runs), 0) / {_OVERS_EXPR} AS team_economy,
    coalesce(sum(maidens), 0) / {_OVERS_EXPR} AS maiden_rate,
    sum({finite_or_zero_sql("wides")} + {finite_or_zero_sql("no_balls")}) / ({_LEGAL_BALLS_EXPR} + 1e-1) AS wide_nb_rate
FROM bowling_data WHERE grade IS NOT NULL AND bowling_team IS NOT NULL GROUP BY ALL
"""

TEAM_INNINGS_FEATURES = f"""
WITH top AS (SELECT {_INNINGS_KEY}, sum(runs)::BIGINT AS top3_runs FROM ({TOP_SCORERS}) GROUP BY ALL),
rates AS (SELECT *, bowling_team AS batting_team FROM ({TEAM_BOWLING_RATES}))
SELECT row_id, {_INNINGS_KEY}, top3_runs, team_economy, maiden_rate, wide_nb_rate, win
FROM ({WINNER_BY_BEST_INNINGS}) JOIN top USING ({_INNINGS_KEY}) JOIN rates USING ({_INNINGS_KEY})
"""

TOP_SCORER_CONSISTENCY = f"""
WITH top AS (
    SELECT {_INNINGS_KEY}, avg(runs) AS top3_mean, stddev_samp(runs) AS top3_std
    FROM ({TOP_SCORERS}) GROUP BY ALL HAVING count(*) = 3)
SELECT row_id, {_INNINGS_KEY}, top3_mean, top3_std, win
FROM ({WINNER_BY_BEST_INNINGS}) JOIN top USING ({_INNINGS_KEY})
"""

DISMISSAL_MIX = f"""
WITH mix AS (
    SELECT {_INNINGS_KEY}, count(*) FILTER (coarse <> 'not_out') AS total_outs,
        count(*) FILTER (coarse = 'caught') / (total_outs + 1e-1) AS prop_caught,
        count(*) FILTER (coarse = 'bowled_lbw') / (total_outs + 1e-1) AS prop_bowled_lbw,
        count(*) FILTER (coarse = 'run_out') / (total_outs + 1e-1) AS prop_run_out
    FROM batting_data JOIN ({CLASSIFY_DISMISSALS}) USING (row_id) GROUP BY {_INNINGS_KEY})
SELECT row_id, {_INNINGS_KEY}, total_runs, total_outs, prop_caught, prop_bowled_lbw, prop_run_out
FROM scores JOIN mix USING ({_INNINGS_KEY}) WHERE total_runs IS NOT NULL
"""

SPELL_FEATURES = f"""
SELECT row_id, bowler_name, overs, {legal_balls("overs")} AS legal_balls,
    runs / (legal_balls / 6 + 1e-1) AS economy, overs * overs AS overs_sq, ln(overs) AS log_overs
FROM bowling_data WHERE isfinite(overs) AND overs >= 1 AND runs IS NOT NULL
"""

BATTER_PROFILES = """
SELECT batsman_name AS player, grade, count(*) AS innings, avg(coalesce(runs, 0)) AS avg_runs,
    (4 * coalesce(sum(fours), 0) + 6 * coalesce(sum(sixes), 0)) / (coalesce(sum(runs), 0) + 1e-1)
        AS boundary_rate,
    coalesce(sum(balls), 0) / (count(*) FILTER (how_out NOT ILIKE '%not out%') + 1e-1)
        AS balls_per_dismissal,
    avg(coalesce(sixes, 0)) AS six_rate
FROM batting_data WHERE grade IS NOT NULL AND how_out IS DISTINCT FROM 'did not bat'
GROUP BY ALL HAVING count(*) >= 3
"""

BOWLER_PROFILES = f"""
SELECT bowler_name AS player, grade, count(*) AS spells,
    coalesce(sum(runs), 0) / {_OVERS_EXPR} AS avg_economy,
    coalesce(sum(wickets), 0) / {_OVERS_EXPR} AS wicket_rate,
    coalesce(sum(maidens), 0) / {_OVERS_EXPR} AS maiden_rate,
    sum({finite_or_zero_sql("wides")}) / {_OVERS_EXPR} AS wide_rate
FROM bowling_data WHERE grade IS NOT NULL GROUP BY ALL HAVING count(*) >= 3
"""

SEARCH_PLAYERS = f"""
SELECT * FROM (
    SELECT 'batter' AS role, player, grade, innings AS appearances FROM ({BATTER_PROFILES})
    UNION ALL SELECT 'bowler', player, grade, spells FROM ({BOWLER_PROFILES}))
WHERE regexp_matches(player, 'Tal|wick$')
"""

MULTI_GRADE_PLAYERS = f"""
WITH boards AS (
    SELECT 'batting' AS category, player, club, grade, avg FROM batting_champions
    UNION ALL SELECT 'bowling', player, club, grade, avg FROM bowling_champions),
movers AS (SELECT category, player FROM boards GROUP BY ALL HAVING count(DISTINCT grade) >= 2)
SELECT category, player, club, grade, {GRADE_NUMBER} AS grade_num, avg
FROM boards JOIN movers USING (category, player)
WHERE NOT isnan(avg) AND grade_num IS NOT NULL
"""


def _resolve_players_sql(mentions_sql: str, scorecard_sql: str, join_key: str) -> str:
    """Build SQL that resolves each `name` to a scorecard `player`, or null if unresolved."""
    return f"""
    SELECT *, list_filter(names, lambda n: contains(n, ' ') AND n[1] || n[instr(n, ' '):] = name)
            AS longer,
        if(list_contains(names, name), name, if(len(longer) = 1, longer[1], NULL)) AS player
    FROM ({mentions_sql})
    LEFT JOIN (SELECT {join_key}, list(DISTINCT {trim_sql("listed")}) AS names FROM ({scorecard_sql}) GROUP BY ALL)
    USING ({join_key})
    WHERE grade IS NOT NULL AND name != ''"""


_BOWLERS = (
    f"SELECT {MATCH_KEY_SQL}, innings_seq, bowler_name AS listed FROM bowling_data"
)
_ALL_PLAYERS = f"{_BOWLERS} UNION ALL SELECT {MATCH_KEY_SQL}, innings_seq, batsman_name FROM batting_data"
_BOWLED_OVERS = f"SELECT *, {trim_sql('bowler_for_row')} AS name FROM overs"

BOWLERS_BY_PHASE = f"""
SELECT coalesce(player, name) AS player, grade,
    if(over_num <= 10, 'powerplay', if(over_num <= 30, 'middle', 'death')) AS phase,
    count(*) AS n_overs, count(*) - count(player) AS n_unmatched,
    coalesce(sum(runs), 0)::BIGINT AS runs, coalesce(sum(wickets), 0)::BIGINT AS wickets,
    avg(runs) AS economy
FROM ({_resolve_players_sql(_BOWLED_OVERS, _BOWLERS, f"{MATCH_KEY_SQL}, innings_seq")}) GROUP BY ALL
"""

_CREDITS = f"""
WITH read AS (
    SELECT {MATCH_KEY_SQL}, {trim_sql("how_out")} AS text, split_part(text, '(', 1) AS head,
        if(text ILIKE 'run out (%)%', 'run out', lower(head[:instr(head, ':')])) AS marker,
        head[instr(head, ':') + 1:] AS rest, instr(replace(rest, 'B', 'b'), ' b:') AS cut,
        if(cut > 0, rest[:cut], '') AS fielder, if(cut > 0, rest[cut + 3:], '') AS bowler,
        CASE marker WHEN 'run out' THEN [['run_outs', text[10:instr(text, ')') - 1]]]
            WHEN 'b:' THEN [['bowled', rest]]
            WHEN 'lbw:' THEN [['lbw', rest]]
            WHEN 'c&b:' THEN [['caught', rest], ['catches', rest]]
            WHEN 'c:' THEN [['caught', bowler], ['catches', fielder]]
            WHEN 'st:' THEN [['stumped', bowler], ['stumpings', fielder]] END AS credits
    FROM batting_data)
SELECT {MATCH_KEY_SQL}, credit[1] AS kind, {trim_sql("credit[2]")} AS name
FROM (SELECT {MATCH_KEY_SQL}, unnest(credits) AS credit FROM read)
"""
_CREDIT_COUNTS = ", ".join(
    f"count(*) FILTER (kind = '{kind}') AS {kind}"
    for kind in (
        "bowled",
        "lbw",
        "caught",
        "stumped",
        "catches",
        "stumpings",
        "run_outs",
    )
)

DISMISSAL_CREDITS = f"""
SELECT coalesce(player, name) AS player, grade,
    count(*) FILTER (kind IN ('bowled', 'lbw', 'caught', 'stumped')) AS wickets, {_CREDIT_COUNTS}
FROM ({_resolve_players_sql(_CREDITS, _ALL_PLAYERS, MATCH_KEY_SQL)}) GROUP BY ALL
"""
