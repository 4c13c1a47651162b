"""DuckDB SQL equivalents of the queries in `matches`."""

MATCH_KEY_SQL = "round, grade, matchup"
TEAM_KEY_SQL = f"{MATCH_KEY_SQL}, team"

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def trim_sql(expr: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def base_team_sql(label: str) -> str:
    """Build SQL that extracts the team name from an innings label by removing any ordinal prefix."""
    return trim_sql(
        f"regexp_replace({label}, '^[0-9]+(st|nd|rd|th){_WHITESPACE_PATTERN}+', '')"
    )


def finite_or_zero_sql(expr: str) -> str:
    """Build SQL that replaces null, NaN and infinite values with 0."""
    return f"if(isfinite({expr}), {expr}, 0)"


def legal_balls(overs: str) -> str:
    """Build SQL that converts overs notation to a count of legal balls."""
    return (
        f"(6 * floor({overs}) + round_even(10 * ({overs} - floor({overs})), 0))::BIGINT"
    )


def detailed_dismissal_type_sql(expr: str) -> str:
    """Build SQL that maps dismissal text to a fine-grained dismissal type."""
    normalized = trim_sql(f"lower({expr})")
    return f"""CASE
        WHEN {expr} IS NULL THEN 'unknown'
        WHEN {normalized} = 'did not bat' THEN 'did_not_bat'
        WHEN {normalized} = 'not out' THEN 'not_out'
        WHEN {normalized} LIKE 'b:%' THEN 'bowled'
        WHEN {normalized} LIKE 'lbw:%' THEN 'lbw'
        WHEN {normalized} LIKE '%run out%' THEN 'run_out'
        WHEN {normalized} LIKE 'st:%' THEN 'stumped'
        WHEN {normalized} LIKE '%c&b%' OR {normalized} LIKE 'c:%' THEN 'caught'
        WHEN {normalized} LIKE '%hit wicket%' THEN 'hit_wicket'
        WHEN {normalized} LIKE '%retired%' THEN 'retired'
        ELSE 'other' END"""


GRADE_NUMBER = "list_position(['1st', '2nd', '3rd', '4th'], grade)::INT"

_WICKETS_TEXT = trim_sql("replace(total_wickets, 'd', '')")

_CLEANED_SCORES = rf"""
SELECT row_id, {MATCH_KEY_SQL}, {base_team_sql("batting_team")} AS team, coalesce(total_runs, 0) AS total_runs,
    coalesce(try_cast(regexp_extract({_WICKETS_TEXT}, '^(-?[0-9]+)(\.[0-9]+)?$', 1) AS INT), 0)
        AS wickets,
    coalesce(total_wickets LIKE '%d', false)::INT AS declared
FROM scores
"""

CLEAN_SCORES = (
    f"SELECT row_id, team, total_runs, wickets, declared FROM ({_CLEANED_SCORES})"
)

MATCH_CONTEXT_FEATURES = f"""
WITH cleaned AS ({_CLEANED_SCORES}),
sizes AS (SELECT {MATCH_KEY_SQL}, count(*) AS n_innings FROM cleaned GROUP BY ALL)
SELECT {TEAM_KEY_SQL}, sum(total_runs)::BIGINT AS score_total, coalesce({GRADE_NUMBER}, 1) AS grade_num,
    (max(n_innings) >= 4)::INT AS match_is_twoday, sum(wickets)::BIGINT AS bat_wickets_lost,
    max(declared) AS bat_declared
FROM cleaned JOIN sizes USING ({MATCH_KEY_SQL})
WHERE team IS NOT NULL
GROUP BY {TEAM_KEY_SQL}
"""

MATCH_LABELS = f"""
SELECT {TEAM_KEY_SQL}, score_total, (score_total = max(score_total) OVER game)::INT AS won
FROM ({MATCH_CONTEXT_FEATURES})
WINDOW game AS (PARTITION BY {MATCH_KEY_SQL})
QUALIFY min(score_total) OVER game < max(score_total) OVER game
"""

WINNER_BY_OVERS = f"""
WITH totals AS (
    SELECT {MATCH_KEY_SQL}, current_batting, coalesce(sum(runs), 0)::BIGINT AS runs,
        min(innings_seq) AS started
    FROM overs WHERE grade IS NOT NULL AND current_batting IS NOT NULL GROUP BY ALL)
SELECT {MATCH_KEY_SQL}, current_batting, runs,
    (row_number() OVER (PARTITION BY {MATCH_KEY_SQL} ORDER BY current_batting))::INT AS innings,
    (row_number() OVER (PARTITION BY {MATCH_KEY_SQL} ORDER BY started, current_batting))::INT
        AS innings_by_play,
    (row_number() OVER (PARTITION BY {MATCH_KEY_SQL} ORDER BY runs DESC, current_batting) = 1)::INT AS win
FROM totals
"""

WINNER_BY_BEST_INNINGS = f"""
SELECT row_id, {MATCH_KEY_SQL}, batting_team, total_runs,
    (total_runs IS NOT NULL AND row_number() OVER by_runs = 1)::INT AS win
FROM scores WHERE grade IS NOT NULL
WINDOW by_runs AS (PARTITION BY {MATCH_KEY_SQL} ORDER BY total_runs DESC NULLS LAST, row_id)
"""

WIN_LABEL_AGREEMENT = f"""
WITH games AS (SELECT {MATCH_KEY_SQL} FROM scores UNION SELECT {MATCH_KEY_SQL} FROM overs),
a AS (SELECT {MATCH_KEY_SQL}, min(team) AS by_totals FROM ({MATCH_LABELS}) WHERE won = 1 GROUP BY ALL),
b AS (
    SELECT {MATCH_KEY_SQL}, {base_team_sql("current_batting")} AS by_overs
    FROM ({WINNER_BY_OVERS}) WHERE win = 1),
c AS (
    SELECT {MATCH_KEY_SQL}, {base_team_sql("batting_team")} AS by_best_innings
    FROM ({WINNER_BY_BEST_INNINGS}) WHERE win = 1)
SELECT {MATCH_KEY_SQL}, by_totals, by_overs, by_best_innings,
    CASE WHEN by_totals || by_overs || by_best_innings IS NOT NULL
        THEN by_totals = by_overs AND by_overs = by_best_innings END AS agree
FROM games LEFT JOIN a USING ({MATCH_KEY_SQL}) LEFT JOIN b USING ({MATCH_KEY_SQL}) LEFT JOIN c USING ({MATCH_KEY_SQL})
WHERE grade IS NOT NULL
"""

BATTING_FEATURES = f"""
WITH cards AS (
    SELECT {MATCH_KEY_SQL}, {base_team_sql("batting_team")} AS team, {detailed_dismissal_type_sql("how_out")} AS fine,
        {trim_sql("how_out")} IS DISTINCT FROM 'did not bat' AS batted,
        coalesce(runs, 0)::BIGINT AS runs, coalesce(balls, 0) AS balls,
        4 * coalesce(fours, 0)::BIGINT + 6 * coalesce(sixes, 0)::BIGINT AS boundaries
    FROM batting_data WHERE grade IS NOT NULL AND batting_team IS NOT NULL)
SELECT {TEAM_KEY_SQL},
    sum(if(batted, runs, 0))::BIGINT AS bat_total_runs,
    sum(if(batted, balls, 0))::BIGINT AS bat_total_balls,
    if(bat_total_balls > 0, 100 * bat_total_runs / bat_total_balls, 0) AS bat_strike_rate,
    count(*) FILTER (batted AND runs >= 20) AS bat_n_20plus,
    count(*) FILTER (batted AND runs >= 30) AS bat_n_30plus,
    count(*) FILTER (batted AND runs >= 50) AS bat_n_50plus,
    coalesce(max(runs) FILTER (batted), 0) AS bat_top_score,
    count(*) FILTER (batted) AS bat_n_batters,
    count(*) FILTER (fine = 'bowled') AS bat_dis_bowled,
    count(*) FILTER (fine = 'caught') AS bat_dis_caught,
    count(*) FILTER (fine = 'lbw') AS bat_dis_lbw,
    count(*) FILTER (fine = 'run_out') AS bat_dis_run_out,
    count(*) FILTER (fine = 'stumped') AS bat_dis_stumped,
    count(*) FILTER (fine = 'not_out') AS bat_dis_not_out,
    greatest(coalesce(max(score_total), 0) - bat_total_runs, 0) AS bat_extras_est,
    sum(if(batted, boundaries, 0))::BIGINT AS bat_boundary_runs,
    if(bat_total_runs > 0, bat_boundary_runs / bat_total_runs, 0) AS bat_boundary_pct
FROM cards LEFT JOIN ({MATCH_CONTEXT_FEATURES}) USING ({TEAM_KEY_SQL})
GROUP BY {TEAM_KEY_SQL}
"""


def _bowling_totals_sql(
    team_column: str,
    overs_expr: str = f"sum({finite_or_zero_sql('overs')}::DECIMAL(30, 10))",
) -> str:
    return f"""
    SELECT {MATCH_KEY_SQL}, {base_team_sql(team_column)} AS team, ({overs_expr})::DOUBLE AS o,
        sum(coalesce(runs, 0))::BIGINT AS r, sum(coalesce(wickets, 0))::BIGINT AS w,
        max(coalesce(wickets, 0)) AS best, sum({finite_or_zero_sql("wides")}) AS wd,
        count(DISTINCT bowler_name) AS bowlers
    FROM bowling_data WHERE grade IS NOT NULL AND {team_column} IS NOT NULL GROUP BY ALL"""


OPPOSITION_BOWLING_FEATURES = f"""
SELECT {TEAM_KEY_SQL}, w AS bowl_opp_wickets, o AS bowl_opp_total_overs,
    if(o > 0, r / o, 0) AS bowl_opp_economy, if(w > 0, 6 * o / w, 999) AS bowl_opp_strike_rate,
    wd AS bowl_opp_wides, bowlers AS bowl_n_bowlers, if(w > 0, best / w, 0) AS bowl_wicket_conc
FROM ({_bowling_totals_sql("opposition")})
"""

_OWN_BOWLING = f"""
SELECT {TEAM_KEY_SQL}, w AS our_bowl_wickets, o AS our_bowl_overs, if(o > 0, r / o, 0) AS our_bowl_economy,
    if(w > 0, 6 * o / w, 999) AS our_bowl_sr, wd AS our_bowl_wides, bowlers AS our_n_bowlers
"""
_OVERS_FROM_BALLS = f"sum({legal_balls(finite_or_zero_sql('overs'))}) / 6"

OWN_BOWLING_FEATURES = f"{_OWN_BOWLING} FROM ({_bowling_totals_sql('bowling_team')})"

OWN_BOWLING_BY_BALLS = (
    f"{_OWN_BOWLING} FROM ({_bowling_totals_sql('bowling_team', _OVERS_FROM_BALLS)})"
)

TEMPO_FEATURES = f"""
WITH played AS (
    SELECT {MATCH_KEY_SQL}, {base_team_sql("current_batting")} AS team, over_num, wickets,
        coalesce(runs, 0) AS runs, max(over_num) OVER innings AS last_over,
        row_id = min(row_id) OVER innings AS opens_innings
    FROM overs WHERE grade IS NOT NULL AND current_batting IS NOT NULL
    WINDOW innings AS (PARTITION BY {MATCH_KEY_SQL}, current_batting))
SELECT {TEAM_KEY_SQL}, (sum(last_over) FILTER (opens_innings))::BIGINT AS overs_total_faced,
    coalesce(sum(wickets) FILTER (over_num <= 5), 0)::BIGINT AS overs_early_wickets,
    coalesce(avg(runs) FILTER (over_num <= last_over / 2), 0) AS overs_first_half_rr,
    coalesce(avg(runs) FILTER (over_num > last_over / 2), 0) AS overs_second_half_rr,
    if(overs_first_half_rr > 0, overs_second_half_rr / overs_first_half_rr, 1) AS overs_acceleration
FROM played GROUP BY {TEAM_KEY_SQL}
"""

TEAM_MATCH_FEATURES = f"""
WITH joined AS (
    SELECT * EXCLUDE (score_total) REPLACE (
        coalesce(bat_extras_est, greatest(score_total, 0)) AS bat_extras_est,
        coalesce(overs_acceleration, 1) AS overs_acceleration)
    FROM (SELECT {TEAM_KEY_SQL}, won FROM ({MATCH_LABELS}))
    JOIN ({MATCH_CONTEXT_FEATURES}) USING ({TEAM_KEY_SQL})
    LEFT JOIN ({BATTING_FEATURES}) USING ({TEAM_KEY_SQL})
    LEFT JOIN ({OPPOSITION_BOWLING_FEATURES}) USING ({TEAM_KEY_SQL})
    LEFT JOIN ({OWN_BOWLING_FEATURES}) USING ({TEAM_KEY_SQL})
    LEFT JOIN ({TEMPO_FEATURES}) USING ({TEAM_KEY_SQL}))
SELECT {TEAM_KEY_SQL}, coalesce(COLUMNS(* EXCLUDE ({TEAM_KEY_SQL})), 0) FROM joined
"""

DERIVED_FEATURES = f"""
SELECT {TEAM_KEY_SQL},
    bowl_opp_economy - our_bowl_economy AS bowl_economy_diff,
    (bat_total_runs / 100) * (our_bowl_wickets / 10) AS bat_bowl_joint_score,
    bat_n_20plus + 2 * bat_n_30plus + 3 * bat_n_50plus AS bat_depth_index,
    coalesce(6 * our_bowl_wickets / nullif(our_bowl_overs + 1e-9, 0), 0) AS our_bowl_pressure,
    coalesce(overs_early_wickets / nullif(bat_wickets_lost + 1, 0), 0) AS bat_collapse_risk,
    our_bowl_wickets - bowl_opp_wickets AS our_net_wicket_adv,
    coalesce(bat_total_runs / nullif(bat_wickets_lost + 1, 0), 0) AS bat_avg_per_wicket,
    coalesce(overs_total_faced / nullif(our_bowl_overs + 1, 0), 0) AS bat_overs_advantage,
    coalesce(bat_top_score / nullif(bat_total_runs, 0), 0) AS bat_top_score_pct,
    bowl_opp_wickets * bowl_opp_economy AS bowl_opp_pressure_index
FROM ({TEAM_MATCH_FEATURES})
"""
