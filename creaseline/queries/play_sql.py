"""DuckDB SQL equivalents of the queries in `play`."""

from creaseline.queries.matches_sql import MATCH_KEY_SQL, WINNER_BY_OVERS

DISTINCT_BALLS = f"""
SELECT DISTINCT ball_seq, {MATCH_KEY_SQL}, current_batting AS batting_team,
    coalesce(over_num, -1) AS over_num, coalesce(wicket_flag, 0) AS wicket,
    coalesce(list_sum([runs, wides, noballs, byes, legbyes]), 0)::BIGINT AS total
FROM balls
WHERE round IS NOT NULL AND grade || matchup || current_batting IS NOT NULL
"""

DELIVERY_METRICS = f"""
WITH running AS (
    SELECT *, (sum(total) OVER so_far)::BIGINT AS total_score,
        (sum(wicket) OVER so_far)::BIGINT AS wickets_down,
        sum((wicket = 1)::INT) OVER so_far - (wicket = 1)::INT AS stand,
        lead(ball_seq) OVER so_far IS NULL AS is_last
    FROM ({DISTINCT_BALLS})
    WINDOW so_far AS (PARTITION BY {MATCH_KEY_SQL}, batting_team ORDER BY ball_seq))
SELECT ball_seq, {MATCH_KEY_SQL}, batting_team, over_num, total_score, wickets_down,
    CASE WHEN wicket = 1 OR is_last AND sum(total) OVER same_stand > 0
        THEN (sum(total) OVER same_stand)::BIGINT END AS partnership,
    CASE WHEN ball_seq = max(ball_seq) OVER same_over
        THEN (sum(total) OVER same_over)::BIGINT END AS runs_per_over
FROM running
WINDOW same_stand AS (PARTITION BY {MATCH_KEY_SQL}, batting_team, stand),
    same_over AS (PARTITION BY {MATCH_KEY_SQL}, batting_team, over_num)
"""


def _inplay_features_sql(innings_column: str) -> str:
    return f"""
    WITH sides AS (
        SELECT {MATCH_KEY_SQL}, current_batting, {innings_column} AS innings, win,
            arg_min(runs, {innings_column}) OVER (PARTITION BY {MATCH_KEY_SQL}) AS target_runs
        FROM ({WINNER_BY_OVERS})),
    running AS (
        SELECT *, (sum(coalesce(runs, 0)) OVER so_far)::BIGINT AS cumulative_runs,
            (sum(coalesce(wickets, 0)) OVER so_far)::BIGINT AS cumulative_wickets,
            max(over_num::BIGINT) OVER (PARTITION BY {MATCH_KEY_SQL}, current_batting) - over_num AS to_go
        FROM overs JOIN sides USING ({MATCH_KEY_SQL}, current_batting)
        WINDOW so_far AS (PARTITION BY {MATCH_KEY_SQL}, current_batting ORDER BY over_num, row_id))
    SELECT row_id, {MATCH_KEY_SQL}, current_batting, over_num, innings, cumulative_runs, cumulative_wickets,
        if(over_num = 0, 0, cumulative_runs / over_num) AS run_rate,
        10 - cumulative_wickets AS wickets_remaining,
        if(over_num <= 10, 'powerplay', if(over_num <= 30, 'middle', 'death')) AS phase,
        target_runs,
        if(innings = 2, (target_runs - cumulative_runs + 1) / (to_go + 1e-1), 0) AS required_rate,
        if(innings = 2, run_rate / (required_rate + 1e-1), 0) AS run_rate_ratio,
        win
    FROM running"""


INPLAY_FEATURES = _inplay_features_sql("innings")

INPLAY_FEATURES_BY_PLAY = _inplay_features_sql("innings_by_play")

PHASE_ECONOMY = f"""
WITH observed AS (
    SELECT {MATCH_KEY_SQL}, current_batting,
        avg(runs) FILTER (over_num <= 10) AS powerplay,
        avg(runs) FILTER (over_num BETWEEN 11 AND 30) AS middle,
        avg(runs) FILTER (over_num > 30) AS death
    FROM overs GROUP BY ALL)
SELECT {MATCH_KEY_SQL}, current_batting,
    coalesce(powerplay, avg(powerplay) OVER ()) AS powerplay_econ,
    coalesce(middle, avg(middle) OVER ()) AS middle_econ,
    coalesce(death, avg(death) OVER ()) AS death_econ,
    (powerplay IS NULL)::INT + (middle IS NULL)::INT + (death IS NULL)::INT AS n_imputed, win
FROM observed JOIN ({WINNER_BY_OVERS}) USING ({MATCH_KEY_SQL}, current_batting)
"""

PHASE_ECONOMY_LONG = f"""
SELECT * FROM (
    SELECT {MATCH_KEY_SQL}, current_batting, n_imputed, win,
        unnest(['powerplay', 'middle', 'death']) AS phase,
        unnest([powerplay_econ, middle_econ, death_econ]) AS economy
    FROM ({PHASE_ECONOMY}))
WHERE economy IS NOT NULL
"""

PHASE_BOX_STATS = f"""
WITH rates AS (SELECT phase, win, economy AS rate FROM ({PHASE_ECONOMY_LONG})),
boxes AS (
    SELECT phase, win, count(rate) AS n, quantile_cont(rate, 0.25) AS q1,
        quantile_cont(rate, 0.5) AS median, quantile_cont(rate, 0.75) AS q3,
        1.5 * (q3 - q1) + 1e-9 AS reach
    FROM rates WHERE rate IS NOT NULL GROUP BY phase, win)
SELECT phase, win, n, q1, median, q3, min(rate) AS whisker_low, max(rate) AS whisker_high,
    n - count(*) AS n_outliers
FROM rates JOIN boxes USING (phase, win)
WHERE rate BETWEEN q1 - reach AND q3 + reach
GROUP BY phase, win, n, q1, median, q3
"""
