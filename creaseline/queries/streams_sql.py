"""DuckDB SQL equivalents of the final state of two `streams` queries."""

from creaseline.queries.matches_sql import MATCH_KEY_SQL, MATCH_LABELS
from creaseline.queries.play_sql import DISTINCT_BALLS

STREAM_MATCH_LABELS = MATCH_LABELS

STREAM_INNINGS_STATE = f"""
WITH marked AS (
    SELECT *, max(if(wicket = 1, ball_seq, NULL)) OVER (PARTITION BY {MATCH_KEY_SQL}, batting_team) AS fall
    FROM ({DISTINCT_BALLS}))
SELECT {MATCH_KEY_SQL}, batting_team, count(*) AS deliveries, sum(total)::BIGINT AS total_score,
    sum(wicket)::BIGINT AS wickets_down, arg_max(over_num, ball_seq) AS last_over,
    sum(if(ball_seq <= fall, 0, total))::BIGINT AS open_partnership
FROM marked GROUP BY ALL
"""
