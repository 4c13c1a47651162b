"""DuckDB SQL equivalents of the `studies` reports that have a closed form."""

from creaseline.operators.players import PROFILE_MEASURES
from creaseline.queries.cards_sql import BATTER_PROFILES, BOWLER_PROFILES, DISMISSAL_MIX

DISMISSAL_DENSITY_BY_GRADE = f"""
WITH measured AS (
    SELECT grade, unnest(['prop_caught', 'prop_bowled_lbw', 'total_runs']) AS measure,
        unnest([prop_caught, prop_bowled_lbw, total_runs]) AS v
    FROM ({DISMISSAL_MIX})),
spans AS (
    SELECT grade, measure, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS low, max(v) AS high
    FROM measured GROUP BY ALL HAVING low < high),
grid AS (
    SELECT *, low - 3 * h + (high - low + 6 * h) * (point - 1) / 199 AS x
    FROM (SELECT *, unnest(range(1, 201))::INT AS point FROM spans))
SELECT grade, measure, point, x, avg(exp(-pow((x - v) / h, 2) / 2) / h / sqrt(2 * pi())) AS density
FROM grid JOIN measured USING (grade, measure) GROUP BY ALL
"""


def _standardized_profiles_sql(role: str, profiles_sql: str) -> str:
    z_scores = (
        f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0)"
        for name in PROFILE_MEASURES[role]
    )
    return f"SELECT '{role}' AS role, player, grade, [{', '.join(z_scores)}] AS z FROM ({profiles_sql})"


STUDY_PLAYER_SIMILARITY = f"""
WITH profiles AS (
    {_standardized_profiles_sql("batter", BATTER_PROFILES)}
    UNION ALL {_standardized_profiles_sql("bowler", BOWLER_PROFILES)}),
asked AS (
    SELECT role, player AS query_player, grade AS query_grade, z AS q
    FROM profiles WHERE contains(player, 'Tal')
    QUALIFY row_number() OVER (PARTITION BY role ORDER BY player, grade) = 1),
compared AS (
    SELECT *, sqrt(list_dot_product(z, z) * list_dot_product(q, q)) AS lengths,
        if(lengths = 0, 0, list_dot_product(z, q) / lengths) AS similarity
    FROM profiles JOIN asked USING (role) WHERE player <> query_player OR grade <> query_grade)
SELECT role, (row_number() OVER closest)::INT AS rank, query_player, query_grade, player, grade,
    similarity
FROM compared
WINDOW closest AS (PARTITION BY role ORDER BY round(similarity, 9) DESC, player, grade)
QUALIFY rank <= 5
"""
