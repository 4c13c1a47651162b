"""DuckDB SQL equivalents of the table maintenance queries in `files`."""

from creaseline.schemas import LEADERBOARDS, MATCH_TABLES, TABLES, csv_columns


def _duplicate_rows_sql(table: str) -> str:
    dedup_key = ", ".join(column for column in TABLES[table] if column != "row_id")
    return f"""
    SELECT '{table}' AS table_name, row_id, min(row_id) OVER (PARTITION BY {dedup_key}) AS kept_row_id
    FROM {table} QUALIFY row_id > kept_row_id"""


def _column_profile_sql(table: str, column: str, position: int) -> str:
    non_empty_filter = f"FILTER ({column}::VARCHAR <> '')"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS position,
        count(*) AS n_rows, count(*) {non_empty_filter} AS n_filled,
        count(DISTINCT {column}) {non_empty_filter} AS n_distinct
    FROM {table}"""


DROP_RERUN_DUPLICATES = " UNION ALL ".join(map(_duplicate_rows_sql, MATCH_TABLES))

EXPORT_TABLES_CSV = " UNION ALL ".join(
    _column_profile_sql(table, column, position)
    for table in (*MATCH_TABLES, *LEADERBOARDS.values())
    for position, column in enumerate(csv_columns(table), 1)
)

RECONCILE_MATCH_TABLES = """
WITH by_scores AS (
    SELECT round, grade, matchup, batting_team, sum(coalesce(total_runs, 0))::BIGINT AS score_runs
    FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM scores) GROUP BY ALL
), by_overs AS (
    SELECT round, grade, matchup, current_batting AS batting_team,
           sum(coalesce(runs, 0))::BIGINT AS over_runs
    FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM overs) GROUP BY ALL
), by_batting AS (
    SELECT round, grade, matchup, batting_team, sum(coalesce(runs, 0))::BIGINT AS batting_runs
    FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM batting_data) GROUP BY ALL
), by_bowling AS (
    SELECT round, grade, matchup, opposition AS batting_team,
           sum(coalesce(runs, 0))::BIGINT AS bowling_runs
    FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM bowling_data) GROUP BY ALL
)
SELECT *, CASE WHEN score_runs + over_runs + batting_runs + bowling_runs IS NULL THEN 'incomplete'
               WHEN over_runs <> score_runs THEN 'overs_differ'
               WHEN batting_runs > score_runs OR bowling_runs > score_runs THEN 'cards_exceed'
               ELSE 'ok' END AS status
FROM by_scores
FULL JOIN by_overs USING (round, grade, matchup, batting_team)
FULL JOIN by_batting USING (round, grade, matchup, batting_team)
FULL JOIN by_bowling USING (round, grade, matchup, batting_team)
WHERE grade IS NOT NULL AND batting_team IS NOT NULL
"""
