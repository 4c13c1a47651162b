"""Table schemas, with columns in storage order."""

from collections.abc import Mapping

Columns = Mapping[str, str]

MATCH_KEY = ("round", "grade", "matchup")
TEAM_KEY = (*MATCH_KEY, "team")
MATCH_TABLES = ("scores", "overs", "batting_data", "bowling_data")
BATTING_LABELS = {
    "scores": "batting_team",
    "overs": "current_batting",
    "batting_data": "batting_team",
    "bowling_data": "opposition",
}
LEADERBOARDS = {"batting": "batting_champions", "bowling": "bowling_champions"}
LEADERBOARD_TOTALS = {"batting": "runs", "bowling": "wkts"}

# Row ordering columns. CSV files omit these and rely on line order instead.
POSITION_COLUMNS = ("row_id", "innings_seq", "row_seq", "ball_seq")

MATCH_COLUMNS: Columns = {"round": "int", "grade": "string", "matchup": "string"}
_STORED_ROW_COLUMNS = {"row_id": "bigint", **MATCH_COLUMNS, "opposition": "string"}
_LEADERBOARD_PLAYER_COLUMNS = {
    "rank": "int",
    "player": "string",
    "club": "string",
    "grade": "string",
}

TABLES: Mapping[str, Columns] = {
    "scores": {
        **_STORED_ROW_COLUMNS,
        "batting_team": "string",
        "total_runs": "int",
        "total_wickets": "string",
        "innings_seq": "int",
    },
    "overs": {
        **_STORED_ROW_COLUMNS,
        "current_batting": "string",
        "over_num": "int",
        "bowler_for_row": "string",
        "runs": "int",
        "wickets": "int",
        "innings_seq": "int",
    },
    "batting_data": {
        **_STORED_ROW_COLUMNS,
        "batting_team": "string",
        "batsman_name": "string",
        "runs": "int",
        "balls": "int",
        "fours": "int",
        "sixes": "int",
        "how_out": "string",
        "innings_seq": "int",
        "row_seq": "int",
    },
    "bowling_data": {
        **_STORED_ROW_COLUMNS,
        "bowling_team": "string",
        "bowler_name": "string",
        "overs": "double",
        "maidens": "int",
        "runs": "int",
        "wickets": "int",
        "wides": "double",
        "no_balls": "double",
        "innings_seq": "int",
        "row_seq": "int",
    },
    "balls": {
        "ball_seq": "bigint",
        **MATCH_COLUMNS,
        "current_batting": "string",
        "over_num": "int",
        "runs": "int",
        "wides": "int",
        "noballs": "int",
        "byes": "int",
        "legbyes": "int",
        "wicket_flag": "int",
    },
    "batting_champions": {
        **_LEADERBOARD_PLAYER_COLUMNS,
        "runs": "int",
        "avg": "double",
    },
    "bowling_champions": {
        **_LEADERBOARD_PLAYER_COLUMNS,
        "wkts": "int",
        "avg": "double",
    },
    "ladder": {
        "position": "int",
        "team": "string",
        "grade": "string",
        "played": "int",
        "points": "double",
        "nrr": "double",
        "wins": "int",
        "losses": "int",
        "draws": "int",
    },
    "match_ledger": {"job": "string", "match_url": "string", "batch_id": "bigint"},
    "csv_files": {
        "file_id": "bigint",
        "file_name": "string",
        "tab": "string",
        "layout": "string",
        "content": "string",
    },
    "feature_registry": {
        "feature": "string",
        "feature_group": "string",
        "iteration": "string",
        "description": "string",
    },
    "page_snapshots": {
        "snapshot_id": "bigint",
        "url": "string",
        "kind": "string",
        "grade": "string",
        "innings_seq": "int",
        "captured_at": "timestamp",
        "html": "string",
    },
}

# Aliases that scoring apps use for three of the `balls` columns.
BALL_ALIASES = {
    "current_batting": "batting_team",
    "over_num": "over",
    "wicket_flag": "wicket",
}
BALL_REQUIRED_COLUMNS = ("matchup", "current_batting", "over_num", "wicket_flag")
BALL_RUN_COLUMNS = ("runs", "wides", "noballs", "byes", "legbyes")


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source_name: str, missing: list[str]):
        super().__init__(f"{source_name} lacks required columns: {', '.join(missing)}")
        self.missing = missing


def to_ddl(columns: Columns) -> str:
    """Format the columns as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def csv_columns(table: str) -> Columns:
    """Return the table's CSV schema, which excludes the row ordering columns."""
    return {
        name: dtype
        for name, dtype in TABLES[table].items()
        if name not in POSITION_COLUMNS
    }
