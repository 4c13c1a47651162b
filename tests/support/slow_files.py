"""Reference CSV loader that parses files line by line with Python's csv module."""

import csv
import re
from collections import defaultdict

from creaseline.schemas import BALL_RUN_COLUMNS, TABLES, csv_columns
from tests.support.slow_values import parse_float, parse_int, score_innings

_ALIASES = {
    "batting_team": "current_batting",
    "over": "over_num",
    "wicket": "wicket_flag",
}


def parse_csv_line(line):
    try:
        return next(csv.reader([line], strict=True)) or [""]
    except csv.Error:
        return None


def _read_file(file):
    counts = dict.fromkeys(("blank_lines", "header_repeats", "bad_lines", "records"), 0)
    result = {**file, **counts, "rows": [], "bad": []}
    if file["tab"] not in TABLES or file["tab"] == "ladder":
        return {**result, "status": "unknown_tab"}
    if not file["content"]:
        return {**result, "status": "empty"}
    header_line, *lines = re.split(r"\r?\n", re.sub(r"\r?\n\Z", "", file["content"]))
    header = names = (
        parse_csv_line(header_line.removeprefix("\N{BYTE ORDER MARK}")) or []
    )
    required = csv_columns(file["tab"])
    if file["tab"] == "balls":
        names = [
            name if _ALIASES.get(name, name) in header else _ALIASES[name]
            for name in header
        ]
        required = ["matchup", *_ALIASES.values()]
    if not set(required) <= set(names):
        return {**result, "status": "missing_columns"}
    for line_no, line in enumerate(lines, 2):
        fields = parse_csv_line(line)
        if not line:
            result["blank_lines"] += 1
        elif fields == header:
            result["header_repeats"] += 1
        elif fields is None or len(fields) != len(header):
            result["bad"].append(line_no)
        else:
            metadata = {
                "file_id": file["file_id"],
                "line_no": line_no,
                "layout": file["layout"],
            }
            result["rows"].append({**dict(zip(names, fields)), **metadata})
    return dict(
        result, status="ok", bad_lines=len(result["bad"]), records=len(result["rows"])
    )


def _cast_row(row, tab, default):
    typed = dict(row)
    for name, dtype in csv_columns(tab).items():
        if dtype == "string":
            typed[name] = row.get(name) or None
        else:
            parse = parse_int if dtype == "int" else parse_float
            value = parse(row.get(name))
            typed[name] = (
                value if value is not None or name == "round" else parse(default)
            )
    return typed


class ReferenceFileLoader:
    """Compute the expected outputs for a set of CSV files. Rows may include extra keys."""

    def __init__(self, files):
        self.files = [
            _read_file(file) for file in {f["file_id"]: f for f in files}.values()
        ]

    def records(self, tab):
        return [
            row for file in self.files if file["tab"] == tab for row in file["rows"]
        ]

    def load(self, tab):
        rows = [_cast_row(row, tab, "0") for row in self.records(tab)]
        for row in rows:
            if tab == "scores":
                text = row["total_wickets"] or ""
                row["wickets"] = parse_int(text.replace("d", "")) or 0
                row["declared"] = int(text.endswith("d"))
            elif tab == "bowling_data":
                row["economy_rate"] = None
                if row["layout"] == "shifted":
                    row.update(
                        runs=row["wickets"],
                        wickets=row["runs"],
                        economy_rate=row["wides"],
                    )
                    row.update(wides=row["no_balls"], no_balls=0.0)
                row.update(runs_conceded=row["runs"], wickets_taken=row["wickets"])
                row.update(wides_count=row["wides"])
        return rows

    def leaderboards(self):
        return [
            {
                **_cast_row(row, tab, None),
                "category": tab[:7],
                "total": parse_int(row[metric]),
            }
            for tab, metric in (
                ("batting_champions", "runs"),
                ("bowling_champions", "wkts"),
            )
            for row in self.records(tab)
        ]

    def deliveries(self):
        return [
            {**_cast_row(row, "balls", "0"), "ball_seq": ball_seq}
            | {"over_num": _cast_row(row, "balls", "-1")["over_num"]}
            for file in self.files
            if file["tab"] == "balls"
            for ball_seq, row in enumerate(reversed(file["rows"]), 1)
        ]

    def delivery_metrics(self):
        innings = defaultdict(list)
        key_columns = ("file_id", "round", "grade", "matchup", "current_batting")
        for row in reversed(self.records("balls")):
            ball = _cast_row(row, "balls", "0")
            if all(ball[name] is not None for name in key_columns if name in row):
                ball["total"] = sum(ball[name] for name in BALL_RUN_COLUMNS)
                ball["over_num"] = _cast_row(row, "balls", "-1")["over_num"]
                ball["batting_team"] = ball["current_batting"]
                innings[tuple(ball[name] for name in key_columns)].append(ball)
        return [ball for balls in innings.values() for ball in score_innings(balls)]

    def layout_checks(self):
        for file in self.files:
            if (file["tab"], file["status"]) == ("bowling_data", "ok"):
                columns = ("overs", "wickets", "wides")
                figures = [
                    [parse_float(row[name]) for name in columns] for row in file["rows"]
                ]
                diffs = [
                    abs(wides - 6 * wickets / (6 * int(overs) + round(overs % 1 * 10)))
                    for overs, wickets, wides in figures
                    if None not in (overs, wickets, wides)
                    and overs >= 1
                    and wickets > 0
                ]
                n_economy = sum(diff < 0.011 for diff in diffs)
                mismatch = bool(diffs) and (n_economy > len(diffs) / 2) != (
                    file["layout"] == "shifted"
                )
                yield {
                    **file,
                    "n_checked": len(diffs),
                    "n_economy": n_economy,
                    "mismatch": mismatch,
                }
