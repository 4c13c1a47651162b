"""Build a deliberately corrupted copy of a season. All injected test data is synthetic."""

import random

from creaseline.schemas import MATCH_TABLES, TABLES
from tests.support import made_up_pages as site
from tests.support.rows import read_rows, write_rows

SKEWED_MATCH = {"round": 3, "grade": "2nd", "matchup": "HOT vs KEY"}

_LABEL_COLUMNS = ("batting_team", "current_batting", "bowling_team", "opposition")
_LABELS = [
    None,
    "",
    " ",
    "2nd\xa0AAA",
    "3rd 2nd AAA",
    " 1st AAA",
    "AAA \n",
    "2ND AAA",
    "É𝔸",
]
_TEXTS = ["", " pad ", 'say "hi", \\', "two\nlines", "cr\r\nlf", "lone\rcr", "#x", '"']
_COUNTS = [None, 0, -1, -7, 2_000_000_000]
_FRACTIONS = [None, float("nan"), 0.0, -1.5, 0.25, 3.6]
_EDGE_CASE_VALUES = {
    "grade": ["5th", "1ST", ""],
    "total_wickets": [
        None,
        "",
        "d",
        "dd3d",
        "9d ",
        "\xa07.9",
        "-1",
        "1e1",
        "+3",
        "٣",
        "9" * 12,
    ],
    "how_out": [
        None,
        "",
        " did not bat\t",
        "DID NOT BAT",
        "\xa0B: x",
        "retired not out",
        "C&B x",
    ],
    "bowler_for_row": _TEXTS,
    "player": [None, "Same, Name"],
    "over_num": [0, -1, 400],
    "wicket_flag": [None, 2, -1],
    **dict.fromkeys(_LABEL_COLUMNS, _LABELS),
    **dict.fromkeys(
        ("total_runs", "runs", "balls", "fours", "wickets", "byes"), _COUNTS
    ),
    **dict.fromkeys(("overs", "no_balls", "avg"), _FRACTIONS),
}


def _corrupt_rows(table, rows, rng):
    if table == "balls":
        rows = list({row["ball_seq"]: row for row in rows[:30_000]}.values())
    for row in rows:
        if "matchup" in row and rng.random() < 1 / 3:
            team_labels = {
                col: rng.choice(["HOT", "KEY"]) for col in row if col in _LABEL_COLUMNS
            }
            row.update(SKEWED_MATCH, **team_labels)
        for column, values in _EDGE_CASE_VALUES.items():
            if column in row and rng.random() < 0.02:
                row[column] = rng.choice(values)
    duplicates = rng.sample(rows, len(rows) // 20) + [rows[len(rows) // 2]] * (
        len(rows) // 4
    )
    if table in MATCH_TABLES:
        duplicates = [
            {**row, "row_id": 2**40 + 1000 * i} for i, row in enumerate(duplicates)
        ]
    return rows + duplicates


def _make_edge_case_pages():
    cards = [site.match_card(f"odd/{number}?a=1&amp;b=2") for number in range(1, 6)]
    cards += [site.match_card(""), site.match_card("odd/x", " ")]
    fixtures = (
        site.section("Around 99999999999", site.match_card("odd/overflow"))
        + site.section("ROUND&nbsp; 007, was round 2", *cards)
        + site.section(
            "Round 3",
            site.match_card("odd/2?a=1&b=2", "Caf&eacute; <b>XI</b>", "&#x1F3CF;"),
        )
        + site.section("Finals", site.match_card("odd/finals"))
    )
    captions = (
        "\n1st&nbsp;AAA <br/> 9d - 311 ",
        "<span>1st <span>BBB</span></span>",
        "<span>2nd AAA</span><br>218D",
        "",
        "<span>AAA</span><span>-3--4.5</span>",
    )
    hidden_markup = f"<!-- {site.over('Over 8')} --><script>let a = '{site.over('Over 9')}'</script>"
    overs = hidden_markup + "".join(
        [
            '<p title="a > b <!-- <td>" data-x="<article>">x</p>',
            site.over("OVER\t3", " 4.9 ", "W", summary="bowler: A. Roe."),
            site.over(
                "Super over",
                "-2",
                summary="Bowler: .",
                message="Out! Bowled. B Doe TO C",
            ),
            site.over(
                "Over 1", "nan", summary="Bowler: no stop", message="Out! gone to slip"
            ),
            site.over(
                "Over 1", "1<b>2</b>", message="D O&apos;Hara &amp;amp; Son to E"
            ),
            site.over("Over 2", "9999999999", message="1 &lt; 2 & <i>3</i>   to all"),
        ]
    )
    batting = site.scorecard(
        ["A <b>Roe</b>", "not out", "4*5*", "7.0", "-", ""],
        ["B Doe", "Did Not Bat", "1", "2", "3", "4"],
        ["extras", "9"],
        ["1-23", "fall"],
        ["&nbsp;", "blank"],
        ["Lonely"],
        ["C &quot;Kid&quot; Poe", "c: X<br>b: Y"],
    )
    bowling = site.scorecard(
        ["Total", "3.2", "0", "14", "2", "4.2", "1.5"], ["E Moe", "x"]
    )
    malformed_names = ("21st XI", "x4th_ 3RD-XI")
    ladder = site.ladder_row("1.0", "Aaa &amp; Co", 4, "24.5", "-0.3", "x")
    ladder += site.ladder_row("", "")
    pages = [
        ("odd/grade", "fixtures", fixtures, None),
        (
            "odd/1?a=1&b=2",
            "ball_by_ball",
            site.match_page(overs, captions, names=malformed_names),
            3,
        ),
        ("odd/1?a=1&b=2", "scorecard", site.match_page(batting + bowling, captions), 3),
        ("odd/2?a=1&b=2", "ball_by_ball", site.match_page(overs), 9),
        ("odd/2?a=1&b=2", "scorecard", site.match_page(batting), 2),
        (
            "odd/3?a=1&b=2",
            "ball_by_ball",
            site.match_page(tag="Match <i>abandoned</i>"),
            1,
        ),
        ("odd/4?a=1&b=2", "ball_by_ball", site.match_page(captions=captions[:1]), 1),
        ("odd/4?a=1&b=2", "scorecard", "", None),
        ("odd/5?a=1&b=2", "ball_by_ball", site.match_page(), 1),
        ("odd/5?a=1&b=2", "scorecard", site.match_page(), 1),
        ("odd/finals", "ball_by_ball", site.match_page(overs), 1),
        ("odd/table", "ladder", ladder, None),
        (
            "odd/table",
            "batting_stats",
            site.leaderboard_row("=2", "Roe,\n A", "12.7") * 2,
            None,
        ),
        ("odd/table", "bowling_stats", "<p>No data</p>", None),
        ("odd/table", "gallery", ladder, None),
    ]
    return [site.capture(10**9 + i, *page) for i, page in enumerate(pages)]


def _make_edge_case_files():
    scores_header = (
        "total_wickets,extra,round,grade,matchup,opposition,batting_team,total_runs"
    )
    score_lines = [
        '9d,, 3.0 ,1st,"A, ""B"" vs C",C,A,311.9',
        '"","",x, 1st ,m,,\\,99999999999',
        '"total_wickets",extra,round,grade,matchup,opposition,batting_team,"total_runs"',
        "",
        " ",
        '8D,,3,1st,m,O"Hara,B,45*',
        '1,,3,1st,m,A,B,"7',
        "1,,3,1st,m,A,B,7,",
    ]
    balls_header = "wicket,over,over_num,matchup,batting_team,grade,byes"
    ball_lines = ["0,9,2,m,A,1st,4", "1,9,x,m,A,1st,", "0,9,1,m,A,,1", "2,9,1,m,,1st,1"]
    files = [
        (
            "scores",
            "\N{BYTE ORDER MARK}" + "\r\n".join([scores_header, *score_lines]) + "\n\n",
        ),
        ("scores", scores_header),
        ("scores", "\n"),
        ("scores", '"round,grade'),
        ("scores", scores_header.upper()),
        ("balls", "\n".join([balls_header, *ball_lines, "1,9,1,m,A,1st,2"])),
        ("balls", "matchup,over\nm,1"),
        (
            "overs",
            "round,grade,matchup,opposition,batting_team,over,bowler_for_row,runs,wickets",
        ),
        (
            "batting_champions",
            'rank,player,club,grade,runs,avg\n-,"Roe, A",,1st,nan,' + "9" * 400,
        ),
        ("ladder", "position\n1"),
    ]
    return [
        {"file_id": 10**9 + i, "file_name": "odd.csv", "tab": tab, "content": content}
        for i, (tab, content) in enumerate(files)
    ]


def write_corrupted_season(season_folder, output_folder):
    """Write the corrupted tables with rows in random order and return the output folder."""
    rng = random.Random(7)
    extra_rows = {
        "page_snapshots": _make_edge_case_pages(),
        "csv_files": _make_edge_case_files(),
    }
    for table in [table for table in TABLES if table != "ladder"]:
        rows = read_rows(season_folder, table)
        if table in extra_rows:
            rows += 3 * extra_rows[table]
        elif table not in ("match_ledger", "feature_registry"):
            rows = _corrupt_rows(table, rows, rng)
        rng.shuffle(rows)
        write_rows(output_folder / f"{table}.parquet", table, rows)
    return str(output_folder)
