"""Test name resolution and dismissal credits on hand-built scorecards. All names are fictional."""

from creaseline.operators.credits import bowlers_by_phase, dismissal_credits


def make_bowling_card(table, *names, **overrides):
    return table(
        "bowling_data", *({"bowler_name": name, **overrides} for name in names)
    )


def test_abbreviated_bowler_name_resolves_only_when_unique_in_innings(table):
    bowling = make_bowling_card(
        table, "Ula van Roe", " Ula van Roe\xa0", "Al Poe", "Amy Poe", "B Doe", "Bo Doe"
    )
    bowling = bowling.union(
        make_bowling_card(table, "Cy Moe", "𝔸da Loe", innings_seq=2)
    )
    overs = [
        ("U van Roe ", 1, 0, 4),
        ("Ula van Roe", 1, 10, None),
        ("U van Roe", 1, 11, None),
        ("A Poe", 1, 31, 1),
        ("B Doe", 1, 30, 2),
        ("C Moe", 1, -1, 3),
        ("𝔸 Loe", 2, 1, 5),
        (" ", 1, 1, 9),
        (None, 1, 1, 9),
    ]
    columns = ("bowler_for_row", "innings_seq", "over_num", "runs")
    figures = bowlers_by_phase(
        table("overs", *(dict(zip(columns, row)) for row in overs)), bowling
    )
    assert sorted(figures.drop("grade", "wickets").collect()) == [
        ("A Poe", "death", 1, 1, 1, 1.0),
        ("B Doe", "middle", 1, 0, 2, 2.0),
        ("C Moe", "powerplay", 1, 1, 3, 3.0),
        ("Ula van Roe", "middle", 1, 0, 0, None),
        ("Ula van Roe", "powerplay", 2, 0, 4, 4.0),
        ("𝔸da Loe", "powerplay", 1, 0, 5, 5.0),
    ]


def test_each_dismissal_type_credits_the_correct_players(table):
    dismissals = [
        " B:U Roe (c: Nobody b: Nobody)",
        "LBW: Ula Roe",
        "c&b: U Roe",
        "c: K Poe b: U Roe",
        "c: b: U Roe",
        "St:K Poe B:U Roe",
        "Run Out (K Poe) (direct hit)",
        *("c: K Poe", "run out (K Poe", "run out ()", "b: "),
        *("hit wicket b: U Roe", "not out", None),
    ]
    batting = table(
        "batting_data",
        *({"batsman_name": "Kit Poe", "how_out": text} for text in dismissals)
    )
    assert sorted(
        dismissal_credits(batting, make_bowling_card(table, "Ula Roe")).collect()
    ) == [
        ("Kit Poe", "1st", 0, 0, 0, 0, 0, 1, 1, 1),
        ("Ula Roe", "1st", 6, 1, 1, 3, 1, 1, 0, 0),
    ]
