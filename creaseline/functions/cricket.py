"""Column expressions that parse cricket labels, scores, overs, dismissals and commentary."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from creaseline.functions.basic import flag
from creaseline.functions.text import SPACE, strip, to_int

# Divisions, from highest to lowest.
GRADES = ("1st", "2nd", "3rd", "4th")

# Innings phases, and the last over of the powerplay and middle phases.
PHASES = ("powerplay", "middle", "death")
LAST_POWERPLAY_OVER = 10
LAST_MIDDLE_OVER = 30

BALLS_PER_OVER = 6
WICKETS_PER_INNINGS = 10
UNKNOWN_OVER = -1
DID_NOT_BAT = "did not bat"


def base_team(label: Column | str) -> Column:
    """Extract the club name from an innings label, e.g. "AAA" from "2nd AAA"."""
    return strip(F.regexp_replace(label, rf"\A[0-9]+(?:st|nd|rd|th){SPACE}", ""))


def grade_number(grade: Column | str) -> Column:
    """Map a grade to its level from 1 to 4, or null if it is not recognised."""
    levels = [
        F.lit(part) for level, name in enumerate(GRADES, 1) for part in (name, level)
    ]
    return F.try_element_at(F.create_map(*levels), grade)


def extract_grade(text: Column) -> Column:
    """Extract the first grade that appears as a whole word, lowercased, or null if there is none."""
    pattern = rf"(?i)(?<![\p{{L}}\p{{N}}_])({'|'.join(GRADES)})(?![\p{{L}}\p{{N}}_])"
    return F.lower(F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0))


def over_phase(over_num: Column) -> Column:
    """Map an over number to its innings phase. All match formats use the same cutoffs."""
    powerplay, middle, death = PHASES
    return (
        F.when(over_num <= LAST_POWERPLAY_OVER, powerplay)
        .when(over_num <= LAST_MIDDLE_OVER, middle)
        .otherwise(death)
    )


def legal_balls(overs: Column) -> Column:
    """Convert overs notation to a ball count, e.g. 3.2 (three overs and two balls) to 20."""
    full_overs = F.floor(overs).cast("double")
    return (full_overs * BALLS_PER_OVER + F.rint((overs - full_overs) * 10)).try_cast(
        "bigint"
    )


def parse_score(score: Column) -> dict[str, Column]:
    """Parse a wickets-first score such as "6-180", "9d-311" or "143" (all out)."""
    parts = F.split(F.regexp_replace(score, r"[dD]\z", ""), "-", 2)
    wickets = F.when(F.size(parts) == 2, strip(parts[0])).otherwise(
        str(WICKETS_PER_INNINGS)
    )
    return {
        "total_runs": to_int(F.element_at(parts, -1)),
        "total_wickets": wickets,
        "declared_in_text": score.rlike("[0-9][dD]"),
    }


def parse_wickets(total_wickets: Column) -> dict[str, Column]:
    """Parse a string such as "9d" into a wicket count (0 if unparseable) and a declaration flag."""
    return {
        "wickets": F.coalesce(to_int(F.translate(total_wickets, "d", "")), F.lit(0)),
        "declared": flag(total_wickets.endswith("d")),
    }


def classify_dismissal_fine(dismissal: Column) -> Column:
    """Map dismissal text to one of eleven categories. Expects trimmed, lowercase input."""
    return (
        F.when(dismissal.isNull(), "unknown")
        .when(dismissal == DID_NOT_BAT, "did_not_bat")
        .when(dismissal == "not out", "not_out")
        .when(dismissal.startswith("b:"), "bowled")
        .when(dismissal.startswith("lbw:"), "lbw")
        .when(dismissal.contains("run out"), "run_out")
        .when(dismissal.startswith("st:"), "stumped")
        .when(dismissal.startswith("c:") | dismissal.contains("c&b"), "caught")
        .when(dismissal.contains("hit wicket"), "hit_wicket")
        .when(dismissal.contains("retired"), "retired")
        .otherwise("other")
    )


def classify_dismissal_coarse(dismissal: Column) -> Column:
    """Map lowercase dismissal text to one of five categories. Whitespace is not trimmed."""
    return (
        F.when(
            dismissal.contains(DID_NOT_BAT) | dismissal.contains("not out"), "not_out"
        )
        .when(dismissal.contains("run out"), "run_out")
        .when(dismissal.startswith("c:") | dismissal.startswith("c&b:"), "caught")
        .when(dismissal.startswith("b:") | dismissal.startswith("lbw:"), "bowled_lbw")
        .otherwise("other")
    )


def extract_bowler_from_summary(summary: Column) -> Column:
    """Extract the bowler from an over summary like "Bowler: A Roe. 4 runs"; empty if absent."""
    return strip(F.regexp_extract(summary, r"(?i)Bowler:([^.]*+)\.", 1))


def extract_bowler_from_message(message: Column) -> Column:
    """Extract the bowler from commentary like "Out! Caught. A Roe to B Doe"; empty if absent."""
    pattern = r"(?s)\A(?:Out![^.]*+\.|(?!Out!))(.*?)(?i: to )"
    return strip(F.regexp_extract(message, pattern, 1))
