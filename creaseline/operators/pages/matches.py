"""Validate match page captures and extract their listed and selected innings.

A match page has a toggle for every innings, but only contains the overs or scorecards for the
selected one.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.basic import (
    let,
    alias_columns,
    record,
    with_column_no_pushdown,
)
from creaseline.functions.cricket import base_team, extract_grade, parse_score
from creaseline.functions.markup import (
    contains,
    find,
    find_all,
    find_text,
    find_texts,
    extract_text,
)
from creaseline.operators.pages import selectors as site
from creaseline.operators.pages.captures import newest, page_markup

BALL_BY_BALL = "ball_by_ball"
SCORECARD = "scorecard"
MATCH_KINDS = (BALL_BY_BALL, SCORECARD)

FAILED_STATUSES = ("no_html", "no_innings")
FINAL_STATUSES = ("usable", "abandoned")


def _parse_caption(caption: Column) -> Column:
    """Parse a toggle's label and score from its caption spans, falling back to text lines."""

    def build_toggle(parts: Column) -> Column:
        label, score = (
            F.coalesce(F.get(parts["spans"], i), F.get(parts["lines"], i), F.lit(""))
            for i in (0, 1)
        )
        return record(label=label, score_text=score)

    spans = find_texts(caption, site.SPAN)
    lines = F.split(extract_text(caption), "\n")
    return let(record(spans=spans, lines=lines), build_toggle)


def parse_match_pages(pages: DataFrame, *kinds: str) -> DataFrame:
    """Parse captures of the given kinds into `status`, `grade`, `toggles` and visible `markup`.

    The status is `no_html`, `abandoned`, `unfinished`, `no_innings` or `usable`. Drop `markup`
    before shuffling or storing the result.
    """
    markup, tag = F.col("markup"), F.col("tag")
    captions = F.transform(
        find_all(markup, *site.TOGGLE), lambda toggle: find(toggle, site.CAPTION)
    )
    is_tab_missing = (F.col("kind") == BALL_BY_BALL) & ~contains(
        markup, site.BALL_BY_BALL_TAB
    )
    status = (
        F.when(markup.isNull(), "no_html")
        .when(tag.contains("ABANDONED"), "abandoned")
        .when(tag.isNull() | tag.contains("UPCOMING"), "unfinished")
        .when((F.size("toggles") < 2) | is_tab_missing, "no_innings")
        .otherwise("usable")
    )
    column_exprs = {
        "markup": page_markup(),
        "tag": F.upper(find_text(markup, site.COMPLETED_TAG)),
        "toggles": F.transform(captions, _parse_caption),
        "status": status,
    }
    parsed_df = pages.filter(F.col("kind").isin(*kinds))
    for name, expr in column_exprs.items():
        parsed_df = with_column_no_pushdown(parsed_df, name, expr)
    team_names = F.array_join(find_texts(markup, site.TEAM_NAME), " ")
    return parsed_df.withColumn("grade", extract_grade(team_names)).drop("html", "tag")


def match_page_status(pages: DataFrame) -> DataFrame:
    """Return the status, grade and toggle count of each distinct match page capture."""
    n_toggles = F.coalesce(F.array_size("toggles"), F.lit(0)).alias("n_toggles")
    parsed_df = parse_match_pages(pages, *MATCH_KINDS)
    return parsed_df.select(
        "snapshot_id", "url", "kind", "status", "grade", n_toggles
    ).distinct()


def usable(parsed_df: DataFrame) -> DataFrame:
    """Filter to parseable captures of completed matches and rename `url` to `match_url`."""
    return parsed_df.filter(F.col("status") == "usable").withColumnRenamed(
        "url", "match_url"
    )


def with_innings_details(captures: DataFrame) -> DataFrame:
    """Replace `toggles` with the label, score, matchup and opposition of toggle `innings_seq`."""
    toggle = F.get("toggles", F.col("innings_seq") - 1)
    first_label, second_label = (F.get("toggles", i)["label"] for i in (0, 1))
    bats_first = base_team(toggle["label"]) == base_team(first_label)
    detail_cols = alias_columns(
        label=toggle["label"],
        score_text=toggle["score_text"],
        matchup=F.concat(first_label, F.lit(" vs "), second_label),
        opposition=F.when(bats_first, second_label).otherwise(first_label),
    )
    return captures.select("*", *detail_cols).drop("toggles")


def explode_innings(captures: DataFrame) -> DataFrame:
    """Explode each usable capture into one row per toggle, numbered by `innings_seq`."""
    innings_seq = F.explode(F.sequence(F.lit(1), F.size("toggles")))
    return with_innings_details(captures.withColumn("innings_seq", innings_seq))


def get_selected_innings(captures: DataFrame) -> DataFrame:
    """Return each usable capture's selected innings, dropping captures with no matching toggle."""
    return with_innings_details(
        captures.filter(F.col("innings_seq").between(1, F.size("toggles")))
    )


def parse_latest_bodies(
    pages: DataFrame, headers: DataFrame, parse_body: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `parse_body` to the latest usable capture of each innings of each match.

    Captures are selected using the stored `headers`, so no other bodies are parsed. The pages are
    not shuffled as long as the selected headers are small enough for Spark to broadcast.
    """
    latest_headers = newest(
        get_selected_innings(usable(headers)), "match_url", "innings_seq"
    )
    captures = pages.select("snapshot_id", "html").join(latest_headers, "snapshot_id")
    bodies = parse_body(
        with_column_no_pushdown(captures, "markup", page_markup()).drop("html")
    )
    return newest(bodies, "snapshot_id")


def get_latest_listed_innings(captures: DataFrame) -> DataFrame:
    """Return all innings listed in each match's latest usable capture."""
    return explode_innings(newest(captures, "match_url"))


def extract_innings(pages: DataFrame) -> DataFrame:
    """Extract the toggles of each distinct usable capture, with matchup and opposition."""
    innings = explode_innings(usable(parse_match_pages(pages, *MATCH_KINDS)))
    toggle_seq = F.col("innings_seq").alias("toggle_seq")
    detail_cols = ("label", "score_text", "matchup", "opposition")
    return innings.select("snapshot_id", toggle_seq, *detail_cols).distinct()


def score_rows(innings: DataFrame) -> DataFrame:
    """Add the batting team and innings total parsed from each innings' toggle."""
    return innings.withColumns(
        {"batting_team": F.col("label"), **parse_score(F.col("score_text"))}
    )
