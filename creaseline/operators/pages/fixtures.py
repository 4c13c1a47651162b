"""Extract the index of matches and their rounds from fixture listings."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.basic import let, record
from creaseline.functions.markup import find_attribute_values, find_all, find_text
from creaseline.functions.text import empty_to_null, extract_number_after
from creaseline.operators.pages import selectors as site
from creaseline.operators.pages.captures import (
    newest,
    page_markup,
    parse_latest_captures,
)
from creaseline.operators.relational import first_per_group


def _parse_section_cards(section: Column) -> Column:
    def parse_cards(round_number: Column) -> Column:
        def parse_card(card: Column, link: Column) -> Column:
            home = let(find_text(card, *site.HOME_NAME), empty_to_null)
            away = let(find_text(card, *site.AWAY_NAME), empty_to_null)
            return record(
                match_url=empty_to_null(link),
                round=round_number,
                match_name=F.concat(home, F.lit(" V "), away),
            )

        links = find_attribute_values(section, site.MATCH_CARD, "href")
        return F.zip_with(find_all(section, site.MATCH_CARD), links, parse_card)

    return let(
        extract_number_after("Round", find_text(section, *site.SECTION_HEADING)),
        parse_cards,
    )


def listing_entries() -> Column:
    """Parse the match cards on a captured fixtures page."""
    return F.flatten(
        F.transform(find_all(page_markup(), site.SECTION), _parse_section_cards)
    )


def parse_listings(pages: DataFrame, cutoffs: Sequence[datetime] = ()) -> DataFrame:
    """Return the latest capture of each fixtures page, with its match cards parsed as `entries`.

    With `cutoffs`, also include the latest capture before each cutoff. Each capture appears once.
    """
    return parse_latest_captures(pages, ["fixtures"], listing_entries(), cutoffs)


def explode_match_cards(listings: DataFrame) -> DataFrame:
    """Return one row per match card, dropping cards missing a round, either team or a link."""
    return listings.select(
        F.col("url").alias("grade_url"), F.inline("entries")
    ).dropna()


def fixtures_from_listings(listings: DataFrame) -> DataFrame:
    """Deduplicate the output of `explode_match_cards` by match, keeping the lowest round."""
    cards = explode_match_cards(listings)
    deduplicated_df = first_per_group(
        cards, ["match_url"], "round", "grade_url", "match_name"
    )
    return deduplicated_df.select("match_url", "round", "match_name", "grade_url")


def extract_fixtures(pages: DataFrame) -> DataFrame:
    """Extract `match_url`, `round`, `match_name` and `grade_url` for each currently listed match.

    Also accepts the output of `parse_listings`, which is not parsed again.
    """
    is_parsed = "entries" in pages.columns
    return fixtures_from_listings(
        newest(pages, "url") if is_parsed else parse_listings(pages)
    )


def attach_round(df: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Join the fixture's `round` onto each row, dropping rows for unlisted matches."""
    # Use a sort-merge join: both sides grow with the season and far exceed Spark's file-based
    # size estimates.
    return df.join(fixtures.select("match_url", "round").hint("merge"), "match_url")
