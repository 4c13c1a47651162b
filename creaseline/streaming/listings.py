"""Detect changes to fixture listings from pages that may arrive out of order."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from creaseline.functions.basic import alias_columns
from creaseline.operators.pages.captures import (
    parse_captures,
    filter_captures_with_html,
)
from creaseline.operators.pages.fixtures import listing_entries
from creaseline.schemas import to_ddl
from creaseline.streaming.feed import NO_TIMEOUT

CARD_CHANGE_SCHEMA = {
    "match_url": "string",
    "grade_url": "string",
    "revision": "bigint",
    "round": "int",
}
_LISTING_STATE_SCHEMA = (
    "recency array<bigint>, revision bigint, rounds map<string, int>"
)


def detect_card_changes(pages: DataFrame) -> DataFrame:
    """Emit the match cards inserted, updated or deleted by each fixtures page's latest capture.

    A null round marks a delete. For each card, the highest `revision` takes precedence.
    """

    def is_complete(card: Column) -> Column:
        return (
            card.match_url.isNotNull()
            & card["round"].isNotNull()
            & card.match_name.isNotNull()
        )

    cards = F.filter("entries", is_complete)
    listing_columns = alias_columns(
        recency=F.array(F.unix_micros("captured_at"), "snapshot_id"),
        urls=cards["match_url"],
        rounds=cards["round"],
    )
    listings = parse_captures(
        filter_captures_with_html(pages, "fixtures"), listing_entries()
    ).select("url", *listing_columns)
    return listings.groupBy("url").applyInPandasWithState(
        _update_listing_state,
        to_ddl(CARD_CHANGE_SCHEMA),
        _LISTING_STATE_SCHEMA,
        "append",
        NO_TIMEOUT,
    )


def _update_listing_state(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    recency, revision, previous_rounds = state.get if state.exists else ([], 0, {})
    rounds = previous_rounds
    for captures in arrivals:
        for _, capture_recency, urls, capture_rounds in captures.itertuples(
            index=False
        ):
            if capture_recency.tolist() > list(recency):
                url_rounds_desc = sorted(
                    zip(urls, capture_rounds.tolist()), reverse=True
                )
                recency, rounds = capture_recency.tolist(), dict(url_rounds_desc)
    state.update((list(recency), revision + 1, rounds))
    changed_urls = (
        url
        for url in previous_rounds | rounds
        if previous_rounds.get(url) != rounds.get(url)
    )
    if changes := [(url, *key, revision + 1, rounds.get(url)) for url in changed_urls]:
        yield pd.DataFrame(changes, columns=list(CARD_CHANGE_SCHEMA))
