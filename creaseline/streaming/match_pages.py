"""Streaming ingestion of match pages, processing each innings exactly once.

The first usable capture of an innings is kept, and later ones are ignored. Its rows are stored
while a fixtures page lists the match, under the listed round. One streaming query tracks listing
changes. A second keeps each match's cards and parsed innings in Spark's state store, and emits an
innings when it is first ready to store and whenever its round changes. Each of its micro-batches is
a run of the job, which writes new partitions and never reads the match tables.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState

from creaseline.functions.basic import alias_columns
from creaseline.functions.cricket import parse_score
from creaseline.operators import ledger as ledgers
from creaseline.operators.pages import matches
from creaseline.operators.pages.captures import repartition_for_parsing
from creaseline.operators.pages.matches import BALL_BY_BALL, SCORECARD
from creaseline.plans.page_jobs import MatchTableSpec, PageJob
from creaseline.runtime import (
    run_concurrently,
    map_concurrently,
    create_small_df,
    stage,
)
from creaseline.schemas import TABLES, to_ddl
from creaseline.sources.runs import WITHDRAWN, read_ledger
from creaseline.sources.warehouse import Warehouse
from creaseline.streaming.feed import (
    BUCKET,
    NO_TIMEOUT,
    PACKED_STATE,
    ChangeLog,
    Feed,
    state_bucket,
    read_state,
    create_checkpointed_writer,
    get_stream_warehouse,
    write_state,
)
from creaseline.streaming.listings import CARD_CHANGE_SCHEMA, detect_card_changes

# Ledger outcome for a match written only by this stream, which may still add innings to it.
STREAMED = "streamed"

_INNINGS_KEY = ["match_url", "innings_seq"]
_PENDING_INNINGS_SCHEMA = {
    "capture": "string",
    "round": "int",
    "replaces": "boolean",
    "is_recorded": "boolean",
}


def _array_size(column_name: str) -> Column:
    return F.size(column_name).cast("bigint")


def _array_sum(column_name: str) -> Column:
    return F.aggregate(
        F.array_compact(column_name), F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )


# Control totals that each job reports for an ingested innings.
_CONTROL_TOTALS: dict[str, Callable[[], list[Column]]] = {
    BALL_BY_BALL: lambda: alias_columns(
        total_runs=parse_score(F.col("score_text"))["total_runs"],
        n_overs=_array_size("overs"),
        over_runs=_array_sum("overs.runs"),
    ),
    SCORECARD: lambda: alias_columns(
        batting_rows=_array_size("batting"),
        bowling_rows=_array_size("bowling"),
        batting_runs=_array_sum("batting.runs"),
        bowling_wickets=_array_sum("bowling.wickets"),
    ),
}


class MatchPageStream:
    """Streaming version of a page job, writing to the same tables and ledger as the batch version.

    The batch and streaming versions of a job may alternate, but must not run concurrently.
    """

    def __init__(
        self, job: PageJob, warehouse: Warehouse, prior_ledger: DataFrame | None = None
    ):
        self.job = job
        self.warehouse = warehouse
        self.prior_ledger = prior_ledger
        self.home = get_stream_warehouse(warehouse, job.name)
        self.ledger = job.ledger(warehouse)
        empty_captures_df = self._parse(
            create_small_df(warehouse.spark, [], TABLES["page_snapshots"])
        )
        self._capture_schema = empty_captures_df.schema
        totals_df = self._control_totals(
            empty_captures_df.withColumn("round", F.lit(0))
        )
        self._taken = ChangeLog(self.home, dict(totals_df.dtypes), _INNINGS_KEY)

    def run(self, feed: Feed) -> DataFrame:
        """Ingest new pages from the feed and return the result of `report`."""
        spark = self.warehouse.spark
        listings_warehouse = self.home.within("listings")
        pages_df = feed.read(spark, TABLES["page_snapshots"])
        cards_feed = Feed(f"{listings_warehouse.root}/cards")
        cards_writer = create_checkpointed_writer(
            detect_card_changes(pages_df), listings_warehouse
        ).format("parquet")
        feed.run(
            lambda: cards_writer.option("path", cards_feed.path),
            lambda: self._ingesting(
                pages_df, cards_feed.read(spark, CARD_CHANGE_SCHEMA)
            ),
        )
        return self.report()

    def report(self) -> DataFrame:
        """Return the control totals and current round of each ingested innings still listed."""
        return self._taken.current().where(F.isnotnull("round")).drop("batch_id")

    def _parse(self, pages_df: DataFrame) -> DataFrame:
        """Return failed captures, plus usable innings captures with their parsed bodies."""
        is_usable = F.col("status") == "usable"
        has_innings = is_usable & F.col("innings_seq").between(1, F.size("toggles"))
        captures_df = (
            matches.parse_match_pages(pages_df, self.job.name)
            .where(has_innings | F.col("status").isin(*matches.FAILED_STATUSES))
            .withColumn("markup", F.when(is_usable, F.col("markup")))
        )
        return self.job.read_body(matches.with_innings_details(captures_df)).drop(
            "captured_at"
        )

    def _control_totals(self, innings_df: DataFrame) -> DataFrame:
        url, team = alias_columns(match_url=F.col("url"), batting_team=F.col("label"))
        totals = _CONTROL_TOTALS[self.job.name]()
        return innings_df.select(
            url, "innings_seq", "snapshot_id", "round", team, *totals
        )

    def _ingesting(self, pages_df: DataFrame, cards_df: DataFrame) -> DataStreamWriter:
        ledger_df = read_ledger(self.warehouse, self.prior_ledger, (self.job.name,))
        local_outcomes_df = self.ledger.read().select("match_url", "outcome")
        processed_df = ledgers.processed_matches(ledger_df, self.job.name).join(
            local_outcomes_df, "match_url", "left"
        )
        recorded_df = stage(processed_df.where(~F.col("outcome").eqNullSafe(STREAMED)))
        prior_matches_df = recorded_df.where(F.isnull("outcome")).select("match_url")
        batch_offset = ledgers.next_batch_id(ledger_df) - self.ledger.next_run()

        unprocessed_df = ledgers.unprocessed_pages(
            pages_df.where(F.col("kind") == self.job.name), prior_matches_df
        )
        event = F.to_json(F.struct("*")).alias("event")
        # Give each failed capture its own key, so that failures for one URL do not skew a group.
        failure_key = F.when(
            F.col("status") != "usable", F.col("snapshot_id").cast("string")
        )
        keys = alias_columns(match_url=F.col("url"), failure=failure_key)
        recorded_flags_df = recorded_df.select(
            "match_url", F.lit(True).alias("is_recorded")
        )
        pending_df = (
            self._parse(repartition_for_parsing(unprocessed_df))
            .select(*keys, "innings_seq", "snapshot_id", event)
            .mapInPandas(
                _deduplicate_partition, "match_url string, failure string, event string"
            )
            .unionByName(cards_df.select("match_url", event), allowMissingColumns=True)
            .join(recorded_flags_df, "match_url", "left")
            .select("*", state_bucket("match_url", "failure"))
            .groupBy(BUCKET)
            .applyInPandasWithState(
                _update_bucket_state,
                to_ddl(_PENDING_INNINGS_SCHEMA),
                PACKED_STATE,
                "append",
                NO_TIMEOUT,
            )
        )
        writer = create_checkpointed_writer(pending_df, self.home)
        return writer.foreachBatch(
            lambda batch_df, micro_batch_id: self._store(
                batch_df, micro_batch_id, batch_offset
            )
        )

    def _store(
        self, batch_df: DataFrame, micro_batch_id: int, batch_offset: int
    ) -> None:
        """Write one micro-batch: first the match tables and the report, then the ledger."""
        decoded_df = batch_df.withColumn(
            "capture", F.from_json("capture", self._capture_schema)
        )
        pending_df = stage(decoded_df.select("capture.*", *batch_df.columns[1:]))
        batch_tag = f"batch{micro_batch_id}"
        if self.ledger.has_recorded(batch_tag):
            return
        innings_df = pending_df.where("status = 'usable'")
        run_no = self.ledger.next_run()
        keyed_df = innings_df.withColumnRenamed("url", "match_url")
        replaced_keys_df = keyed_df.where("replaces").select(_INNINGS_KEY)
        replaced_keys_df = None if replaced_keys_df.isEmpty() else replaced_keys_df

        def write_table(table: MatchTableSpec) -> None:
            table_df = table.as_stored(
                table.to_rows(keyed_df.where(F.isnotnull("round")))
            )
            table.stored_in(self.warehouse).put(run_no, table_df, replaced_keys_df)

        run_concurrently(
            lambda: map_concurrently(write_table, self.job.tables),
            lambda: self._taken.add(self._control_totals(innings_df), micro_batch_id),
            lambda: self.home.table("failed_pages").put(
                batch_tag, ledgers.failed_pages(pending_df)
            ),
        )
        outcome = F.when(F.isnull("round"), WITHDRAWN).when(
            F.col("is_recorded"), "extracted"
        )
        ledger_columns = alias_columns(
            job=F.lit(self.job.name),
            batch_id=F.lit(batch_offset + run_no).cast("bigint"),
            outcome=outcome.otherwise(STREAMED),
        )
        self.ledger.record(
            run_no,
            keyed_df.select("match_url", "round", *ledger_columns).distinct(),
            batch_tag,
        )


def _deduplicate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the earliest capture per innings and failure key in each batch, before the shuffle."""
    for captures_pdf in batches:
        deduplicated_pdf = captures_pdf.sort_values("snapshot_id").drop_duplicates(
            [*_INNINGS_KEY, "failure"]
        )
        yield deduplicated_pdf[["match_url", "failure", "event"]]


def _min_listed_round(cards: dict[str, list]) -> int | None:
    return min(
        (round_no for _, round_no in cards.values() if round_no is not None),
        default=None,
    )


def _update_bucket_state(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update the state of a bucket's matches and emit pending innings and failed captures."""
    events_by_key = defaultdict(list)
    for pdf in arrivals:
        columns = (
            pdf[name] for name in ("match_url", "failure", "is_recorded", "event")
        )
        for url, failure_key, is_recorded, event in zip(*columns):
            events_by_key[url, failure_key, bool(is_recorded)].append(event)
    state_entries = json.loads(read_state(state) or "[]")
    match_states = {
        url: (cards, dict(captures)) for url, cards, captures in state_entries
    }
    pending_rows = []
    for (url, failure_key, is_recorded), events in events_by_key.items():
        if failure_key:
            pending_rows.append((events[0], None, False, False))
        else:
            match_states[url], innings_rows = _update_match_state(
                *match_states.get(url, ({}, {})), events, is_recorded
            )
            pending_rows += innings_rows
    state_entries = [
        (url, cards, list(captures.items()))
        for url, (cards, captures) in match_states.items()
    ]
    write_state(state, json.dumps(state_entries).encode())
    if pending_rows:
        yield pd.DataFrame(pending_rows, columns=list(_PENDING_INNINGS_SCHEMA))


def _update_match_state(
    cards: dict[str, list],
    previous_captures: dict[int, str],
    events: list[str],
    is_recorded: bool,
) -> tuple[tuple[dict, dict], list[tuple]]:
    """Return a match's updated cards and captures, and the innings to store, move or withdraw.

    A match recorded by a batch run is skipped, unless this stream had already started ingesting it.
    """
    previous_round = _min_listed_round(cards)
    new_captures = []
    for payload in events:
        event = json.loads(payload)
        if "revision" not in event:
            new_captures.append((event["snapshot_id"], event["innings_seq"], payload))
        elif event["revision"] > cards.get(event["grade_url"], [0])[0]:
            cards[event["grade_url"]] = [event["revision"], event.get("round")]
    earliest_captures = {
        innings_seq: payload
        for _, innings_seq, payload in sorted(new_captures, reverse=True)
    }
    captures = (
        earliest_captures | previous_captures
        if previous_captures or not is_recorded
        else {}
    )
    current_round = _min_listed_round(cards)

    stored_captures = previous_captures if previous_round is not None else {}
    pending_rows = [
        (
            payload,
            current_round,
            is_recorded or innings_seq in stored_captures,
            is_recorded,
        )
        for innings_seq, payload in captures.items()
        if current_round != (previous_round if innings_seq in stored_captures else None)
    ]
    return (cards, captures), pending_rows
