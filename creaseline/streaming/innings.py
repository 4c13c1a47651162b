"""Compute live innings scores from a delivery feed with duplicate and late-arriving balls.

A late wicket can split the open partnership at any point, but closed partnerships never reopen. An
innings' state is therefore one aggregate row up to its last wicket, plus the balls since then.
The first streaming query deduplicates and pre-aggregates balls, so that a very large innings does
not skew a single task. The second query merges that output into the innings' state.
"""

import json
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from creaseline.functions.basic import flag, alias_columns
from creaseline.operators.deliveries import normalize_deliveries, ends_partnership
from creaseline.schemas import MATCH_COLUMNS, TABLES, to_ddl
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

_INNINGS_KEY_SCHEMA = {**MATCH_COLUMNS, "batting_team": "string"}
_SCORE_SCHEMA = {
    **_INNINGS_KEY_SCHEMA,
    "deliveries": "bigint",
    "total_score": "bigint",
    "wickets_down": "bigint",
    "last_over": "int",
    "open_partnership": "bigint",
}

# Ball field indices. A merged row takes the first three from its last ball and sums the rest.
_SEQ, _OVER, _ENDS_STAND, _DELIVERIES, _RUNS, _WICKETS = _FIGURES = range(6)
_BALL_FIELD_NAMES = [
    "ball_seq",
    "over_num",
    "ends_stand",
    "deliveries",
    "ball_total",
    "wicket_flag",
]

# Ball fields are packed into binary chunks, each holding balls from a single innings.
_PACKED_BALLS_SCHEMA = {**_INNINGS_KEY_SCHEMA, "balls": "binary"}
_BALLS_PER_PACK = 128

# Bucketing ignores this many low bits of `ball_seq`, so a live feed touches few buckets.
_RANGE_BITS = 16


def _innings_change_log(warehouse: Warehouse) -> ChangeLog:
    return ChangeLog(
        get_stream_warehouse(warehouse, "innings"),
        _SCORE_SCHEMA,
        list(_INNINGS_KEY_SCHEMA),
    )


def read_live_innings(warehouse: Warehouse) -> DataFrame:
    """Return each innings' current ball count, score, wickets, over and open partnership."""
    return _innings_change_log(warehouse).current().select(*_SCORE_SCHEMA)


def stream_innings(feed: Feed, warehouse: Warehouse) -> DataFrame:
    """Process new deliveries, deduplicated by `ball_seq`, and return `read_live_innings`."""
    spark = warehouse.spark
    change_log = _innings_change_log(warehouse)
    dedup_warehouse = change_log.home.within("seen")
    dedup_writer = create_checkpointed_writer(
        _deduplicate_balls(feed.read(spark, TABLES["balls"])), dedup_warehouse
    ).format("parquet")
    packed_feed = Feed(f"{dedup_warehouse.root}/packs")
    feed.run(
        lambda: dedup_writer.option("path", packed_feed.path),
        lambda: change_log.writer(
            _compute_scores(packed_feed.read(spark, _PACKED_BALLS_SCHEMA))
        ),
    )
    return read_live_innings(warehouse)


def _deduplicate_balls(balls: DataFrame) -> DataFrame:
    """Deduplicate the stream by `ball_seq`, merge closed partnerships and return packed balls."""
    counter_columns = alias_columns(
        ends_stand=flag(ends_partnership()), deliveries=F.lit(1)
    )
    return (
        normalize_deliveries(balls)
        .select(
            "*", *counter_columns, state_bucket(F.shiftright("ball_seq", _RANGE_BITS))
        )
        .mapInPandas(_pack_partition, to_ddl({BUCKET: "int", **_PACKED_BALLS_SCHEMA}))
        .groupBy(BUCKET)
        .applyInPandasWithState(
            _deduplicate_bucket,
            to_ddl(_PACKED_BALLS_SCHEMA),
            PACKED_STATE,
            "append",
            NO_TIMEOUT,
        )
    )


def _compute_scores(packed_balls: DataFrame) -> DataFrame:
    """Compute the updated score of each innings that receives new balls."""
    buckets = packed_balls.select("*", state_bucket(*_INNINGS_KEY_SCHEMA)).groupBy(
        BUCKET
    )
    return buckets.applyInPandasWithState(
        _update_innings_state, to_ddl(_SCORE_SCHEMA), PACKED_STATE, "update", NO_TIMEOUT
    )


def _merge_closed_partnerships(
    balls: np.ndarray, innings_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each innings' closed partnerships. Return the sorted rows and their input indices."""
    order = np.lexsort((balls[:, _SEQ], innings_ids))
    balls = balls[order]
    innings_ids = innings_ids[order]
    closed_counts = balls[:, _ENDS_STAND].cumsum()
    keep_mask = (
        closed_counts
        == closed_counts[innings_ids.searchsorted(innings_ids, "right") - 1]
    )
    sums = np.diff(balls[:, _DELIVERIES:].cumsum(axis=0)[keep_mask], axis=0, prepend=0)
    return np.hstack([balls[keep_mask, :_DELIVERIES], sums]), order[keep_mask]


def _unpack_balls(*chunks: bytes) -> np.ndarray:
    return np.frombuffer(b"".join(chunks), np.int64).reshape(-1, len(_FIGURES))


def _pack_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in filter(len, batches):
        rows = batch.drop_duplicates("ball_seq")
        balls = rows[_BALL_FIELD_NAMES].to_numpy(np.int64)
        packed_rows = [
            (*key, balls[indices[start : start + _BALLS_PER_PACK]].tobytes())
            for key, indices in rows.groupby(
                [BUCKET, *_INNINGS_KEY_SCHEMA]
            ).indices.items()
            for start in range(0, len(indices), _BALLS_PER_PACK)
        ]
        yield pd.DataFrame(packed_rows, columns=[BUCKET, *_PACKED_BALLS_SCHEMA])


def _deduplicate_bucket(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Yield a bucket's new balls. State holds the seen `ball_seq` values, delta-encoded."""
    seen_seqs = np.frombuffer(read_state(state), np.int64).cumsum()
    for batch in arrivals:
        balls = _unpack_balls(*batch["balls"])
        unique_seqs, first_indices = np.unique(balls[:, _SEQ], return_index=True)
        new_indices = first_indices[
            ~np.isin(unique_seqs, seen_seqs, assume_unique=True)
        ]
        if not len(new_indices):
            continue
        seen_seqs = np.sort(np.append(seen_seqs, balls[new_indices, _SEQ]))
        chunk_sizes = [len(chunk) // balls[0].nbytes for chunk in batch["balls"]]
        chunk_indices = np.repeat(np.arange(len(batch)), chunk_sizes)[new_indices]
        innings_ids = (
            batch.groupby(list(_INNINGS_KEY_SCHEMA)).ngroup().to_numpy()[chunk_indices]
        )
        merged, source_indices = _merge_closed_partnerships(
            balls[new_indices], innings_ids
        )
        _, innings_starts = np.unique(innings_ids[source_indices], return_index=True)
        repacked = [part.tobytes() for part in np.split(merged, innings_starts[1:])]
        yield batch[list(_INNINGS_KEY_SCHEMA)].iloc[
            chunk_indices[source_indices[innings_starts]]
        ].assign(balls=repacked)
    write_state(state, np.diff(seen_seqs, prepend=0).tobytes())


def _update_innings_state(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Yield scores for a bucket's updated innings. State holds each innings' merged balls."""
    balls_by_innings = {
        tuple(innings_key): balls
        for innings_key, balls in json.loads(read_state(state) or "[]")
    }
    scores = {}
    for batch in arrivals:
        chunks_by_innings = defaultdict(list)
        for *innings_key, chunk in zip(
            *(batch[name].tolist() for name in _PACKED_BALLS_SCHEMA)
        ):
            chunks_by_innings[tuple(innings_key)].append(chunk)
        for innings_key, chunks in chunks_by_innings.items():
            balls = _unpack_balls(
                np.array(balls_by_innings.get(innings_key, []), np.int64).tobytes(),
                *chunks,
            )
            balls, _ = _merge_closed_partnerships(balls, np.zeros(len(balls)))
            balls_by_innings[innings_key] = balls.ravel().tolist()
            open_partnership = balls[balls[:, _ENDS_STAND] == 0, _RUNS].sum()
            scores[innings_key] = (
                *balls[:, _DELIVERIES:].sum(axis=0),
                balls[-1, _OVER],
                open_partnership,
            )
    write_state(state, json.dumps(list(balls_by_innings.items())).encode())
    yield pd.DataFrame(
        [innings_key + score for innings_key, score in scores.items()],
        columns=list(_SCORE_SCHEMA),
    )
