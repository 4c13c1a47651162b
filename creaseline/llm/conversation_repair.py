"""Repair malformed conversations with minimum-cost edits, using Hirschberg's algorithm.

Turns are globally sorted without their texts and split into sections of bounded length, so a
conversation of any size is distributed across tasks. The algorithm then runs on two levels. Each
section is reduced to its best transition between each pair of the grammar's four states. A first
pass over these transitions fixes each section's boundary states, and a second pass finds the edits
within each section.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import batched, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.functions.basic import alias_columns
from creaseline.llm import turn_grammar as grammar
from creaseline.llm.frames import Rows, fingerprint, map_rows
from creaseline.llm.hirschberg import Transition, find_min_cost_path, forward
from creaseline.llm.turn_grammar import (
    BLANK,
    DELETE,
    DUPLICATE,
    INSERT,
    KEEP,
    TRUNCATED,
    EditCosts,
)
from creaseline.operators.relational import skew_safe_join
from creaseline.runtime import stage

SECTION_TURNS = 16_384

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_SORT_PREFIX_CHARS = 32
_MAX_COUNT = 2**63 - 1

_SECTION_SCHEMA = (
    "conv_id bigint, passages array<array<bigint>>, initials array<string>, faults array<string>, "
    "turns array<bigint>, sayings array<binary>, copies array<bigint>"
)
_BOUNDARY_SCHEMA = "section bigint, start int, end int, closing string"
_EDIT_SCHEMA = (
    "section bigint, step int, saying binary, edit string, fault string, turn bigint, "
    "due_role string, times bigint, cost bigint"
)
_COUNT_COLUMNS = ("gaps", *grammar.FAULTS, "illegal", "cost")

# Each turn's role initial and fault, which is all that its repair depends on.
TurnPattern = tuple[tuple[str, str | None], ...]


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), section_turns: int = SECTION_TURNS
) -> DataFrame:
    """Compute the minimum-cost edits for rows of `conv_id`, `turn`, `role` and `text`.

    `section` and `step` give the order of the edits. `edit` is K (keep), R (reassign role),
    D (delete) or I (insert an empty turn); ties in cost go to the lexicographically smallest edit
    sequence. Each edit has the `turn`, `role`, `text` and first `fault` of its row, the `new_role`
    (null if deleted) and its `cost`. Extra copies of a row are deleted in a single edit, with their
    count in `times`.

    Rows are ordered by turn, nulls first; ties are broken by role, text prefix and then hash. A
    null text is treated as empty and therefore blank. A null role is never valid. Rows with a null
    `conv_id` form one conversation.
    """
    conv_id = F.col("conv_id").cast("bigint")
    text = F.coalesce(F.col("text"), F.lit(""))
    speaker_key = F.to_json(F.struct(conv_id, "role"))
    hashed_turns = turns.select(
        *alias_columns(
            conv_id=conv_id,
            turn=F.col("turn").cast("bigint"),
            role=F.col("role"),
            text=text,
        ),
        fingerprint(F.concat(speaker_key, text)).alias("saying"),
    )
    raw_sections = map_rows(
        _deduplicate_and_sort_turns(hashed_turns),
        partial(_cut, costs=costs, length=section_turns),
        _SECTION_SCHEMA,
    )
    sections = stage(
        raw_sections.withColumn("section", F.monotonically_increasing_id())
    )

    transitions = sections.select("conv_id", "section", "passages")
    boundaries = map_rows(
        _partition_by_conversation(transitions, "section"),
        partial(_resolve_boundary_states, costs=costs),
        _BOUNDARY_SCHEMA,
    )
    resolved_sections = boundaries.join(sections.drop("conv_id", "passages"), "section")
    edits = map_rows(
        resolved_sections, partial(_edit_sections, costs=costs), _EDIT_SCHEMA
    )

    edit = F.col("edit")
    message_cols = alias_columns(
        role=F.when(edit != INSERT, F.col("role")),
        text=F.when(edit != INSERT, F.col("text")).otherwise(""),
        new_role=F.when(edit == KEEP, F.col("role")).when(
            edit != DELETE, F.col("due_role")
        ),
    )
    return edits.join(
        hashed_turns.drop("turn").dropDuplicates(["saying"]), "saying"
    ).select(
        "conv_id",
        "section",
        "step",
        "edit",
        "times",
        "cost",
        "fault",
        "turn",
        *message_cols,
    )


def apply_edits(edits: DataFrame) -> DataFrame:
    """Return the repaired conversations, with `section` and `step` giving the turn order."""
    remaining = edits.filter(F.col("edit") != DELETE)
    return remaining.select(
        "conv_id", "section", "step", F.col("new_role").alias("role"), "text"
    )


def build_repair_report(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """Summarize the faults and repairs for each distinct `conv_id` in `conversations`.

    `gaps` counts missing turn numbers and `illegal` counts adjacent turns with an invalid role
    order. `audit` is the sequence of edit codes, and `repaired_sha256` hashes the resulting
    `role:text` lines. Both are inherently sequential, so a conversation's edits stream through one
    task, which buffers only the audit. A conversation without rows gets zero counts and the hash of
    empty input.
    """
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    line = F.concat("new_role", F.lit(":"), "text").cast("binary")
    passthrough_cols = (
        "conv_id",
        "section",
        "step",
        "edit",
        "times",
        "cost",
        "fault",
        "turn",
    )
    projected = edits.select(
        *passthrough_cols, *alias_columns(initial=initial, line=line)
    )
    count_fields = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    reports = map_rows(
        _partition_by_conversation(projected, "section", "step").drop(
            "section", "step"
        ),
        lambda rows: (
            (key, *_summarize_edits(group))
            for key, group in groupby(rows, itemgetter(0))
        ),
        f"conv_id bigint, {count_fields}, audit string, repaired_sha256 string",
    )
    conv_ids = conversations.select(F.col("conv_id").cast("bigint")).distinct()
    defaults = dict(zip(reports.columns[1:], _summarize_edits([])))
    return skew_safe_join(conv_ids, reports, ["conv_id"], "left").fillna(defaults)


def _partition_by_conversation(rows: DataFrame, *sort_keys: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *sort_keys)


def _deduplicate_and_sort_turns(turns: DataFrame) -> DataFrame:
    """Return the sorted distinct rows without their texts, with a `fault` and occurrence count."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    text_fault = F.when(last_char == "", BLANK).when(
        ~last_char.isin(*_SENTENCE_ENDS), TRUNCATED
    )
    text_prefix = F.substring("text", 1, _SORT_PREFIX_CHARS)
    sort_keys = ["conv_id", "turn", "role", "opening", "saying"]
    annotated = turns.withColumns({"flaw": text_fault, "opening": text_prefix})
    deduplicated = stage(annotated.groupBy(*sort_keys, "flaw").count())

    first_turn = F.min(F.struct("turn")).alias("first_turn")
    occurrences = deduplicated.groupBy("saying").agg(
        first_turn, F.count("*").alias("n_turns")
    )
    is_duplicate = (F.struct("turn") > F.col("first_turn")) & ~F.col("flaw").eqNullSafe(
        BLANK
    )
    return (
        skew_safe_join(
            deduplicated, occurrences.filter("n_turns > 1"), ["saying"], "left"
        )
        .withColumn("fault", F.when(is_duplicate, DUPLICATE).otherwise(F.col("flaw")))
        .withColumn(
            "initial", F.coalesce(F.regexp_extract("role", r"\A[sua]", 0), F.lit(""))
        )
        .orderBy(sort_keys)
        .select("conv_id", "initial", "fault", "turn", "saying", "count")
    )


def _cut(rows: Rows, costs: EditCosts, length: int) -> Rows:
    """Split a partition's turns into sections, each with its best transition per pair of states."""

    @lru_cache(maxsize=128)
    def find_transitions(pattern: TurnPattern) -> list[Transition]:
        steps = [grammar.turn_step(*turn, costs) for turn in pattern]
        return [move for state in grammar.STATES for move in forward(steps, state)]

    for conv_id, turns in groupby(rows, itemgetter(0)):
        for section in batched(turns, length):
            _, initials, faults, *rest = zip(*section)
            yield conv_id, find_transitions(
                tuple(zip(initials, faults))
            ), initials, faults, *rest


def _resolve_boundary_states(rows: Rows, costs: EditCosts) -> Rows:
    """Yield each section's start and end states, and any insertions that end its conversation."""
    for _, group in groupby(rows, itemgetter(0)):
        _, sections, transitions = zip(*group)
        steps = [[Transition(*move) for move in moves] for moves in transitions]
        steps.append(grammar.closing_step(costs))
        *path, closing = find_min_cost_path(steps, grammar.EMPTY, grammar.EMPTY)
        for section, move in zip(sections, path):
            yield section, move.source, move.target, closing.label * (
                section == sections[-1]
            )


def _edit_sections(rows: Rows, costs: EditCosts) -> Rows:
    @lru_cache(maxsize=128)
    def find_path(pattern: TurnPattern, start: int, end: int) -> list[Transition]:
        return list(
            find_min_cost_path(
                [grammar.turn_step(*turn, costs) for turn in pattern], start, end
            )
        )

    for section, start, end, closing, initials, faults, turns, hashes, counts in rows:
        moves = find_path(tuple(zip(initials, faults)), start, end)
        edits = []
        for move, fault, turn, message_hash, count in zip(
            moves, faults, turns, hashes, counts
        ):
            edits += _expand_move(move.label, move.source, message_hash, fault, turn)
            if count > 1:
                fault = BLANK if fault == BLANK else DUPLICATE
                edits.append((message_hash, DELETE, fault, turn, None, count - 1))
        edits += _expand_move(closing, end, hashes[-1], None, None)
        for step, (message_hash, edit, fault, turn, role, times) in enumerate(edits):
            cost = times * costs.of(edit, fault)
            yield section, step, message_hash, edit, fault, turn, role, times, cost


def _expand_move(
    label: str, state: int, message_hash: bytes, fault: str | None, turn: int | None
) -> Iterator[tuple]:
    """Yield a move's edits. Insertions use the adjacent turn's `message_hash` as their join key."""
    for edit in label:
        source_fields = (None, None) if edit == INSERT else (fault, turn)
        yield message_hash, edit, *source_fields, grammar.due_role(state), 1
        state = grammar.state_after_expected_role(state)


def _summarize_edits(edits: Iterable[tuple]) -> tuple:
    counts = Counter()
    audit = bytearray()
    digest = hashlib.sha256()
    prev_turn = None
    prev_initial = None
    separator = b""
    for _, edit, times, cost, fault, turn, initial, line in edits:
        audit += edit.encode() * times
        counts["cost"] += cost
        if line is not None:
            digest.update(separator + line)
            separator = b"\n"
        if edit != INSERT:
            is_valid = (
                prev_initial is None
                or prev_initial + initial in grammar.VALID_ROLE_PAIRS
            )
            counts["illegal"] += times - is_valid
            counts["gaps"] += 0 if prev_turn is None else max(0, turn - prev_turn - 1)
            counts[fault] += times
            prev_turn, prev_initial = turn, initial
    totals = (min(counts[name], _MAX_COUNT) for name in _COUNT_COLUMNS)
    return *totals, audit.decode(), digest.hexdigest()
