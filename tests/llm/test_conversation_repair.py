"""Tests for conversation repair. All chat turns are synthetic."""

import random
import tracemalloc
from itertools import product

import pytest

from creaseline.llm import turn_grammar as grammar
from creaseline.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    apply_edits,
)
from creaseline.llm.hirschberg import find_min_cost_path
from creaseline.runtime import create_small_df
from tests.llm.made_up import EDGE_CASE_TEXTS, with_clashing_columns
from tests.llm.slow_repair import find_min_cost_repair, build_reference_reports
from tests.support.rows import assert_same_rows

COLUMNS = {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}
ROLES = ("user", "assistant") * 4 + ("system", "tool", "agent", "", None)


def make_conversations_df(spark, rows):
    return create_small_df(spark, (dict(zip(COLUMNS, row)) for row in rows), COLUMNS)


def get_repair_cost_and_audit(turn_specs, costs=grammar.EditCosts()):
    steps = [
        *(grammar.turn_step(*turn, costs) for turn in turn_specs),
        grammar.closing_step(costs),
    ]
    path = list(find_min_cost_path(steps, grammar.EMPTY, grammar.EMPTY))
    return sum(move.cost for move in path), "".join(move.label for move in path)


def test_cost_and_audit_match_reference_for_all_short_conversations():
    turn_types = [*product("suat", (None, "truncated")), ("u", "blank")]
    for length in range(5):
        for turn_specs in product(turn_types, repeat=length):
            rows = [(0, initial, "") for initial, _ in turn_specs]
            assert (
                get_repair_cost_and_audit(turn_specs)
                == find_min_cost_repair(rows, [fault for _, fault in turn_specs])[:2]
            )


def test_long_conversation_does_not_allocate_full_cost_table():
    rng = random.Random(3)
    turn_specs = [(rng.choice("uas"), None) for _ in range(2000)]
    tracemalloc.start()
    get_repair_cost_and_audit(turn_specs)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 64 * len(turn_specs)


def test_repairs_conversation_with_multiple_faults(spark):
    rows = [
        (1, 0, "assistant", "Hello!"),
        (1, 1, "user", "Why?"),
        (1, 1, "user", "Why?"),
        (1, 4, "user", "Because it"),
        (1, 5, "assistant", " \n"),
        (1, 6, "user", "Thanks. "),
    ]
    turns_df = make_conversations_df(spark, rows)
    edits_df = repair_conversations(turns_df)
    # IKKDRDKI costs 13 as well, but sorts later.
    assert build_repair_report(edits_df, turns_df).first()[:-1] == (
        1,
        2,
        1,
        1,
        1,
        2,
        13,
        "IKKDDDR",
    )
    assert apply_edits(edits_df).orderBy("section", "step").select(
        "role", "text"
    ).collect() == [
        ("user", ""),
        ("assistant", "Hello!"),
        ("user", "Why?"),
        ("assistant", "Thanks. "),
    ]


@pytest.mark.parametrize("section_turns", [1, 3, 1000])
def test_edge_cases_match_reference_for_any_section_size(spark, section_turns):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"Line {i}{suffix}" for i in range(20) for suffix in (".", "? ", "!\n", "")),
    ]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(n_turns)]),
            rng.choice(ROLES),
            rng.choice(texts),
        )
        for conv_id, n_turns in [(None, 5), (-1, 90), *((i, i % 9) for i in range(150))]
        for _ in range(n_turns)
    ]
    rows += rng.choices(rows, k=60) + [(7, 2, "user", "Again.")] * 40
    edits_df = repair_conversations(
        with_clashing_columns(make_conversations_df(spark, rows)),
        section_turns=section_turns,
    )
    conv_ids = [None, *range(-1, 150)]
    report_df = build_repair_report(
        edits_df, make_conversations_df(spark, zip(conv_ids * 2))
    )
    assert_same_rows(report_df, list(build_reference_reports(rows, conv_ids)))


def test_large_conversation_is_split_across_tasks(spark):
    turns_df = spark.range(30_000).selectExpr(
        "1 conv_id",
        "id turn",
        "if(id % 3 = 0, 'assistant', 'user') role",
        "id || '.' text",
    )
    edits_df = repair_conversations(turns_df, section_turns=1000)
    assert edits_df.select("section").distinct().count() >= 30
    turn_specs = [("u" if i % 3 else "a", None) for i in range(30_000)]
    assert build_repair_report(edits_df, turns_df).select(
        "cost", "audit"
    ).first() == get_repair_cost_and_audit(turn_specs)


def test_custom_edit_costs_change_repair():
    turn_specs = [("u", None), ("u", None)]
    assert get_repair_cost_and_audit(turn_specs) == (2, "KR")
    assert get_repair_cost_and_audit(turn_specs, grammar.EditCosts(rerole=9)) == (
        4,
        "KIKI",
    )


def test_empty_input_returns_empty_report(spark):
    turns_df = make_conversations_df(spark, [])
    assert build_repair_report(repair_conversations(turns_df), turns_df).collect() == []
