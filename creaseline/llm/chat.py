"""Build training text and loss masks from the event logs of a chat service.

A log has one row per event:

| Column | Meaning |
| --- | --- |
| `conv_id` | conversation id |
| `turn`, `message_id` | message key; a conversation is ordered by these two, nulls last |
| `seq` | sequence number, increasing over time within a message |
| `kind` | event type, see below |
| `role`, `text` | the speaker's role, if the event specifies one, and the event's text |

`start`, `edit` and `regenerate` overwrite the message's text, `delta` appends to it, and `delete`
removes the message until one of the first three restores it.
"""

import hashlib
from collections.abc import Iterable
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.llm.chat_template import ChatTemplate
from creaseline.llm.frames import Rows, map_rows

OVERWRITE_EVENT_TYPES = ("start", "edit", "regenerate")
EVENT_TYPES = (*OVERWRITE_EVENT_TYPES, "delta", "delete")

TURNS_PER_SECTION = 1024
CHARS_PER_PART = 1_000_000

_FORMATTED_SCHEMA = """
    conv_id bigint, section bigint, part int, formatted string,
    loss_spans array<struct<start int, end int>>
"""
_AUDIT_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint
"""


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    turns_per_section: int = TURNS_PER_SECTION,
    chars_per_part: int = CHARS_PER_PART,
) -> DataFrame:
    """Replay each message's events in order and render the final messages.

    Returns `conv_id`, `section`, `part`, the `formatted` text and its `loss_spans`: the zero-based,
    end-exclusive code point ranges covering the texts of `target_role`. A typical conversation is
    one row. A very large one is partitioned across tasks in sections of consecutive turns, and a
    section starts a new part once it reaches `chars_per_part` characters. Concatenating the rows by
    section (nulls last) and part gives the whole conversation.

    A null text is treated as empty, as is the role of a message that never specifies one. Duplicate
    events are applied once. Events with an unknown or null kind are ignored. A null `seq` sorts
    first; ties are broken by kind in `EVENT_TYPES` order, then by role and text. Deltas without a
    start event still produce a message. Rows with a null `conv_id` form one conversation.
    """
    bigint_cols = (F.col(name).cast("bigint") for name in ("turn", "message_id", "seq"))
    valid_events = events.filter(F.col("kind").isin(*EVENT_TYPES)).select(
        F.col("conv_id").cast("bigint"),
        F.floor(F.col("turn") / turns_per_section).alias("section"),
        *bigint_cols,
        "kind",
        F.col("role").cast("string"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    sort_keys = [
        F.asc_nulls_last(name) for name in ("conv_id", "section", "turn", "message_id")
    ]
    sorted_events = valid_events.repartition("conv_id", "section").sortWithinPartitions(
        *sort_keys,
        "seq",
        F.array_position(F.lit(list(EVENT_TYPES)), F.col("kind")),
        "role",
        "text",
    )

    def render_sections(rows: Rows) -> Rows:
        for section_key, group in groupby(rows, itemgetter(0, 1)):
            messages = (
                _replay_events(history)
                for _, history in groupby(group, itemgetter(2, 3))
            )
            parts = _render(
                filter(None, messages), template, target_role, chars_per_part
            )
            for part_index, part in enumerate(parts):
                yield *section_key, part_index, *part

    return map_rows(sorted_events, render_sections, _FORMATTED_SCHEMA)


def _replay_events(history: Rows) -> tuple[str, str] | None:
    """Return the final role and text of a message, or None if it was deleted."""
    latest_role, fragments = "", []
    for (*_, event_type, role, text), _duplicates in groupby(history):
        latest_role = latest_role if role is None else role
        if event_type in OVERWRITE_EVENT_TYPES:
            fragments = [text]
        elif event_type == "delete":
            fragments = None
        elif fragments is not None:
            fragments.append(text)
    return None if fragments is None else (latest_role, "".join(fragments))


def _render(
    messages: Iterable[tuple[str, str]],
    template: ChatTemplate,
    target_role: str,
    part_size: int,
) -> Rows:
    fragments, loss_spans, length = [], [], 0
    for role, text in messages:
        prefix, body, suffix = template.render(role, text)
        if role == target_role:
            loss_spans.append((length + len(prefix), length + len(prefix) + len(body)))
        fragments += prefix, body, suffix
        length += len(prefix) + len(body) + len(suffix)
        if length >= part_size:
            yield "".join(fragments), loss_spans
            fragments, loss_spans, length = [], [], 0
    if fragments:
        yield "".join(fragments), loss_spans


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute digests to reconcile with their source.

    Returns, per `conv_id`: `n_turns`; `turns_sha256`, over each turn's role, newline, text and
    newline; `loss_chars` and `loss_sha256`, over the unescaped text under the loss mask; and
    `formatted_chars`. Hashing is sequential, so a conversation's parts stream through one task.
    """

    def compute_digests(rows: Rows) -> Rows:
        for conv_id, parts in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = n_chars = 0
            for _, text, spans in parts:
                for role, content in template.parse(text):
                    turns_hash.update(f"{role}\n{content}\n".encode())
                    n_turns += 1
                for span in spans:
                    loss_text = template.unescape(text[span["start"] : span["end"]])
                    loss_hash.update(loss_text.encode())
                    loss_chars += len(loss_text)
                n_chars += len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), n_chars

    sort_keys = "conv_id", F.asc_nulls_last("section"), "part"
    ordered = formatted.repartition("conv_id").sortWithinPartitions(*sort_keys)
    return map_rows(
        ordered.select("conv_id", "formatted", "loss_spans"),
        compute_digests,
        _AUDIT_SCHEMA,
    )
