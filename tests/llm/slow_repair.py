"""Reference conversation repair: a search over full edit sequences, validated by a regex."""

import hashlib
import heapq
import re
from collections import defaultdict
from itertools import pairwise


def detect_faults(rows):
    seen = set()
    for _, role, text in rows:
        if not (non_whitespace := re.findall(r"[^\x20\x09-\x0D]", text)):
            yield "blank"
        elif (role, text) in seen:
            yield "duplicate"
        else:
            yield None if non_whitespace[-1] in ".!?" else "truncated"
        seen.add((role, text))


def find_min_cost_repair(rows, faults):
    """Return (cost, audit, turns) for the minimum-cost repair, breaking ties by audit string."""
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, turns = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in turns)
        if not re.fullmatch("s?(ua)*u?", initials) or (position, initials) in visited:
            continue
        visited.add((position, initials))
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, turns
        candidates = [(2, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(rows):
            (_, original_role, text), penalty = (
                rows[position],
                faults[position] == "truncated",
            )
            candidates.append((3, "D", 1, []))
            if faults[position] not in ("blank", "duplicate"):
                candidates.append((penalty, "K", 1, [(original_role or "", text)]))
                candidates += [
                    (2 + penalty, "R", 1, [(role, text)])
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit, step, new_turns in candidates:
            heapq.heappush(
                heap,
                (cost + edit_cost, audit + edit, position + step, (*turns, *new_turns)),
            )


def build_reference_reports(turns, conv_ids):
    """Yield one report per conversation ID from (conv_id, turn, role, text) rows."""
    turns_by_conv_id = defaultdict(list)
    for conv_id, turn, role, text in turns:
        turns_by_conv_id[conv_id].append((turn, role, text or ""))
    for conv_id in set(conv_ids):
        rows = sorted(
            turns_by_conv_id[conv_id],
            key=lambda row: [(value is not None, value) for value in row],
        )
        faults, turn_numbers = list(detect_faults(rows)), {row[0] for row in rows} - {
            None
        }
        cost, audit, repaired = find_min_cost_repair(rows, faults)
        role_pairs = map("".join, pairwise((role or "")[:1] for _, role, _ in rows))
        transcript = "\n".join(f"{role}:{text}" for role, text in repaired)
        yield {
            "conv_id": conv_id,
            "gaps": (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            **{
                fault: faults.count(fault)
                for fault in ("blank", "duplicate", "truncated")
            },
            "illegal": sum(pair not in ("su", "ua", "au") for pair in role_pairs),
            "cost": cost,
            "audit": audit,
            "repaired_sha256": hashlib.sha256(transcript.encode()).hexdigest(),
        }
