"""Pure-Python reference implementations of number parsing, team labels and running scores."""

import math
import re


def parse_float(text):
    if text is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text.strip()):
        return None
    return float(text) if math.isfinite(float(text)) else None


def parse_int(text):
    value = parse_float(text)
    return int(value) if value is not None and -(2**31) <= int(value) < 2**31 else None


def base_team(label):
    return re.sub(r"^[0-9]+(st|nd|rd|th)\s", "", label).strip()


def score_innings(balls):
    """Compute delivery metrics for an innings from ordered balls with `total` and `wicket_flag`."""
    rows, partnership = [], 0
    for i, ball in enumerate(balls):
        bowled, remaining = balls[: i + 1], balls[i + 1 :]
        partnership += ball["total"]
        over_runs = [b["total"] for b in balls if b["over_num"] == ball["over_num"]]
        over_continues = any(b["over_num"] == ball["over_num"] for b in remaining)
        is_wicket = ball["wicket_flag"] == 1
        rows.append(
            {
                **ball,
                "total_score": sum(b["total"] for b in bowled),
                "wickets_down": sum(b["wicket_flag"] for b in bowled),
                "partnership": (
                    partnership
                    if is_wicket or (not remaining and partnership > 0)
                    else None
                ),
                "runs_per_over": None if over_continues else sum(over_runs),
            }
        )
        partnership = 0 if is_wicket else partnership
    return rows
