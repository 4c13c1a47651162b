"""Reference page extraction that processes one page at a time with Python's HTML parser."""

import re
from functools import cached_property
from html.parser import HTMLParser

from tests.support.made_up_pages import COMMENTARY, STANDINGS, STATS
from tests.support.slow_values import base_team, parse_float, parse_int

_VOID = {"br", "img", "input", "meta", "link", "hr"}


class Node:
    def __init__(self, tag, attributes=(), parent=None):
        self.tag = tag
        self.attributes = dict(attributes)
        self.parent = parent
        self.children = []

    def descendants(self):
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.descendants()

    def matches(self, selector):
        selector, _, attribute = selector.partition("@")
        tag, *classes = selector.split(".")
        name, _, value = attribute.partition("=")
        return (
            tag in ("", self.tag)
            and set(classes) <= set(self.attributes.get("class", "").split())
            and (not name or self.attributes.get(name) == value)
        )

    def select(self, path):
        matched = [self]
        for selector in path.split():
            candidates = (node for parent in matched for node in parent.descendants())
            matched = list(
                dict.fromkeys(node for node in candidates if node.matches(selector))
            )
        return matched

    def _raw(self):
        parts = (
            child if isinstance(child, str) else child._raw() for child in self.children
        )
        return "\0" if self.tag == "br" else "".join(parts)

    @property
    def text(self):
        return "\n".join(
            " ".join(line.split()) for line in self._raw().split("\0")
        ).strip("\n")

    def texts(self, path):
        return [node.text for node in self.select(path)]

    def first(self, path):
        return next(iter(self.texts(path)), None)


class _TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.open = Node("root")
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        self.open.children.append(Node(tag, attrs, self.open))
        if tag not in _VOID:
            self.open = self.open.children[-1]

    def handle_endtag(self, tag):
        if tag not in _VOID:
            self.open = self.open.parent

    def handle_data(self, data):
        self.open.children.append(data)


def parse_html(html):
    return _TreeBuilder(html).root


def _pad_cells(cells, width):
    return [cell or None for cell in [*cells, *[None] * width][:width]]


def _get_latest_pages(pages, *key_columns):
    ordered = sorted(pages, key=lambda page: (page["captured_at"], page["snapshot_id"]))
    return list(
        {tuple(page[name] for name in key_columns): page for page in ordered}.values()
    )


def _parse_toggles(tree):
    toggles = []
    for option in tree.select(
        "fieldset.o-toggle.js-toggle@name=innings .o-toggle__option"
    ):
        label_node = [*option.select("label.o-toggle__label"), Node("label")][0]
        spans = label_node.texts("span")
        lines = [*label_node.text.split("\n"), ""]
        label, score = [*spans, *lines[len(spans) :]][:2]
        toggles.append(
            {"toggle_seq": len(toggles) + 1, "label": label, "score_text": score}
        )
    if len(toggles) >= 2:
        first = toggles[0]["label"]
        second = toggles[1]["label"]
        for toggle in toggles:
            same_team = base_team(toggle["label"]) == base_team(first)
            toggle.update(
                matchup=f"{first} vs {second}",
                opposition=second if same_team else first,
            )
    return toggles


def _classify_page(page):
    tree = page["tree"]
    if tree is None:
        return {**page, "status": "no_html", "grade": None, "n_toggles": 0}
    tag = tree.first("span.o-content-meta__tag-match-status--completed")
    toggles = _parse_toggles(tree)
    if "ABANDONED" in (tag or "").upper():
        status = "abandoned"
    elif tag is None or "UPCOMING" in tag.upper():
        status = "unfinished"
    elif len(toggles) < 2:
        status = "no_innings"
    elif page["kind"] == "ball_by_ball" and not tree.select("@id=tab-ball-by-ball"):
        status = "no_innings"
    else:
        status = "usable"
    team_names = " ".join(tree.texts(".o-play-match-card__team-name")).lower()
    grade = next(iter(re.findall(r"\b(1st|2nd|3rd|4th)\b", team_names)), None)
    return {
        **page,
        "status": status,
        "grade": grade,
        "toggles": toggles,
        "n_toggles": len(toggles),
    }


def parse_score(innings):
    text = innings["score_text"]
    wickets, dash, runs = (text[:-1] if text[-1:] in ("d", "D") else text).partition(
        "-"
    )
    return {
        **innings,
        "batting_team": innings["label"],
        "total_runs": parse_int(runs if dash else wickets),
        "total_wickets": wickets.strip() if dash else "10",
        "declared_in_text": bool(re.search("[0-9][dD]", text)),
    }


def _parse_bowler(block):
    summary = (
        block.first(f"li.{COMMENTARY}__entry--over-summary .{COMMENTARY}__content")
        or ""
    )
    name, separator, _ = [*re.split("(?i)bowler:", summary, maxsplit=1), ""][
        1
    ].partition(".")
    if separator and name.strip():
        return name.strip(), "summary"
    messages = block.texts(f"p.{COMMENTARY}__entry--message")
    message = [*messages, *block.texts(f".{COMMENTARY}__content"), ""][0]
    if message.startswith("Out!"):
        message = message.partition(".")[2]
    name, *rest = re.split("(?i) to ", message)
    return (name.strip(), "message") if rest and name.strip() else (None, "none")


def parse_overs(innings):
    rows = []
    for block_seq, block in enumerate(
        innings["tree"].select(f"article.{COMMENTARY}__over"), 1
    ):
        title = block.first(f"h3.{COMMENTARY}__over-title") or ""
        title_match = re.search(r"(?i)over\s+([0-9]+)", title)
        row = {
            "block_seq": block_seq,
            "over_num": int(title_match[1]) if title_match else -1,
        }
        for metric in ("runs", "wickets"):
            text = block.first(
                f"p.{COMMENTARY}__runs-wickets span.{COMMENTARY}__{metric}"
            )
            row[metric] = parse_int(text or "0")
        row["bowler"], row["source"] = _parse_bowler(block)
        row.update(bowler_for_row=row["bowler"], current_batting=innings["label"])
        rows.append({**innings, **row, "block": block})
    return rows


def parse_commentary(over):
    block = over["block"]
    summaries = block.select(
        f"li.{COMMENTARY}__entry--over-summary .{COMMENTARY}__content"
    )
    selectors = f"p.{COMMENTARY}__entry--message", f".{COMMENTARY}__content"
    entries = (
        node for node in block.descendants() if any(map(node.matches, selectors))
    )
    for entry_seq, node in enumerate(entries, 1):
        kind = "summary" if node in summaries else "message"
        yield {**over, "entry_seq": entry_seq, "kind": kind, "text": node.text or None}


def _parse_scorecard_rows(innings, table_index):
    tables = innings["tree"].select("table")[table_index : table_index + 1]
    rows = [row.texts("td") for table in tables for row in table.select("tbody tr")]
    return [
        cells
        for cells in rows
        if len(cells) > 1 and cells[0] and not cells[0][0].isdigit()
    ]


def parse_batting(innings):
    rows = []
    for cells in _parse_scorecard_rows(innings, 0):
        if cells[0].upper() not in ("EXTRAS", "TOTAL", "DNB"):
            batted = "did not bat" not in cells[1].lower()
            name, how_out, runs, *counts = _pad_cells(cells if batted else cells[:2], 6)
            row = dict(zip(("balls", "fours", "sixes"), map(parse_int, counts)))
            row.update(
                batsman_name=name, how_out=how_out, batting_team=innings["label"]
            )
            row.update(
                runs=parse_int((runs or "").replace("*", "")), row_seq=len(rows) + 1
            )
            rows.append({**innings, **row})
    return rows


def parse_bowling(innings):
    rows = []
    for row_seq, cells in enumerate(_parse_scorecard_rows(innings, 1), 1):
        name, overs, *counts, _, wides, no_balls = _pad_cells(cells, 8)
        row = dict(zip(("maidens", "runs", "wickets"), map(parse_int, counts)))
        row.update(
            overs=parse_float(overs),
            wides=parse_float(wides),
            no_balls=parse_float(no_balls),
        )
        row.update(opposition=innings["label"], bowling_team=innings["opposition"])
        rows.append({**innings, **row, "row_seq": row_seq, "bowler_name": name})
    return rows


def total(rows, column):
    return sum(row[column] or 0 for row in rows)


class ReferenceSiteParser:
    """Compute the expected outputs for page snapshots and a ledger. Rows may include extra keys."""

    def __init__(self, pages, ledger=()):
        self.pages = [
            {
                **page,
                "tree": (
                    None if page["html"] is None else _TreeBuilder(page["html"]).root
                ),
            }
            for page in {page["snapshot_id"]: page for page in pages}.values()
        ]
        self.ledger = ledger
        self.done = {(entry["job"], entry["match_url"]) for entry in ledger}

    def _current(self, *kinds):
        parsed_pages = (
            page for page in self.pages if page["kind"] in kinds and page["tree"]
        )
        return _get_latest_pages(parsed_pages, "url", "kind")

    @cached_property
    def fixtures(self):
        cards = []
        selector = ".o-play-match-card__team--{} .o-play-match-card__team-name"
        for page in self._current("fixtures"):
            for section in page["tree"].select("li.w-fixtures-listing__item"):
                heading = (
                    section.first("h3.w-fixtures-listing__section-header span") or ""
                )
                round_num = parse_int(
                    [*re.findall(r"(?i)round\s+([0-9]+)", heading), ""][0]
                )
                for card in section.select("a.o-play-match-card__link"):
                    home = card.first(selector.format("home"))
                    away = card.first(selector.format("away"))
                    if (
                        round_num is not None
                        and home
                        and away
                        and card.attributes.get("href")
                    ):
                        entry = (
                            round_num,
                            page["url"],
                            f"{home} V {away}",
                            card.attributes["href"],
                        )
                        cards.append(entry)
        columns = ("round", "grade_url", "match_name", "match_url")
        return {
            card[-1]: dict(zip(columns, card)) for card in sorted(cards, reverse=True)
        }

    @cached_property
    def statuses(self):
        return [
            _classify_page(p)
            for p in self.pages
            if p["kind"] in ("ball_by_ball", "scorecard")
        ]

    def usable(self, *kinds):
        pages = (
            p for p in self.statuses if p["status"] == "usable" and p["kind"] in kinds
        )
        return [{**page, "match_url": page["url"]} for page in pages]

    def shown(self, kind):
        return [
            {**page, **toggle}
            for page in self.usable(kind)
            for toggle in page["toggles"]
            if toggle["toggle_seq"] == page["innings_seq"]
        ]

    @cached_property
    def tables(self):
        commentary = _get_latest_pages(self.shown("ball_by_ball"), "url", "innings_seq")
        scorecards = _get_latest_pages(self.shown("scorecard"), "url", "innings_seq")
        return {
            "scores": [
                parse_score({**page, **toggle, "innings_seq": toggle["toggle_seq"]})
                for page in _get_latest_pages(self.usable("ball_by_ball"), "url")
                for toggle in page["toggles"]
            ],
            "overs": [row for innings in commentary for row in parse_overs(innings)],
            "batting_data": [
                row for innings in scorecards for row in parse_batting(innings)
            ],
            "bowling_data": [
                row for innings in scorecards for row in parse_bowling(innings)
            ],
        }

    @cached_property
    def commentary(self):
        return [
            entry for over in self.tables["overs"] for entry in parse_commentary(over)
        ]

    def listed(self, rows, job=None):
        """Join rows to fixtures to add the round, excluding matches the job already processed."""
        return [
            {**row, "round": self.fixtures[row["url"]]["round"], "row_id": row_id}
            for row_id, row in enumerate(rows)
            if row["url"] in self.fixtures and (job, row["url"]) not in self.done
        ]

    def first_arrivals(self, job):
        latest_first = sorted(self.shown(job), key=lambda page: -page["snapshot_id"])
        earliest_by_innings = {
            (page["url"], page["innings_seq"]): page for page in latest_first
        }
        return self.listed(earliest_by_innings.values(), job)

    def outcomes(self, job):
        by_url = dict.fromkeys(self.fixtures, "waiting")
        failed = dict.fromkeys(("no_html", "no_innings"), "failed")
        for status, outcome in {
            **failed,
            "abandoned": "abandoned",
            "usable": "extracted",
        }.items():
            pages = (
                p for p in self.statuses if (p["kind"], p["status"]) == (job, status)
            )
            by_url.update(
                {page["url"]: outcome for page in pages if page["url"] in by_url}
            )
        return {
            url: "skipped" if (job, url) in self.done else outcome
            for url, outcome in by_url.items()
        }

    def _standings(self, kinds, prefix, header_suffix, field_suffixes):
        for page in self._current(*kinds):
            rows = page["tree"].select(f"tr.{prefix}__table-row")
            row_headers = [
                (row, row.select(f"th.{prefix}__{header_suffix}")) for row in rows
            ]
            for row_seq, (row, (cell, *_)) in enumerate(
                (pair for pair in row_headers if pair[1]), 1
            ):
                texts = [
                    cell.first(f".{prefix}__{suffix}") for suffix in field_suffixes
                ]
                yield {**page, "row_seq": row_seq}, texts + row.texts(
                    f"td.{prefix}__table-cell"
                )

    @cached_property
    def leaderboards(self):
        rows = []
        kinds = ("batting_stats", "bowling_stats")
        field_suffixes = ("player-index", "player-name--name", "player-name--club")
        for row, cells in self._standings(kinds, STATS, "player-cell", field_suffixes):
            rank, player, club, total_text, average = _pad_cells(cells, 5)
            row.update(
                rank=parse_int(rank),
                total=parse_int(total_text),
                avg=parse_float(average),
            )
            rows.append(
                {**row, "player": player, "club": club, "category": row["kind"][:7]}
            )
        return rows

    @cached_property
    def ladder(self):
        rows = []
        field_suffixes = ("team-index", "team-name")
        for row, cells in self._standings(
            ["ladder"], STANDINGS, "team-cell", field_suffixes
        ):
            position, team, played, points, nrr, *results = _pad_cells(cells, 8)
            row.update(zip(("wins", "losses", "draws"), map(parse_int, results)))
            row.update(
                position=parse_int(position), team=team, played=parse_int(played)
            )
            rows.append({**row, "points": parse_float(points), "nrr": parse_float(nrr)})
        return rows
