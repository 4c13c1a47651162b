"""Builders for HTML pages in the results site's markup. All names and URLs are synthetic."""

from datetime import UTC, datetime, timedelta

COMMENTARY = "w-play-match-centre-ballbyball"
STANDINGS = "w-play-competition-standings"
STATS = "w-play-competition-stats"
TWO_INNINGS = (
    "<span>AAA</span> <span>6-180</span>",
    "<span>BBB</span> <span>143</span>",
)


def capture(snapshot_id, url, kind, html, innings_seq=None, hour=None, grade=None):
    start = datetime(2025, 3, 1, tzinfo=UTC)
    return {
        "snapshot_id": snapshot_id,
        "url": url,
        "kind": kind,
        "grade": grade,
        "innings_seq": innings_seq,
        "captured_at": start
        + timedelta(hours=snapshot_id % 1000 if hour is None else hour),
        "html": html,
    }


def team(side, name):
    name_tag = f'<span class="o-play-match-card__team-name">{name}</span>'
    return f'<div class="o-play-match-card__team--{side}"><div><div></div></div>{name_tag}</div>'


def match_card(href, home="Aaa 1st XI", away="Bbb 1st XI"):
    teams = team("home", home) + team("away", away)
    return (
        f'<a data-href="x" href="{href}" class="js o-play-match-card__link">{teams}</a>'
    )


def section(heading, *cards):
    title = (
        f'<h3 class="w-fixtures-listing__section-header"><span>{heading}</span></h3>'
    )
    list_items = "".join(f"<li>{card}</li>" for card in cards)
    return f'<li class="w-fixtures-listing__item">{title}<ul>{list_items}</ul></li>'


def match_page(
    body="", captions=TWO_INNINGS, tag="Completed", names=("Aaa 1st XI", "Bbb")
):
    options = "".join(
        f'<div class="o-toggle__option"><div><input></div>'
        f'<label class="o-toggle__label">{caption}</label></div>'
        for caption in captions
    )
    return (
        f'<html><span class="o-content-meta__tag-match-status--completed">{tag}</span>'
        f'{team("home", names[0])}{team("away", names[1])}<button id="tab-ball-by-ball"></button>'
        f'<fieldset name="innings" class="js-toggle o-toggle">{options}</fieldset>{body}</html>'
    )


def over(title, runs="0", wickets="", summary=None, message=None):
    css = COMMENTARY
    entries = ""
    if summary is not None:
        content = f'<i class="{css}__content">{summary}</i>'
        entries += f'<li class="{css}__entry--over-summary">{content}</li>'
    if message is not None:
        entries += f'<li><p class="{css}__entry--message">{message}</p></li>'
    return (
        f'<article class="{css}__over"><h3 class="{css}__over-title">{title}</h3>'
        f'<span class="{css}__runs">99</span><p class="{css}__runs-wickets">'
        f'<span class="{css}__runs">{runs}</span><span class="{css}__wickets">{wickets}</span></p>'
        f"<ul>{entries}</ul></article>"
    )


def scorecard(*rows):
    rows_html = "".join(
        f"<tr>{''.join(f'<td>{cell}</td>' for cell in row)}</tr>" for row in rows
    )
    return f"<table><thead><tr><td>Name</td><td>R</td></tr></thead><tbody>{rows_html}</tbody></table>"


def ladder_row(rank, name, *cells):
    css = STANDINGS
    header = (
        f'<b class="{css}__team-index">{rank}</b><a class="{css}__team-name">{name}</a>'
    )
    cells_html = "".join(f'<td class="{css}__table-cell">{cell}</td>' for cell in cells)
    return f'<tr class="{css}__table-row"><th class="{css}__team-cell">{header}</th>{cells_html}</tr>'


def leaderboard_row(rank, name, *cells):
    css = STATS
    header = f'<b class="{css}__player-index">{rank}</b><a class="{css}__player-name--name">{name}</a>'
    cells_html = "".join(f'<td class="{css}__table-cell">{cell}</td>' for cell in cells)
    return f'<tr class="{css}__table-row"><th class="{css}__player-cell">{header}</th>{cells_html}</tr>'
