"""HTML element selectors for extracting data from the results site."""

from creaseline.functions.markup import Element

SPAN = Element("span")
TABLE = Element("table")
BODY_ROW = (Element("tbody"), Element("tr"))
CELL = Element("td")

# Fixture listings
SECTION = Element("li", "w-fixtures-listing__item")
SECTION_HEADING = (Element("h3", "w-fixtures-listing__section-header"), SPAN)
MATCH_CARD = Element("a", "o-play-match-card__link")
TEAM_NAME = Element(classes="o-play-match-card__team-name")
HOME_NAME = (Element(classes="o-play-match-card__team--home"), TEAM_NAME)
AWAY_NAME = (Element(classes="o-play-match-card__team--away"), TEAM_NAME)

# Match page header
COMPLETED_TAG = Element("span", "o-content-meta__tag-match-status--completed")
BALL_BY_BALL_TAB = Element(attribute=("id", "tab-ball-by-ball"))
TOGGLE = (
    Element("fieldset", "o-toggle js-toggle", ("name", "innings")),
    Element(classes="o-toggle__option"),
)
CAPTION = Element("label", "o-toggle__label")

# Ball-by-ball commentary
_COMMENTARY_PREFIX = "w-play-match-centre-ballbyball"
OVER_BLOCK = Element("article", f"{_COMMENTARY_PREFIX}__over")
OVER_TITLE = Element("h3", f"{_COMMENTARY_PREFIX}__over-title")
OVER_FIGURES = Element("p", f"{_COMMENTARY_PREFIX}__runs-wickets")
RUNS_FIGURE = Element("span", f"{_COMMENTARY_PREFIX}__runs")
WICKETS_FIGURE = Element("span", f"{_COMMENTARY_PREFIX}__wickets")
ENTRY_CONTENT = Element(classes=f"{_COMMENTARY_PREFIX}__content")
OVER_SUMMARY = (
    Element("li", f"{_COMMENTARY_PREFIX}__entry--over-summary"),
    ENTRY_CONTENT,
)
MESSAGE = Element("p", f"{_COMMENTARY_PREFIX}__entry--message")

# Leaderboards
_STATS_PREFIX = "w-play-competition-stats"
LEADERBOARD_ROW = Element("tr", f"{_STATS_PREFIX}__table-row")
LEADERBOARD_CELL = Element("td", f"{_STATS_PREFIX}__table-cell")
PLAYER_CELL = Element("th", f"{_STATS_PREFIX}__player-cell")
PLAYER_INDEX = Element(classes=f"{_STATS_PREFIX}__player-index")
PLAYER_NAME = Element(classes=f"{_STATS_PREFIX}__player-name--name")
PLAYER_CLUB = Element(classes=f"{_STATS_PREFIX}__player-name--club")

# Ladders
_STANDINGS_PREFIX = "w-play-competition-standings"
LADDER_ROW = Element("tr", f"{_STANDINGS_PREFIX}__table-row")
LADDER_CELL = Element("td", f"{_STANDINGS_PREFIX}__table-cell")
LADDER_TEAM_CELL = Element("th", f"{_STANDINGS_PREFIX}__team-cell")
LADDER_INDEX = Element(classes=f"{_STANDINGS_PREFIX}__team-index")
LADDER_NAME = Element(classes=f"{_STANDINGS_PREFIX}__team-name")
