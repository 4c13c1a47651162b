"""Test column expressions against hand-computed values."""

import csv
import io
import math
import random
from html.entities import html5
from statistics import NormalDist

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creaseline.functions import cricket, csv_text, distributions, markup, text
from creaseline.functions.basic import record
from creaseline.functions.markup import Element
from creaseline.runtime import create_small_df
from tests.support.slow_pages import parse_html


@pytest.fixture(scope="module")
def evaluate(spark):
    def run(function, values, dtype="string"):
        df = create_small_df(spark, ({"v": value} for value in values), {"v": dtype})
        return [row[0] for row in df.select(function(F.col("v"))).collect()]

    return run


@pytest.fixture(scope="module")
def check(evaluate):
    def assert_cases(function, cases, dtype="string"):
        assert dict(zip(cases, evaluate(function, cases, dtype))) == cases

    return assert_cases


def test_numeric_parsing_accepts_only_plain_decimals(check):
    invalid = dict.fromkeys([None, "", "1 2", *"- nan 9d 45* 1e3 +1 .5 5. ٣".split()])
    check(
        text.to_int,
        {**invalid, "\xa03.9\n": 3, "-2.5": -2, "007": 7, "2147483648": None},
    )
    check(text.to_double, {**invalid, " -0.25 ": -0.25, "9" * 400: None})


def test_base_team(check):
    unchanged = {label: label for label in ("2ND AAA", "AAA 1st XI", "1stAAA", None)}
    changed = {
        "2nd ST": "ST",
        "1st\xa0 AAA\t": "AAA",
        "1st 2nd A": "2nd A",
        " 1st A": "1st A",
    }
    check(cricket.base_team, {**unchanged, **changed})


def test_parse_score_reads_wickets_before_runs(check):
    cases = {
        "6-180": (180, "6", False),
        "6 - 180": (180, "6", False),
        "143": (143, "10", False),
        "9d-311": (311, "9d", True),
        "9-311d": (311, "9", True),
        "218D": (218, "10", True),
        "": (None, "10", False),
    }
    check(lambda score: record(**cricket.parse_score(score)), cases)


def test_only_lowercase_d_marks_a_declaration(check):
    cases = {"9d": (9, 1), "10": (10, 0), "8D": (0, 0), "d": (0, 1), None: (0, 0)}
    check(lambda wickets: record(**cricket.parse_wickets(wickets)), cases)


def test_dismissal_classification(check):
    cases = {
        "c: x b: y": ["caught", "caught"],
        "c&b: y": ["caught", "caught"],
        "lbw: y": ["lbw", "bowled_lbw"],
        "st: x b: y": ["stumped", "other"],
        "c: x, run out": ["run_out", "run_out"],
        "did not bat": ["did_not_bat", "not_out"],
        "retired not out": ["retired", "not_out"],
        None: ["unknown", "other"],
    }
    check(
        lambda col: F.array(
            cricket.classify_dismissal_fine(col), cricket.classify_dismissal_coarse(col)
        ),
        cases,
    )


def test_overs_and_phases(check):
    check(
        cricket.legal_balls,
        {3.2: 20, 0.5: 5, 3.6: 24, 0.25: 2, 10.0: 60, None: None},
        "double",
    )
    check(
        cricket.over_phase,
        {-1: "powerplay", 10: "powerplay", 30: "middle", 31: "death"},
        "int",
    )


def test_bowler_name_extraction(check):
    check(
        cricket.extract_bowler_from_summary,
        {"Bowler: A Roe. 4": "A Roe", "BOWLER: A. R.": "A", "x": ""},
    )
    messages = {
        "A Roe to B Doe: 1": "A Roe",
        "Out! Caught. A Roe TO B": "A Roe",
        "Out! A to B": "",
    }
    check(cricket.extract_bowler_from_message, messages)


def test_element_matching_uses_exact_class_names_and_balanced_tags(check):
    nested_html = "<div>" * 20 + "in" + "</div>" * 20
    cases = {
        f'<div class="x a">{nested_html} out</div>after': ["in out"],
        '<b class="a-b">no</b><b data-class="a">no</b><b id="1" class="a\tb">yes</b>': [
            "yes"
        ],
        '<i class="a">1<i class="a">2</i></i>': ["12", "2"],
        '<!-- <b class="a">no</b> --><style><b class="a">no</b></style>': [],
        '<b title="<!--" class="a" alt="1 > 0"> x&nbsp;&amp;lt;<br >\ty </b>': [
            "x &lt;\ny"
        ],
    }
    check(
        lambda html: markup.find_texts(
            markup.sanitize_markup(html), Element(classes="a")
        ),
        cases,
    )


def test_legacy_and_numeric_entity_decoding_matches_html_parser(check):
    rng = random.Random(0)
    fragments = [
        "&",
        "&",
        "#",
        "x",
        ";",
        " ",
        "amp",
        "not",
        "in",
        "lt",
        "39",
        "150",
        "<i></i>",
        "é",
    ]
    samples = [
        "a &amp b, O&#39Neil,&nbsp x &#150; &notit; &notin; &ampamp; &amp;#39; &am<i></i>p; R&D &",
        "&#0; &#xD800; &#x110000; &#99999999999999999999; &#xFFFFFFFFFFFFFFFFF; &#; &#x; &#X1f3cF",
        "&#000000000065;&#x000000042 &#60;b&#62; 1 < 2 &copy=3",
        " ".join(f"&#{code_point}x" for code_point in range(128, 170)),
        " ".join(f"&{name}z" for name in html5),
        *("".join(rng.choices(fragments, k=12)) for _ in range(300)),
    ]
    cases = {
        page: parse_html(page).first("b") for page in (f"<b>{s}</b>" for s in samples)
    }
    # The HTML standard keeps control characters, which Python's parser drops.
    cases["<b>&#1&#127;</b>"] = "\x01\x7f"
    check(
        lambda html: markup.find_text(markup.sanitize_markup(html), Element("b")), cases
    )


def test_href_preserves_query_parameters_resembling_legacy_entities(check):
    cases = {
        '<a href="?a=1&copy=2&notes&amp;b=&eacute &#39"></a>': [
            "?a=1&copy=2&notes&b=é '"
        ]
    }
    link = Element("a")
    check(
        lambda html: markup.find_attribute_values(
            markup.sanitize_markup(html), link, "href"
        ),
        cases,
    )


def test_find_any_returns_distinct_elements_in_document_order(check):
    page = (
        '<p class="c">1</p><li class="s c"><p>2<i class="c">3</i></p><li class="s">'
        '<p class="c"></p></li></li><b class="c">4</b>'
    )
    paths = (
        [Element("li", "s"), Element(classes="c")],
        [Element("p")],
        [Element(classes="c")],
    )

    def find_entries(html):
        entries = markup.find_any(html, *paths)
        return F.transform(
            entries, lambda e: F.struct(markup.extract_text(e.inner), e.path)
        )

    check(
        find_entries,
        {page: [("1", 1), ("23", 2), ("23", 1), ("3", 0), ("", 0), ("4", 2)]},
    )


def test_deep_nesting_and_all_named_entities_match_html_parser(check):
    def make_nested_html(depth):
        opening = '<div class="a">A <br><span><input>' + '<div title="x">' * depth
        closing = "</div>" * depth + "</span> tail</div>"
        return f'{opening}deep <div class="a"></div>{closing}<div>no</div>'

    all_entities = " ".join(f"&{name}" for name in html5 if name.endswith(";"))
    pages = [
        *map(make_nested_html, (20, 21, 22, 23, 24, 25, 100, 300)),
        '<b class="a">Ko&ccaron;&lpar;c&rpar;&comma; &amp;ccaron; &LT;i&GT; &nothing; &#x41;</b>',
        f'<b class="a">{all_entities}</b>',
    ]
    cases = {page: parse_html(page).texts(".a") for page in pages}
    check(
        lambda html: markup.find_texts(
            markup.sanitize_markup(html), Element(classes="a")
        ),
        cases,
    )
    path = Element("div", "a"), Element("span")
    cases = {page: parse_html(page).texts("div.a span") for page in pages}
    check(lambda html: markup.find_texts(markup.sanitize_markup(html), *path), cases)


def test_malformed_or_large_markup_does_not_raise(evaluate):
    # Synthetic pages with deliberately malformed HTML.
    pages = [
        "<td>" * 3000,
        '<td a="' * 3000,
        "<td>" + "<b>x</b>" * 50_000,
        "<td>&#99999999;",
        "<",
    ]
    actual = evaluate(
        lambda html: markup.find_text(markup.sanitize_markup(html), Element("td")),
        pages,
    )
    assert actual[2] == "x" * 50_000


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a ,"\\é', max_size=6), min_size=2, max_size=5), min_size=30
    )
)
def test_fields_round_trip_through_csv_writer(evaluate, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert evaluate(csv_text.split_fields, buffer.getvalue().splitlines()) == records


def test_split_lines_and_fields(check):
    check(
        csv_text.split_lines, {"a\r\nb": ["a", "b"], "a\n": ["a"], "a\n\n": ["a", ""]}
    )
    check(csv_text.split_fields, {'a,"b': None, 'a"b,': ['a"b', ""], '"a""': None})


def test_normal_quantile(evaluate):
    probabilities = [1e-300, 1e-15, 1e-9, 0.01, 0.075, 0.3, 0.5, 0.9, 0.999, 1 - 1e-13]
    expected = [NormalDist().inv_cdf(p) for p in probabilities]
    actual = evaluate(distributions.normal_quantile, probabilities, "double")
    assert actual == pytest.approx(expected, rel=1e-14)


@pytest.mark.parametrize("degrees", [1, 2, 7, 60, 15_000])
@pytest.mark.parametrize("t", [0.01, 1.0, 1.8, -4.5])
def test_student_p_value_matches_numerical_integration(t, degrees):
    nodes, weights = np.polynomial.legendre.leggauss(200)
    scale = math.exp(math.lgamma((degrees + 1) / 2) - math.lgamma(degrees / 2))
    density = (1 + (nodes * t) ** 2 / degrees) ** (-(degrees + 1) / 2)
    central_mass = scale / math.sqrt(degrees * math.pi) * abs(t) * weights @ density
    assert distributions.student_p_value(t, degrees) == pytest.approx(
        1 - central_mass, abs=1e-10
    )


def test_negligible_p_values_are_reported_as_zero():
    assert (
        distributions.normal_p_value(8) == distributions.student_p_value(40, 500) == 0
    )
    assert distributions.chi_square_p_value(3.841458820694124) == pytest.approx(0.05)
