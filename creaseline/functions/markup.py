"""Select elements and extract text from stored HTML using Spark's built-in regex functions.

Pages are expected to be well nested, with lowercase tags and double-quoted attributes, as
browsers serialise them. Other markup may yield unexpected values but never fails a job: every
repeated group is possessive, so backtracking is limited and recursion depth does not grow with
page size.

Whole-page checks are anchored at the start and consume runs of characters, which is faster in Java
than retrying a pattern at every position.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from creaseline.functions.basic import let, record
from creaseline.functions.references import (
    decode_references,
    has_ambiguous_reference,
    needs_reference_normalization,
    normalize_references,
)
from creaseline.functions.text import SPACE

# Maximum nesting depth at which the regex matches balanced tags. Any deeper page first has each
# tag's depth appended to its name, as in `<div_31>`, so no tag is nested in one of the same name.
_MAX_PATTERN_DEPTH = 24
_VOID_TAGS = "area|base|br|col|embed|hr|img|input|link|meta|source|track|wbr"

_TAG_NAME = "[a-z][a-z0-9-]*+"
_DEPTH_LABEL = r"(?:_-?\d++)?+"
_REST_OF_TAG = r'(?:[^<>"]+|"[^"]*")*+>'
_ANY_TAG = rf"<[/!]?[a-zA-Z]{_REST_OF_TAG}"
_LINE_BREAK = rf"<br{_DEPTH_LABEL}(?=[\s/>]){_REST_OF_TAG}"
_NON_RENDERED_MARKUP = (
    r"(?s)<(?:!--.*?(?:-->|\z)|(script|style)[\s>].*?(?:</\1\s*+>|\z))"
)
_PLAIN_TEXT = r"\A(?:[!-%'-;=-~\xA1-\x{167F}]+(?: (?!\z))?)*+\z"

# A text segment extends across any tags that contain no character reference.
_TAG_WITHOUT_REFERENCE = r'<[/!]?[a-zA-Z](?:[^<>"&]+|"[^"&]*")*+>'
_TAG_OR_TEXT = rf"{_ANY_TAG}|<|(?:[^<]+|{_TAG_WITHOUT_REFERENCE})++"

# Sanitized markup has no HTML comments, so they are safe to use as delimiters and markers.
_FENCE, _MARK = "<!---->", r"<!--(\S++) (\d++)-->"

# Patterns for "<" in an attribute value: a fast check, the enclosing tag, and each occurrence.
_HAS_QUOTED_BRACKET = r'\A(?:[^=]+|="(?>[^"<=]*)"|=(?!"(?>[^"<]*)<))*+='
_TAG_WITH_BRACKET = r'<[a-z](?:[^<>"]++|"[^"<]*+")*+(?:"[^"]*+"|[^<>"]++)++>'
_QUOTED_BRACKET = (
    r'((?:<[a-z][^<>"]*+(?<==)"|\G(?!\A))(?:[^"<]*+"[^<>"]*+(?<==)")*+[^"<]*+)<'
)

# Java requires lookbehinds to have a bounded length. This bound exceeds the length of any tag.
_WITHIN_TAG = "{0,9999999}?"


@dataclass(frozen=True)
class Element:
    """Selector that matches elements by tag, whole class names and one exact attribute value."""

    tag: str = ""
    classes: str = ""
    attribute: tuple[str, str] | None = None

    def opening(self, capture: str = "") -> str:
        """Build a regex that matches to the end of the opening tag, with the tag name as group 1.

        `capture` is a lookahead applied after the name. Where possible, the pattern starts with a
        class name or attribute value and then checks the enclosing tag, because Java scans for a
        long literal much faster than it tries a pattern at every position.
        """
        tag_name = rf"({self.tag or _TAG_NAME}{_DEPTH_LABEL})(?=[\s/>])"
        required = [("class", name) for name in self.classes.split()]
        required += [self.attribute] if self.attribute else []
        if not required:
            return f"<{tag_name}{capture}{_REST_OF_TAG}"
        (name, literal), *others = required
        checks = "".join(
            _has_attribute(attr, _value(attr, text)) for attr, text in others
        )
        prefix = rf'<(?={tag_name}{checks}{capture})[^<]{_WITHIN_TAG}\s{name}="{_value(name, literal)}'
        return rf'{re.escape(literal)}(?=[\s"])(?<={prefix})[^"<]*"{_REST_OF_TAG}'


def _value(attribute: str, text: str) -> str:
    """Build a regex that matches an attribute value up to the end of `text`.

    For `class`, `text` may be any one of the listed class names.
    """
    if attribute == "class":
        return rf'[^"<]{_WITHIN_TAG}(?<=[\s"]){re.escape(text)}(?=[\s"])'
    return f'{re.escape(text)}(?=")'


def _has_attribute(name: str, value: str) -> str:
    return rf'(?=(?:[^<>"]*+(?<!\s{name}=)"[^"]*")*+[^<>"]*+"{value})'


def _content_pattern() -> str:
    """Build a regex for the content up to the matching closing tag of the tag named in group 1."""
    content = r"(?:[^<]+|<(?!/\1[\s>]))*+"
    for _ in range(_MAX_PATTERN_DEPTH):
        content = rf"(?:[^<]+|<(?!/?\1[\s>])|<\1{content}</\1)*+"
    return content


def _shallow_pattern() -> str:
    """Build a regex for a page whose elements are all closed and within `_MAX_PATTERN_DEPTH`."""
    no_closing_tag = rf"(?![a-z])|(?:{_VOID_TAGS})[\s/>]"
    nested = rf"(?:[^<]+|<(?!/)(?:{no_closing_tag}))*+"
    for _ in range(_MAX_PATTERN_DEPTH):
        nested = rf"(?:[^<]+|<(?!/)(?:{no_closing_tag}|{nested}</))*+"
    return rf"\A{nested}\z"


_CONTENT = _content_pattern()
_SHALLOW = _shallow_pattern()


def sanitize_markup(html: Column) -> Column:
    """Remove content that could be mistaken for an element. Always apply this before selecting.

    Comments, scripts and styles are dropped, and any "<" in an attribute value is escaped.
    Character references are normalized, and tags in deeply nested pages get depth labels.
    """
    stripped = F.regexp_replace(
        html, f"{_NON_RENDERED_MARKUP}|({_TAG_WITH_BRACKET})", "$2"
    )
    escaped = F.regexp_replace(stripped, _QUOTED_BRACKET, "$1&lt;")
    has_non_rendered = (
        html.contains("<!--") | html.contains("<script") | html.contains("<style")
    )
    cleaned = (
        F.when(html.rlike(_HAS_QUOTED_BRACKET), escaped)
        .when(has_non_rendered, F.regexp_replace(html, _NON_RENDERED_MARKUP, ""))
        .otherwise(html)
    )
    return let(let(cleaned, _normalize_page_references), _add_depth_labels)


def _normalize_page_references(page: Column) -> Column:
    """Normalize character references, splitting tags from text only if that affects decoding."""

    def normalize_segments(is_ambiguous: Column) -> Column:
        tags_and_text = F.regexp_extract_all(page, F.lit(_TAG_OR_TEXT), 0)
        segments = F.when(is_ambiguous, tags_and_text).otherwise(F.array(page))
        return F.transform(
            segments,
            lambda s: normalize_references(s, is_ambiguous & s.startswith("<")),
        )

    normalized = F.array_join(
        let(has_ambiguous_reference(page), normalize_segments), ""
    )
    return F.when(needs_reference_normalization(page), normalized).otherwise(page)


def _add_depth_labels(page: Column) -> Column:
    """Give matching opening and closing tags the same depth label in a deeply nested page.

    With tags sorted by name and position, depth is the running count of opening tags minus that of
    closing tags. Both counts follow from a tag's overall rank and its index among the opening or
    closing tags.
    """

    def parse_tag(segment: Column, position: Column) -> Column:
        name = F.regexp_extract(segment, rf"\A</?({_TAG_NAME})", 1)
        return record(name=name, place=position, piece=segment)

    def label_tag(tag: Column, depth: Column) -> Column:
        label = F.concat(F.lit("$0_"), depth.cast("string"))
        segment = F.regexp_replace(tag["piece"], F.lit(rf"\A</?{_TAG_NAME}"), label)
        return record(place=tag["place"], piece=segment)

    def rebuild_page(tags: Column) -> Column:
        opening = F.filter(tags, lambda tag: ~tag["piece"].startswith("</"))
        closing = F.filter(tags, lambda tag: tag["piece"].startswith("</"))
        labelled = F.concat(
            F.transform(
                opening, lambda tag, index: label_tag(tag, 2 * index - tag["rank"])
            ),
            F.transform(
                closing, lambda tag, index: label_tag(tag, tag["rank"] - 2 * index - 1)
            ),
        )
        return F.array_join(F.sort_array(labelled)["piece"], "")

    sorted_tags = F.sort_array(F.transform(F.split(page, "(?=</?[a-z])"), parse_tag))
    ranked_tags = F.transform(
        sorted_tags, lambda tag, rank: tag.withField("rank", rank)
    )
    return F.when(page.rlike(_SHALLOW), page).otherwise(let(ranked_tags, rebuild_page))


def markup_within(markup: Column, element: Element) -> Column:
    """Concatenate the inner markup of the outermost matches, for lookups that share an ancestor."""
    outermost = F.regexp_extract_all(
        markup, F.lit(f"{element.opening()}({_CONTENT})"), 2
    )
    return F.array_join(outermost, "")


def find_all(markup: Column, *path: Element) -> Column:
    """Return the inner markup of each element matching a descendant path, in document order."""
    *ancestors, target = path
    for ancestor in ancestors:
        markup = markup_within(markup, ancestor)
    return F.regexp_extract_all(markup, F.lit(f"{target.opening()}(?=({_CONTENT}))"), 2)


def find_any(markup: Column, *paths: Sequence[Element]) -> Column:
    """Return the elements matching any of the descendant paths, once each and in document order.

    Each result is a struct of the element's `inner` markup and the index of the first matching
    `path`.
    """

    def parse_match(match: Column) -> Column:
        inner = F.regexp_replace(F.substr(match, F.instr(match, ">") + 1), _MARK, "")
        return record(inner=inner, path=F.substring_index(match, "-", 1).cast("int"))

    for path_index, path in enumerate(paths):
        markup = _mark_path_matches(markup, path, path_index)
    # Capture from the path index in an element's last marker to the element's end, e.g. "2-->text".
    pattern = rf"<!--(\S++) (?=(\d++-->(?!<!--){_CONTENT}))"
    return F.transform(F.regexp_extract_all(markup, F.lit(pattern), 2), parse_match)


def _mark_path_matches(
    markup: Column, path: Sequence[Element], path_index: int
) -> Column:
    """Insert a marker with the tag name and path index after each opening tag matching the path."""
    first, *rest = path
    if not rest:
        return F.regexp_replace(markup, first.opening(), f"$0<!--$1 {path_index}-->")

    def mark_descendants(segment: Column, index: Column) -> Column:
        return F.when(
            index % 2 == 1, _mark_path_matches(segment, rest, path_index)
        ).otherwise(segment)

    delimited = F.regexp_replace(
        markup, f"{first.opening()}{_CONTENT}", f"{_FENCE}$0{_FENCE}"
    )
    return F.array_join(F.transform(F.split(delimited, _FENCE), mark_descendants), "")


def find(markup: Column, *path: Element) -> Column:
    """Return the inner markup of the first element matching a descendant path, or null."""
    return F.get(find_all(markup, *path), 0)


def contains(markup: Column, element: Element) -> Column:
    """Check whether the markup contains a matching element."""
    return markup.rlike(element.opening())


def find_attribute_values(markup: Column, element: Element, name: str) -> Column:
    """Return the attribute value of each element matched by `find_all`; empty if it is absent."""
    value_pattern = _has_attribute(name, '([^"]*)')
    values = F.regexp_extract_all(
        markup, F.lit(element.opening(f"(?:{value_pattern}|)")), 2
    )
    return F.transform(values, decode_references)


def extract_text(markup: Column) -> Column:
    """Strip tags, decode entities, collapse whitespace and convert `<br>` to a newline."""
    return let(markup, _markup_to_text)


def find_text(markup: Column, *path: Element) -> Column:
    """Return the text of the first element matching a descendant path, or null."""
    return extract_text(find(markup, *path))


def find_texts(markup: Column, *path: Element) -> Column:
    """Return the text of each element matching a descendant path."""
    return F.transform(find_all(markup, *path), _markup_to_text)


def _markup_to_text(markup: Column) -> Column:
    def clean_line(segment: Column) -> Column:
        decoded = let(F.regexp_replace(segment, _ANY_TAG, ""), decode_references)
        return F.trim(F.regexp_replace(decoded, f"{SPACE}+", " "))

    # Split only when needed, because Spark recompiles the split pattern for every value.
    segments = F.when(markup.contains("<br"), F.split(markup, _LINE_BREAK)).otherwise(
        F.array(markup)
    )
    text = F.array_join(F.transform(segments, clean_line), "\n")
    return F.when(~markup.rlike(_PLAIN_TEXT), F.btrim(text, F.lit("\n"))).otherwise(
        markup
    )
