"""Decode HTML character references according to the HTML standard.

Named references use the longest match, the semicolon is optional for legacy names and numeric
references, and unknown names are left unchanged. The full rules form a large expression, so they
are applied once per page to normalize its references. A decoder bundled with Spark then decodes
the normalized references in each text extracted from the page.
"""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from creaseline.functions.basic import let

_DECODER = ("org.apache.commons.text.StringEscapeUtils", "unescapeHtml4")

# Matches anything except the five common entities and decimal references 32-127 and 160-9999.
_NEEDS_NORMALIZATION = (
    "(?!(?:amp|lt|gt|quot|nbsp"
    r"|#(?:3[2-9]|[4-9]\d|1[01]\d|12[0-7]|1[6-9]\d|[2-9]\d\d|[1-9]\d{3}));)"
)

# Spark map lookups are linear scans, so put legacy names first and then sort by length.
_NAMED_REFERENCES = {
    f"&{name}": "".join(f"&#{ord(char)};" for char in html5[name])
    for name in sorted(
        html5, key=lambda name: (name.rstrip(";") not in html5, len(name))
    )
}
_LEGACY_NAMES = "|".join(
    name[1:] for name in reversed(_NAMED_REFERENCES) if not name.endswith(";")
)
_NUMERIC_REFERENCE = r"\A&#(?:[xX]0*([0-9a-fA-F]++)|0*([0-9]++));?"

# Matches the characters after an "&" that can affect how it is decoded.
_REFERENCE = r"\A#?[a-zA-Z0-9]*+[;=]?"

# Numeric references 128 to 159 map to Windows-1252 characters, where defined.
_FIRST_CONTROL = 128
_WINDOWS_1252 = [
    ord(bytes([n]).decode("cp1252", "ignore") or chr(n)) for n in range(128, 160)
]
_REPLACEMENT = 0xFFFD
_LAST_CODE_POINT = 0x10FFFF
_SURROGATES = (0xD800, 0xDFFF)


def needs_reference_normalization(markup: Column) -> Column:
    """Check for references that `decode_references` alone may not decode correctly."""
    return _matches_after_ampersand(markup, _NEEDS_NORMALIZATION)


def has_ambiguous_reference(markup: Column) -> Column:
    """Check for references that may decode differently in a tag than in text."""
    return _matches_after_ampersand(markup, f"(?!#)(?:{_LEGACY_NAMES})[=a-zA-Z0-9]")


def normalize_references(markup: Column, is_tag: Column) -> Column:
    """Rewrite a tag or text segment so every "&" starts a reference `decode_references` supports.

    In a tag, a legacy name followed by "=", a letter or a digit is not decoded, as in `?a=1&copy=2`.
    """
    entity_map = F.from_json(
        F.lit(json.dumps(_NAMED_REFERENCES)), "map<string, string>"
    )

    def normalize_reference(ref: Column) -> Column:
        def resolve_entity(name: Column) -> Column:
            suffix = F.substr(ref, F.length(name) + 1)
            is_query_param = (
                is_tag & ~name.endswith(";") & suffix.rlike(r"\A[=a-zA-Z0-9]")
            )
            resolved = F.concat(F.try_element_at(entity_map, name), suffix)
            return F.when((name != "") & ~is_query_param, resolved)

        names = (
            F.regexp_extract(ref, rf"\A&(?:{pat})", 0)
            for pat in ("[a-zA-Z0-9]++;", _LEGACY_NAMES)
        )
        matches = F.filter(
            F.transform(F.array(*names), resolve_entity), lambda x: x.isNotNull()
        )
        as_text = F.coalesce(
            F.get(matches, 0), F.replace(ref, F.lit("&"), F.lit("&amp;"))
        )
        return F.when(
            ref.rlike(_NUMERIC_REFERENCE), _normalize_numeric_reference(ref)
        ).otherwise(as_text)

    def normalize_segment(segment: Column, index: Column) -> Column:
        ref = F.concat(F.lit("&"), F.regexp_extract(segment, _REFERENCE, 0))
        normalized = F.regexp_replace(
            segment, F.lit(_REFERENCE), let(ref, normalize_reference)
        )
        return F.when(index > 0, normalized).otherwise(segment)

    return F.array_join(F.transform(F.split(markup, "&"), normalize_segment), "")


def decode_references(text: Column) -> Column:
    """Decode the references produced by `normalize_references` in a single pass."""
    decoded = F.try_reflect(*map(F.lit, _DECODER), text)
    return F.coalesce(F.when(text.contains("&"), decoded), text)


def _matches_after_ampersand(markup: Column, pattern: str) -> Column:
    """Check whether the pattern matches immediately after any "&".

    In Java, splitting on a single literal character is much faster than a regex search for it.
    """
    segments = F.split(markup, "&")
    matches = F.filter(
        segments, lambda segment, index: (index > 0) & segment.rlike(rf"\A{pattern}")
    )
    return F.array_size(matches) > 0


def _normalize_numeric_reference(text: Column) -> Column:
    """Rewrite the leading numeric reference as a decimal reference to its resolved code point."""

    def resolve_code_point(number: Column) -> Column:
        is_valid = number.between(1, _LAST_CODE_POINT) & ~number.between(*_SURROGATES)
        remapped = F.coalesce(
            F.get(F.lit(_WINDOWS_1252), number - _FIRST_CONTROL), number
        )
        return F.when(is_valid, remapped).otherwise(_REPLACEMENT)

    hexadecimal, decimal = (
        F.regexp_extract(text, _NUMERIC_REFERENCE, group) for group in (1, 2)
    )
    digits = F.when(F.length(hexadecimal).between(1, 6), F.conv(hexadecimal, 16, 10))
    code_point = let(
        digits.otherwise(decimal).try_cast("int"), resolve_code_point
    ).cast("string")
    return F.concat(
        F.lit("&#"),
        code_point,
        F.lit(";"),
        F.regexp_replace(text, _NUMERIC_REFERENCE, ""),
    )
