"""Extract link targets from HTML with a single linear-time regex scan in the JVM."""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    conv,
    decode,
    from_json,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
)

# Quantifiers are possessive and unclosed constructs match to the end of the page, which prevents
# backtracking and stack overflows on any input.
_VALUE = r"""(?:\s*+=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+))?+"""
_ATTRIBUTE = rf"[^\s/>][^\s/>=]*+{_VALUE}"
_ATTRIBUTES = rf"(?:[\s/]++|{_ATTRIBUTE})*+"
_COMMENT = r"<!--(?:-?>|.*?(?:--!?>|\z))"
_SCRIPT_OR_STYLE = rf"<(script|style)(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1(?=[\s/>])|\z)"
_ANCHOR = (
    rf"<a(?=[\s/]{_ATTRIBUTES}>)(?:[\s/]++|(href(?=[\s/>=]){_VALUE})|{_ATTRIBUTE})*+"
)
_OTHER_TAG = rf"<[a-z][^\s/>]*+{_ATTRIBUTES}|<[!?/][^>]*+"

# Consume all markup so that links embedded in it are skipped. Group 2 captures an anchor's last href.
_MARKUP = f"(?is){_COMMENT}|{_SCRIPT_OR_STYLE}|{_ANCHOR}|{_OTHER_TAG}"
_HREF_VALUE = r"""(?is)\Ahref\s*+=?+\s*+(?:"(.*)"|'(.*)'|(.*))\z"""

# In attributes, a named entity with no semicolon is not decoded if "=" follows, so ?a=1&copy=2 is unchanged.
_ENTITY_OR_TEXT = (
    r"&#[0-9]++;?|&#[xX][0-9a-fA-F]++;?|&[A-Za-z0-9]++(?:;|(?!=))|&|[^&]++"
)
_NAMED_ENTITIES = json.dumps({f"&{name}": text for name, text in html5.items()})

# HTML maps numeric entities 128 to 159 to Windows-1252 characters, where that encoding defines them.
_WINDOWS_1252 = {
    chr(code): text
    for code in range(128, 160)
    if (text := bytes([code]).decode("cp1252", errors="ignore"))
}


def extract_href_attributes(html: Column) -> Column:
    """Extract the raw href attribute of every anchor that has one, in document order."""
    return array_remove(regexp_extract_all(html, lit(_MARKUP), 2), "")


def href_value(attribute: Column) -> Column:
    """Return the decoded value of an attribute from `extract_href_attributes`, or "" if it has no value."""
    return decode_entities(regexp_replace(attribute, _HREF_VALUE, "$1$2$3"))


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities in attribute text in a single, non-recursive pass."""
    entity_map = from_json(lit(_NAMED_ENTITIES), "map<string, string>")

    def decode_token(token: Column) -> Column:
        return (
            when(~token.startswith("&"), token)
            .when(token == "&amp;", "&")
            .when(token.startswith("&#"), _decode_numeric_entity(token))
            .otherwise(coalesce(try_element_at(entity_map, token), token))
        )

    tokens = regexp_extract_all(text, lit(_ENTITY_OR_TEXT), 0)
    return when(
        text.contains("&"), array_join(transform(tokens, decode_token), "")
    ).otherwise(text)


def _decode_numeric_entity(entity: Column) -> Column:
    """Decode an entity such as `&#47;` or `&#x2f;`. Invalid code points become the replacement character."""
    decimal_digits = regexp_extract(entity, r"\A&#0*([0-9]{1,7});?\z", 1)
    hex_digits = regexp_extract(entity, r"\A&#[xX]0*([0-9a-fA-F]{1,6});?\z", 1)
    code_point = coalesce(
        decimal_digits.try_cast("int"), conv(hex_digits, 16, 10).try_cast("int")
    )
    character = decode(unhex(lpad(F.hex(code_point), 16, "0000FEFF00000000")), "UTF-32")
    return when(
        code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF),
        translate(character, "".join(_WINDOWS_1252), "".join(_WINDOWS_1252.values())),
    ).otherwise("\N{REPLACEMENT CHARACTER}")
