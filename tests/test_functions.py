"""Table-driven tests for the scalar functions. The HTML and malformed JSON are synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, struct, transform, try_parse_json

from shelfloom.functions import json_values, text
from shelfloom.functions.html import extract_href_attributes, href_value
from shelfloom.schemas import DECIMAL
from tests.brute_force import values


@pytest.fixture
def evaluate(spark):
    """Provide a function mapping each input to an expression's result over columns `text` (raw) and `value` (parsed)."""

    def evaluate_expression(expression, inputs):
        df = spark.createDataFrame([(entry,) for entry in inputs], "text string")
        column = expr(expression) if isinstance(expression, str) else expression
        return dict(
            df.withColumn("value", try_parse_json("text"))
            .select("text", column)
            .collect()
        )

    return evaluate_expression


CONVERSIONS = {
    "int": {
        "7": 7,
        "2.5": 3,
        "-2.5": -3,
        "0.4999999999": 0,
        "1e3": 1000,
        "2147483647.4": 2147483647,
        '" +007 "': 7,
        **dict.fromkeys(["2147483647.5", "3000000000", "true", "[7]"]),
        **dict.fromkeys(['"2.5"', '"1e3"', '""', '"\\t7"', '"7\\n"', '"７"']),
    },
    "bigint": {
        "9223372036854775807": 2**63 - 1,
        '"-9223372036854775808"': -(2**63),
        f'"{"0" * 50}12"': 12,
        **dict.fromkeys(
            [
                "9223372036854775808",
                '"9223372036854775808"',
                "1e400",
                "9" * 60,
                '"ad-slot"',
            ]
        ),
    },
    DECIMAL: {
        "12": Decimal(12),
        "1.0000005": Decimal("1.000001"),
        "-1.0000005": Decimal("-1.000001"),
        "2.5e-3": Decimal("0.0025"),
        '" .5e1 "': Decimal(5),
        "9" * 32: Decimal("9" * 32),
        f'"25{"0" * 9_999}e-10000"': Decimal("2.5"),
        **dict.fromkeys(
            ['"1e-10000"', '"-1E-99999999999999999999 "', '"0.0e999999999"'], Decimal(0)
        ),
        **dict.fromkeys(
            [
                "1" + "0" * 32,
                '"15%"',
                '"NaN"',
                '"1e999999999"',
                '"1,000"',
                '"."',
                "false",
                "{}",
            ]
        ),
    },
    "string": {
        **{
            '"  Đồ\\/🎁"': "  Đồ/🎁",
            '"{}"': "{}",
            '""': "",
            "120": "120",
            "1.25": "1.25",
            "true": "true",
        },
        **dict.fromkeys(["{}", '["a"]']),
    },
    "boolean": {
        "true": True,
        '"false"': False,
        **dict.fromkeys(["1", "0", '"TRUE"', '"yes"', "[]"]),
    },
}


@pytest.mark.parametrize("to_type", CONVERSIONS)
def test_converts_json_values_to_target_type(evaluate, to_type):
    cases = CONVERSIONS[to_type]
    nulls = {"null": None, None: None}
    assert (
        evaluate(json_values.convert("value", to_type), cases | nulls) == cases | nulls
    )
    unconvertible = {
        source: converted is None for source, converted in cases.items()
    } | dict.fromkeys(nulls, False)
    assert (
        evaluate(json_values.is_unconvertible("value", to_type), unconvertible)
        == unconvertible
    )


def test_truthiness_and_json_type_match_python(evaluate):
    sources = [
        "null",
        "false",
        "0",
        "-0.0",
        "0e0",
        "-0e0",
        '""',
        "[ ]",
        "{}",
        '"false"',
        '"0"',
        '"null"',
        "[0]",
        "0.1",
    ]
    assert evaluate(json_values.is_truthy("value"), sources) == {
        s: bool(values.parse_json(s)) for s in sources
    }
    assert evaluate(json_values.kind("value"), sources) == {
        s: values.kind(values.parse_json(s)) for s in sources
    }


def test_default_applies_to_missing_key_but_not_explicit_null(evaluate):
    expression = json_values.convert(
        json_values.or_default(json_values.member("value", "sold"), "0"), "int"
    )
    cases = {
        '{"sold": 7}': 7,
        '{"sold": null}': None,
        '{"Sold": 7}': 0,
        "null": 0,
        '{"sold": 1, "sold": 2}': 2,
    }
    assert evaluate(expression, cases) == cases


def hrefs():
    return transform(extract_href_attributes(col("text")), href_value)


def test_extracts_hrefs_from_anchor_tags(evaluate):
    cases = {
        """<a href="/a"><A HREF='/b'><a href=/c/><a\n href = "/d" >""": [
            "/a",
            "/b",
            "/c/",
            "/d",
        ],
        """<a title="x > href=/no" href=" /a "><a href="/no" href="/b"><a/href="/c"class=x>""": [
            " /a ",
            "/b",
            "/c",
        ],
        """<a href><a href=""><a href=><a href="it's"><a href='"'>""": [
            "",
            "",
            "",
            "it's",
            '"',
        ],
        """<a><a name=x><a data-href="/no" hreflang=en><area href="/no"><link href="/no"></a href="/no">""": [],
        """<!-- <a href="/no"> --><script>'<a href="/no">'</SCRIPT ><style><a href=/no></style><a href=/a>""": [
            "/a"
        ],
        """<img alt="<a href='/no'>"><p title="<!--"><a href=/a><script>"<!--"</script><a href=/b>""": [
            "/a",
            "/b",
        ],
        """<!-- <script> --><a href=/a> 1 < 2 <scripted><a href=/b><!--><a href=/c>""": [
            "/a",
            "/b",
            "/c",
        ],
        """<a href=/a><!-- <a href=/no>""": ["/a"],
        """<a href=/a><script><a href=/no>""": ["/a"],
        """<a href=/a><a href="/no" """: ["/a"],
        None: None,
    }
    assert evaluate(hrefs(), cases) == cases


def test_decodes_html_entities_in_hrefs(evaluate):
    cases = {
        "&#47;c1&#x2F;&#0047x": "/c1//x",
        "?a=1&amp;b=&amp;lt;": "?a=1&b=&lt;",
        "&eacute;&sol;&#127873;&#128;&#xFEFF;": "é/🎁€\ufeff",
        "?a=1&copy=2&notice&&#;&unknown;": "?a=1&copy=2&notice&&#;&unknown;",
        "&copy &#0;&#xD800;&#99999999999999999999;": "© \ufffd\ufffd\ufffd",
    }
    pages = {f'<a href="{source}">': [decoded] for source, decoded in cases.items()}
    assert evaluate(hrefs(), pages) == pages


def test_scans_large_html_documents_completely(evaluate):
    fillers = [
        f"<p {'a=b ' * 200_000}>",
        f"<!--{'-' * 500_000}-->",
        f"<script>{'</s' * 200_000}</script>",
    ]
    pages = {filler + "<a href=/end>": ["/end"] for filler in fillers} | {
        "<a " * 200_000: []
    }
    assert evaluate(hrefs(), pages) == pages


def test_extracts_category_ids_from_links(evaluate):
    cases = {
        "/books/c20": 20,
        "/c12x": 12,
        "/c1/c2": 1,
        "/cart/c007": 7,
        "/C5": None,
        f"/c{'9' * 20}/c3": None,
    }
    assert evaluate(text.extract_linked_category_id("text"), cases) == cases
    assert evaluate(
        text.extract_linked_category_id("text", r"cat=(\d+)"), ["/c1?cat=4"]
    ) == {"/c1?cat=4": 4}


def test_validates_file_names_and_extracts_category_ids(evaluate):
    cases = {
        "12.json": (True, 12),
        "0.json": (True, 0),
        **dict.fromkeys(
            ["012.json", "_12.json", "12 copy.json", f"{'9' * 20}.json"], (True, None)
        ),
        **dict.fromkeys(
            ["12.JSON", "12.json.tmp", "old/12.json", "12.json\n"], (False, None)
        ),
    }
    assert (
        evaluate(
            struct(
                text.is_loadable_file("text"), text.extract_file_category_id("text")
            ),
            cases,
        )
        == cases
    )
