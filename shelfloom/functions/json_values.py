"""Predicates and type conversions for loosely typed JSON stored as VARIANT.

Unlike `from_json`, VARIANT distinguishes a missing key (SQL null) from a JSON null, and the number 1 from
the string "1". The loaders' validation rules depend on these distinctions.

Each function takes and returns SQL expression strings for `selectExpr` and `expr`. Converting a record takes
hundreds of expression nodes, which Spark parses far faster than Python can build them from Column objects.
"""

from collections.abc import Iterable

from shelfloom.schemas import DECIMAL

INTEGER_TEXT = r"\A *[+-]?[0-9]+ *\z"
NUMBER_TEXT = r"\A *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"
ZERO_TEXT = r"\A *[+-]?[0.]++[eE]"

# A VARIANT is limited to 128 MiB and can be several times larger than its JSON. Input up to this size always fits.
MAX_SAFE_PARSE_BYTES = 16 << 20

# Serialized JSON values that are treated as false.
FALSY = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")

# Maps each target column type to a VARIANT type that can always be converted to it.
SAFE_SOURCE_TYPES = {
    "bigint": "BIGINT",
    DECIMAL: "BIGINT",
    "string": "STRING",
    "boolean": "BOOLEAN",
}


def parse(text: str) -> str:
    """Parse JSON into a VARIANT, returning null if invalid. Valid but oversized JSON fails with JSON_TOO_LARGE."""
    return f"coalesce(try_parse_json({text}), {fail_if_too_large(text)})"


def may_be_too_large(text: str) -> str:
    """Check whether the text exceeds the size that is always safe to parse."""
    return f"octet_length({text}) > {MAX_SAFE_PARSE_BYTES}"


def fail_if_too_large(text: str) -> str:
    """Revalidate unparsed text with no size limit, failing if it is valid but oversized and returning null otherwise."""
    is_oversized_json = (
        f"{may_be_too_large(text)} AND json_array_length(concat('[', {text}, ']')) = 1"
    )
    message = f"concat('[JSON_TOO_LARGE] cannot parse valid JSON of ', octet_length({text}), ' bytes')"
    return f"if({is_oversized_json}, raise_error({message}), NULL)"


def object_type(keys: Iterable[str]) -> str:
    """Build a struct type with one VARIANT field per key. Casting non-object JSON to it yields null."""
    return "struct<" + ", ".join(f"{key}: variant" for key in keys) + ">"


def member(value: str, path: str, target_type: str = "variant") -> str:
    """Extract the value at a dotted path, or SQL null if it is missing or cannot be cast to `target_type`."""
    return f"try_variant_get({value}, '$.{path}', '{target_type}')"


def is_object(value: str) -> str:
    """Check whether the value is a JSON object, without inspecting its fields."""
    return f"(try_cast({value} AS struct<>) IS NOT NULL)"


def is_truthy(value: str) -> str:
    """Return false for missing, null, false, zero and empty values. The strings "false" and "0" are truthy."""
    falsy_literals = ", ".join(f"'{text}'" for text in FALSY)
    return f"coalesce(to_json({value}) NOT IN ({falsy_literals}), false)"


def kind(value: str) -> str:
    """Return the JSON type name (null, boolean, number, string, array or object), or SQL null if missing."""
    return f"""CASE substring_index(schema_of_variant({value}), '<', 1)
        WHEN 'STRING' THEN 'string'
        WHEN 'BIGINT' THEN 'number'
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'VOID' THEN 'null'
        WHEN 'BOOLEAN' THEN 'boolean'
        ELSE if({value} IS NULL, NULL, 'number') END"""


def convert(value: str, target_type: str) -> str:
    """Cast the value to `target_type`, returning null if it is missing, null or unconvertible.

    Follows database casting rules rather than Spark's: fractions round half away from zero, booleans and
    numbers do not convert to each other, and objects and arrays do not convert to strings.
    """
    text = f"try_cast({value} AS string)"
    if target_type == "string":
        return f"if(endswith(schema_of_variant({value}), '>'), NULL, {text})"
    if target_type == "boolean":
        return f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END"
    if target_type not in ("bigint", "int", DECIMAL):
        raise ValueError(f"no conversion from JSON to {target_type}")
    pattern = INTEGER_TEXT
    number = f"try_cast(try_cast({value} AS decimal(38,0)) AS {target_type})"
    if target_type == DECIMAL:
        # Short-circuit exponents that must overflow or underflow, since the cast would expand every digit.
        exponent = f"try_cast(regexp_extract({text}, '[eE](.*)', 1) AS double)"
        pattern = NUMBER_TEXT
        number = f"try_cast({value} AS {DECIMAL})"
        number = f"""CASE
            WHEN schema_of_variant({value}) != 'STRING' THEN {number}
            WHEN {text} RLIKE r'{ZERO_TEXT}' OR {exponent} < -length({text}) - 38 THEN 0
            WHEN {exponent} > length({text}) + 38 THEN NULL
            ELSE {number} END"""
    is_numeric = f"schema_of_variant({value}) NOT IN ('STRING', 'BOOLEAN') OR {text} RLIKE r'{pattern}'"
    return f"if({is_numeric}, {number}, NULL)"


def is_unconvertible(value: str, target_type: str) -> str:
    """Check whether `convert` returns null for a non-null value, skipping the cast for safe source types."""
    cast_failed = f"{convert(value, target_type)} IS NULL AND {value} IS NOT NULL AND NOT is_variant_null({value})"
    if target_type in SAFE_SOURCE_TYPES:
        return f"(schema_of_variant({value}) != '{SAFE_SOURCE_TYPES[target_type]}' AND {cast_failed})"
    return f"({cast_failed})"


def integer_from_text(text: str) -> str:
    """Cast a plain string to bigint using the same rules that `convert` applies to JSON strings."""
    return f"try_cast(regexp_extract({text}, r'{INTEGER_TEXT}', 0) AS bigint)"


def or_default(value: str, default_json: str) -> str:
    """Return the value, or the default if its key is missing. An explicit JSON null is preserved."""
    return f"coalesce({value}, parse_json('{default_json}'))"


def serialize(value: str, indent: bool = False) -> str:
    """Serialize a struct or array to JSON, keeping null fields and leaving non-ASCII characters unescaped."""
    return f"to_json({value}, map('ignoreNullFields', 'false', 'pretty', '{str(indent).lower()}'))"
