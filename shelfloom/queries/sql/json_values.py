"""DuckDB expressions for coercing loosely typed JSON values."""

NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def text(value: str) -> str:
    """Cast a JSON string, number or boolean to text."""
    return f"CASE WHEN json_type({value}) NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string({value}, '$') END"


def integer(value: str, target_type: str = "BIGINT") -> str:
    """Cast a JSON number or digit string to an integer, rounding half away from zero."""
    return (
        f"try_cast({_cast_number(value, '[0-9]+', 'DECIMAL(38,0)')} AS {target_type})"
    )


def decimal(value: str) -> str:
    """Cast a JSON number or numeric string to a decimal with scale 6."""
    return _cast_number(
        value, r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", "DECIMAL(38,6)"
    )


def convert(value: str, target_type: str) -> str:
    """Cast a JSON value to the equivalent of the given Spark type, or null if the cast fails."""
    if target_type == "boolean":
        return f"CASE json_extract_string({value}, '$') WHEN 'true' THEN true WHEN 'false' THEN false END"
    if target_type in ("bigint", "int"):
        return integer(value, target_type)
    return text(value) if target_type == "string" else decimal(value)


def truthy(value: str) -> str:
    """Build a predicate that is false for missing, null, false, zero and empty values."""
    return f"""coalesce(
        json({value})::VARCHAR NOT IN ('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{{}}'), false)"""


def elements(array: str, alias: str) -> str:
    """Build select expressions that unnest a JSON array into an `alias` column and a zero-based `pos`."""
    list_expr = f"json_extract({array}, '$[*]')"
    return f"unnest({list_expr}) AS {alias}, (generate_subscripts({list_expr}, 1) - 1)::INT AS pos"


def _cast_number(value: str, pattern: str, target_type: str) -> str:
    text_expr = f"json_extract_string({value}, '$')"
    return f"""CASE WHEN json_type({value}) IN {NUMBER_TYPES} OR regexp_full_match({text_expr}, ' *[+-]?{pattern} *')
        THEN try_cast({text_expr} AS {target_type}) END"""
