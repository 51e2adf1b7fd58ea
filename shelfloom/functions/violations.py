"""SQL expressions over VARIANT values that validate JSON records against a target schema.

A record's violations are stored as one string, such as `sku:null_required, price:bad_value`, which is empty
for a valid record. This format is cheap to filter on and easy to read in a quarantine table.
"""

from collections.abc import Collection, Mapping

from shelfloom.functions.json_values import is_unconvertible
from shelfloom.schemas import Columns

NOT_OBJECT = "*:not_object"


def build_field_checks(
    field_exprs: Mapping[str, str],
    column_types: Columns,
    not_null: Collection[str],
    must_exist: Collection[str] = (),
) -> list[str]:
    """Build one check per VARIANT expression in `field_exprs`, evaluating to the field's violation or null."""
    checks = []
    for field, value in field_exprs.items():
        when_clauses = []
        if field in must_exist:
            when_clauses.append(f"WHEN {value} IS NULL THEN '{field}:missing_key'")
        if field in not_null:
            when_clauses.append(
                f"WHEN {value} IS NULL OR is_variant_null({value}) THEN '{field}:null_required'"
            )
        when_clauses.append(
            f"WHEN {is_unconvertible(value, column_types[field])} THEN '{field}:bad_value'"
        )
        checks.append(f"CASE {' '.join(when_clauses)} END")
    return checks


def list_violations(first_check: str, *other_checks: str) -> str:
    """Combine a record's check results into a comma-separated string of violations."""
    # Whole-stage codegen would put all checks in one method that is too large for the JVM to compile.
    # A higher-order function such as array_compact makes Spark generate this operator separately, in
    # short methods, which doubles scan throughput.
    return f"concat_ws(', ', array_compact(array({first_check})), {', '.join(other_checks)})"


def explode_violations(violations: str) -> str:
    """Explode a violations string into one (field, problem) row per violation."""
    return (
        f"explode(str_to_map(nullif({violations}, ''), ', ', ':')) AS (field, problem)"
    )
