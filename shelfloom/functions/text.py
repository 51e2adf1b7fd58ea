"""String expressions for shop links, labels, URLs, file names and product name tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring,
)

# Category links contain /c followed by the id. The first capture group must match the digits.
CATEGORY_LINK = "/c([0-9]+)"
# Root categories are only known from their links, so they are labeled with this prefix plus their id.
ROOT_PREFIX = "ROOT_"
# Maximum number of characters of an invalid response body or file to include in a reject row.
EXCERPT_LENGTH = 200


def extract_linked_category_id(
    href: Column | str, pattern: str = CATEGORY_LINK
) -> Column:
    """Extract the first matching category id from a link, or null if there is none or it overflows bigint."""
    return regexp_extract(href, pattern, 1).try_cast("bigint")


def format_root_label(category_id_col: str) -> Column:
    """Build a placeholder name for a root category from its id."""
    return concat(lit(ROOT_PREFIX), col(category_id_col).cast("string"))


def build_request_url(template: str, category_id_col: str) -> Column:
    """Replace `{id}` in the URL template with the category id."""
    return replace(lit(template), lit("{id}"), col(category_id_col).cast("string"))


def excerpt(text: Column | str) -> Column:
    """Truncate rejected text to a prefix long enough to identify it."""
    return substring(text, 1, EXCERPT_LENGTH)


def format_category_file_name(category_id_col: str) -> Column:
    """Build the file name for a category's staged products."""
    return concat(col(category_id_col).cast("string"), lit(".json"))


def extract_file_category_id(file_name_col: str, signed: bool = False) -> Column:
    """Parse the id from a `format_category_file_name` name, or null for other names. Negative ids require `signed`."""
    return regexp_extract(
        file_name_col, rf"\A(0|{'-?' if signed else ''}[1-9][0-9]*)\.json\z", 1
    ).try_cast("bigint")


def is_loadable_file(file_name_col: str) -> Column:
    """Check whether the file is at the top level of its folder and has a `.json` extension."""
    return col(file_name_col).rlike(r"\A[^/]*\.json\z")


def tokenize_name(name: Column | str) -> Column:
    """Split a name into distinct lowercase tokens made of Unicode letters, marks and numbers."""
    return array_distinct(
        regexp_extract_all(lower(name), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
