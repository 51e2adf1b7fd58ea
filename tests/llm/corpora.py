"""Small test corpora. All texts, IDs and sources are synthetic."""

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row doc unit size host kept words lines spans start stop home member digest node tile copies n_words "
    "n_tokens carried target matches part length conversation count repeat"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "naïve 😀 字 and no\x1cbreak\x00",
    "a\r\nb\n\n a \nb\n",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_text(rng: Random, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate `num_words` random alphabetic words from a vocabulary of size `vocab_size`."""
    digits_to_letters = str.maketrans("0123456789", "aeioubdfkm")
    return " ".join(
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(num_words)
    )


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Apply `num_edits` random word substitutions to the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_random_text(rng, 1, 10**6)
    return " ".join(words)


def frame(spark, rows, schema: pa.Schema = DOCUMENT_SCHEMA) -> DataFrame:
    """Build a DataFrame of up to three partitions from tuples, adding columns with conflicting names.

    Missing values are null.
    """
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )
    return (
        spark.createDataFrame(table)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
        .coalesce(3)
    )
