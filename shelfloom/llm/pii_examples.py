"""Generate synthetic training data for the PII model when no labelled data is available.

Synthetic entities and hard negatives are inserted between words sampled from the corpus, so the model sees
them in realistic context. All names, numbers and keys are randomly generated.
"""

import re
import string
from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring, xxhash64

from shelfloom.llm.corpus import sample_by_hash, document_key, text_or_empty
from shelfloom.llm.pii_features import PII_PREFILTER, WORD_CLASSES
from shelfloom.llm.pii_patterns import Span

# Entries are (kind, context templates, value formats). Format placeholders: 9 is a digit, A an uppercase
# letter, ~ a hexadecimal digit, * a letter or digit, N a name and F a first name.
ENTITY_TEMPLATES = (
    (
        "name",
        "Mr. {}|Mrs. {}|Ms. {}|Dr. {}|Prof. {}|Herr {}|Frau {}|Madame {}|Sr. {}",
        "N|N N|F N",
    ),
    (
        "name",
        "my name is {}|Name: {}|Dear {},|signed {}|signed by {}|Regards, {}|contact {}|Author: {}",
        "N N|F N",
    ),
    ("name", "{}|{}|by {}|with {},", "F N"),
    (
        "address",
        "{}|at {}|Address: {},",
        "99 N Street|999 N Road|9999 N Avenue|9 N N Lane|99 rue N|Calle N 99",
    ),
    (
        "secret",
        'token = "{}"|token: {}|password={}|password: {}|secret = \'{}\'|api_key="{}"|Bearer {}|the key is {}',
        "|".join(
            [
                "~" * 32,
                "~" * 40,
                "*" * 10 + "9",
                "*" * 18 + "9",
                "key_" + "*" * 24 + "9",
            ]
        ),
    ),
    ("secret", 'password = "{}"|password: {}|pwd={}', "N99|******9|AAAAaaaaAAAA"),
    (
        "account",
        "account {}|account number {}|account no. {}|card {}|card number: {}|IBAN {}|IBAN: {}",
        "99999999|9999999999|9999999999999999|9999 9999 9999 9999|AA99999999999999999999|AA99 9999 9999 9999 9999 99",
    ),
    ("telephone", "{}|call {}|Tel: {}", "(999) 999-9999|999-999-9999|999.999.9999"),
    (
        "telephone",
        "call {}|call me at {}|Tel. {}|phone: {}|fax {}",
        "999-9999|9999999999|999 999 9999|99 99 99 99 99",
    ),
    ("identity", "{}|SSN {}|SSN: {}", "999-99-9999"),
    ("identity", "passport {}|passport no. {}|SSN {}", "A99999999|999999999"),
    (
        "birthdate",
        "born {}|born on {}|DOB: {}|date of birth: {}|geboren am {}",
        "1999-09-19|19.09.1999|9/19/1999",
    ),
)
HARD_NEGATIVE_TEMPLATES = (
    (
        "{}|{}|order {}|invoice no. {}|page {}|id = {}",
        "9|99|999|9999|99999999|9999999999|9999999999999999|AA-9999",
    ),
    (
        "{}|{}|version {}|Version {}.|about {}",
        "9.9|9.99.9|99.99|9,999|99 999|9999-9999|99 99 99|9999 9999 9999 9999",
    ),
    (
        "{}|on {}|released {}|published on {}|Date: {}",
        "1999-09-19|19.09.1999|9/19/1999|19 N 1999",
    ),
    (
        '{}|commit {}|checksum: {}|id = "{}"|serial {}',
        "|".join(["~" * 7 + "9", "~" * 32, "~" * 40, "*" * 12 + "9"]),
    ),
    (
        "{}|{}|the {}|in {}|by {}|Title: {}",
        "N N|N N N|AAA N N License|N License|N N 9|AA AA-AA 9.9",
    ),
    (
        'note: {}|mode = "{}"|type={}|the key is {}|call {} 99|account {} 9|contact {} 999',
        "aaaa|aaaaaaa",
    ),
    (
        "{}|{}|contact {}|call {}|card {}",
        "aaaa.99@aaaa9.example.com|199.19.9.199|+9 (999) 999-9999",
    ),
)
# Generic contexts, used in addition to those sampled from the corpus.
DEFAULT_CONTEXTS = (
    "",
    "",
    "and so it was.",
    "They said that",
    "for more, see",
    "it is. Then we",
    "(as before)",
    "| x |",
)

EXCERPT_CHARS = 80


def sample_contexts(docs_df: DataFrame, sample_size: int) -> list[str]:
    """Sample short excerpts from at most `sample_size` documents, dropping any that may contain PII."""
    text = text_or_empty()
    doc_hash = xxhash64(document_key())
    start = pmod(doc_hash, greatest(length(text) - EXCERPT_CHARS, lit(1))) + 1
    excerpts_df = docs_df.select(
        doc_hash.alias("lot"), substring(text, start.cast("int"), lit(EXCERPT_CHARS))
    )
    sampled_rows = sample_by_hash(excerpts_df, col("lot"), sample_size).collect()
    trimmed_excerpts = (" ".join(excerpt.split()[1:-1]) for _, excerpt in sampled_rows)
    return [
        excerpt
        for excerpt in dict.fromkeys(trimmed_excerpts)
        if not PII_PREFILTER.search(excerpt)
    ]


def generate_synthetic_examples(
    contexts: Sequence[str], count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate lines containing one or two synthetic values each, with spans for the values that are PII."""
    rng, examples = Random(seed), []

    def sample_filler() -> str:
        words = rng.choice(
            contexts if contexts and rng.random() < 0.7 else DEFAULT_CONTEXTS
        ).split()
        start = rng.randrange(len(words) + 1) // 2
        return "".join(f"{word} " for word in words[start : start + rng.randint(1, 5)])

    for _ in range(count):
        line, spans = sample_filler(), []
        for _ in range(rng.choice((1, 1, 2))):
            kind, templates, value_formats = rng.choice(
                [
                    *ENTITY_TEMPLATES,
                    *((None, *negative) for negative in HARD_NEGATIVE_TEMPLATES),
                ]
            )
            prefix, suffix = rng.choice(templates.split("|")).split("{}")
            value = _fill(rng.choice(value_formats.split("|")), rng)
            if kind:
                spans.append(Span(kind, len(line + prefix), len(line + prefix + value)))
            line += f"{prefix}{value}{suffix}{rng.choice(('', '', '.', ','))} {sample_filler()}"
        examples.append((line, spans))
    return examples


def _fill(value_format: str, rng: Random) -> str:
    alphabets = {
        "9": string.digits,
        "A": string.ascii_uppercase,
        "~": "0123456789abcdef",
        "*": string.ascii_letters + string.digits,
    }

    def replace_placeholder(match: re.Match) -> str:
        if match[0] == "F":
            return rng.choice(WORD_CLASSES["first_name"].split()).title()
        if match[0] == "N":
            return "".join(
                rng.choices(string.ascii_lowercase, k=rng.randint(5, 9))
            ).title()
        return rng.choice(alphabets[match[0]])

    return re.sub(r"[9~*FN]|A(?!venue)", replace_placeholder, value_format)
