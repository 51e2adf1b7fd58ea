"""Format conversations for training with a loss mask, and parse the formatted output.

A message could inject a turn by including a control string. To prevent this, roles and texts are escaped by
inserting a backslash after the first character of every control string and after every backslash.
Unescaping drops each backslash and keeps the character after it, which restores the original exactly.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    floor,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from shelfloom.llm.chat_template import ChatTemplate
from shelfloom.llm.corpus import text_or_empty
from shelfloom.operators.lineage import materialize_measured
from shelfloom.operators.ordered import SlicedWindow, sum_preceding
from shelfloom.operators.skew import skew_safe_join

TURN_TEMPLATE = """
{{- start -}}
{% for message in messages -%}
    {{ role_open + message.role + role_close -}}
    {% if message.role == 'assistant' -%}
        {% generation %}{{ message.content }}{% endgeneration -%}
    {% else -%}
        {{ message.content -}}
    {% endif -%}
    {{ turn_close -}}
{% endfor -%}
{% if add_generation_prompt %}{{ role_open + 'assistant' + role_close }}{% endif -%}
"""

# Maximum turns per part. Longer conversations are split so that multiple tasks can render them.
PART_TURNS = 1_024

_SPAN = pa.struct({"start": pa.int32(), "end": pa.int32()})
_RENDERED = pa.struct({"text": pa.string(), "loss_spans": pa.list_(_SPAN)})


@dataclass(frozen=True)
class ChatFormat:
    """A template and its named control strings, each at least two characters long and free of backslashes.

    To be parseable, every turn must render as `role_open`, the role, `role_close`, the text and `turn_close`.
    """

    controls: Mapping[str, str]
    template: str = TURN_TEMPLATE
    add_generation_prompt: bool = False

    def __post_init__(self) -> None:
        if any(
            len(control) < 2 or "\\" in control for control in self.controls.values()
        ):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    def compile(self) -> ChatTemplate:
        return ChatTemplate(
            self.template,
            {**self.controls, "add_generation_prompt": self.add_generation_prompt},
        )

    def escape(self, text: Column) -> Column:
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls.values()
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")


INSTRUCT = ChatFormat(
    {
        "start": "<s>",
        "role_open": "[INST]",
        "role_close": "[/INST]",
        "turn_close": "</s>",
    }
)


def format_conversations(
    turns: DataFrame, chat_format: ChatFormat = INSTRUCT
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as `conv_id`, `part`, `text` and `loss_spans`.

    Each conversation is split into parts of up to PART_TURNS turns, numbered in order from 0. Loss spans are
    the half-open code point ranges [`start`, `end`) of the part's text that the loss is computed on.

    A null role or text is treated as empty, and text is never truncated. Rows are ordered by turn (nulls
    last), then role, then text. Duplicate rows count as separate turns. Rows with a null `conv_id` form one
    conversation. Other columns are ignored.
    """
    template = chat_format.compile()

    def render(parts: pa.Array) -> pa.Array:
        return pa.array([template.render(**part.as_py()) for part in parts], _RENDERED)

    def to_message(row: Column) -> Column:
        return struct(
            chat_format.escape(row["role"]).alias("role"),
            chat_format.escape(row["text"]).alias("content"),
        )

    sorted_turns = sort_array(
        collect_list(struct(isnull("turn"), "turn", "role", "text"))
    )
    parts_df = (
        _with_parts(turns)
        .groupBy("conversation", "part", "length")
        .agg(sorted_turns.alias("rows"))
    )
    render_args = struct(
        transform("rows", to_message).alias("messages"),
        (col("part") * PART_TURNS).alias("offset"),
        "length",
    )
    render_udf = arrow_udf(
        render, "text string, loss_spans array<struct<start int, end int>>"
    ).asNondeterministic()
    return parts_df.select(
        "conversation.conv_id", "part", render_udf(render_args).alias("rendered")
    ).select("conv_id", "part", "rendered.*")


def parse_formatted_conversations(
    formatted_df: DataFrame, chat_format: ChatFormat = INSTRUCT
) -> DataFrame:
    """Parse each formatted part, adding its unescaped `turns` (`role`, `text`) and `loss_text` as columns."""
    delimiters = (
        re.escape(chat_format.controls[name])
        for name in ("role_open", "role_close", "turn_close")
    )
    pattern = lit("(?s)" + "(.*?)".join(delimiters))
    unescape = chat_format.unescape
    turns = zip_with(
        regexp_extract_all("text", pattern, 1),
        regexp_extract_all("text", pattern, 2),
        lambda role, text: struct(
            unescape(role).alias("role"), unescape(text).alias("text")
        ),
    )
    loss_texts = transform(
        "loss_spans",
        lambda span: unescape(
            substring("text", span["start"] + 1, span["end"] - span["start"])
        ),
    )
    return formatted_df.withColumns(
        {"turns": turns, "loss_text": array_join(loss_texts, "")}
    )


def audit_conversations(
    formatted_df: DataFrame, chat_format: ChatFormat = INSTRUCT
) -> DataFrame:
    """Compute counts and SHA-256 digests of each parsed conversation, for reconciliation with the input.

    `turns_sha256` covers each turn's role and text, each followed by a line feed. `loss_sha256` covers the
    text within the loss spans. Digests are order-sensitive, so the parts are sorted and hashed incrementally.
    """
    serialized = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parts_df = parse_formatted_conversations(formatted_df, chat_format).select(
        col("conv_id").cast("bigint").alias("conv_id"),
        "part",
        size("turns").alias("n_turns"),
        array_join(serialized, "").alias("turns"),
        "loss_text",
        length("text").alias("chars"),
    )
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.mapInArrow(
        _digest_parts,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint",
    )


def _with_parts(turns: DataFrame) -> DataFrame:
    """Add each row's `part` number and, for multi-part conversations, the conversation's `length` in turns."""
    df = turns.select(
        struct("conv_id").alias("conversation"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    lengths_df = df.groupBy("conversation").agg(count("*").alias("length"))
    multi_part_df, metrics = materialize_measured(
        lengths_df.filter(col("length") > PART_TURNS), count=count("*")
    )
    df = skew_safe_join(
        df, multi_part_df, ["conversation"], "left", salt_by=["turn", "text"]
    )
    single_part_df = df.filter("length IS NULL").withColumn(
        "part", lit(0).cast("bigint")
    )
    if not metrics["count"]:
        return single_part_df
    # Slice boundaries come from a sample of the sort keys, so use a text prefix to keep the sample small.
    order = [isnull("turn"), "turn", "role"]
    sliced_df = SlicedWindow(["conversation"], [*order, substring("text", 1, 64)]).cut(
        df.filter("length IS NOT NULL")
    )
    numbered_df = SlicedWindow(["conversation"], [*order, "text"]).measure(
        sliced_df, before=sum_preceding(lit(1))
    )
    return single_part_df.union(
        numbered_df.select(*df.columns, floor(col("before") / PART_TURNS))
    )


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            turns_hash.update(part["turns"].encode())
            loss_hash.update(part["loss_text"].encode())
            n_turns += part["n_turns"]
            loss_chars += len(part["loss_text"])
            formatted_chars += part["chars"]
        return {
            "conv_id": pa.scalar(conv_id, pa.int64()),
            "n_turns": n_turns,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_chars": loss_chars,
            "loss_sha256": loss_hash.hexdigest(),
            "formatted_chars": formatted_chars,
        }

    conversations = groupby(
        (part for batch in batches for part in batch.to_pylist()), itemgetter("conv_id")
    )
    for rows in batched(
        (digest_conversation(*conversation) for conversation in conversations), 1_000
    ):
        yield pa.RecordBatch.from_pylist(list(rows))
