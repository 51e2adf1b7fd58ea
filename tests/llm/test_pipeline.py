from collections import Counter
from random import Random

import pyarrow as pa
from pyspark.sql.functions import length

import corpus_pipeline
from shelfloom.llm.bpe import ByteBpe
from shelfloom.operators.lineage import materialize
from tests.comparing import collect_rows, collect_sorted_values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    frame,
    generate_random_text,
)


def test_each_stage_processes_previous_stage_output(spark):
    rng = Random(1)
    clean_rows = [
        (doc_id, generate_random_text(rng, 100), ("a", "b", None)[doc_id % 3])
        for doc_id in range(48)
    ]
    # The email address is synthetic.
    pii_row = (50, f"{generate_random_text(rng, 99)} someone@mail.example", "a")
    duplicate_rows = [
        (60, clean_rows[0][1], "b"),
        (61, replace_random_words(rng, clean_rows[1][1], 1), "a"),
        clean_rows[2],
        (None, clean_rows[3][1], "a"),
    ]
    low_quality_rows = [
        (70 + index, text, "a")
        for index, text in enumerate([*EDGE_CASE_TEXTS, "buy now " * 300_000])
    ]
    docs_df = frame(
        spark, [*clean_rows, pii_row, *duplicate_rows, *low_quality_rows]
    ).withColumn("n_chars", length("text").cast("bigint"))

    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "unused")))
    _, filtered_df, deduplicated_df, redacted_df, mixed_df, encoded_df = results
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    assert Counter(
        collect_sorted_values(filtered_df, "doc_id", "text", "source")
    ) == Counter([*clean_rows, pii_row, *duplicate_rows])
    assert collect_sorted_values(deduplicated_df, "doc_id", "text", "source") == [
        *clean_rows,
        pii_row,
    ]

    expected_texts = {
        doc_id: text.replace("someone@mail.example", "[EMAIL]")
        for doc_id, text, _ in [*clean_rows, pii_row]
    }
    assert collect_sorted_values(redacted_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    ]
    assert Counter(collect_sorted_values(mixed_df, "source")) == {
        "a": 31,
        "b": 12,
        None: 6,
    }
    doc_ids, token_ids = zip(
        *collect_sorted_values(encoded_df, "doc_id", "token_ids"), strict=True
    )
    assert list(doc_ids) == collect_sorted_values(mixed_df, "doc_id")
    assert ByteBpe().decode_ids(pa.array(token_ids)).to_pylist() == [
        expected_texts[doc_id] for doc_id in doc_ids
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    frame(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
