import math
import os
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from shelfloom.llm import queries, token_counts
from shelfloom.llm.token_counts import ScoreTrie, count_tokens, read_piece_scores
from tests.comparing import collect_rows, collect_sorted_values
from tests.llm.corpora import EDGE_CASE_TEXTS, frame

SCORES = {
    "▁": -2.0,
    "a": -3.0,
    "b": -3.0,
    "ab": -4.0,
    "▁a": -3.5,
    "bab": -4.5,
    "aa": -6.0,
    "abba": -20.0,
}


def enumerate_segmentations(word):
    """Yield the score and token count of every possible segmentation of a word."""
    if not word:
        yield 0.0, 0
    for piece_length in range(len(word), 0, -1):
        piece = word[-piece_length:]
        if piece in SCORES or piece_length == 1:
            score, count = (
                (SCORES[piece], 1) if piece in SCORES else (-30.0, len(piece.encode()))
            )
            yield from (
                (score + prefix_score, count + prefix_count)
                for prefix_score, prefix_count in enumerate_segmentations(
                    word[:-piece_length]
                )
            )


def brute_force(text):
    best_segmentations = [
        max(
            enumerate_segmentations("▁" + word),
            key=lambda segmentation: segmentation[0],
        )
        for word in (text.split(" ") if text else [])
    ]
    return (
        len(best_segmentations),
        sum(count for _, count in best_segmentations),
        sum(score for score, _ in best_segmentations),
    )


def test_counts_match_highest_scoring_segmentation(spark):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("aaabbb é", k=rng.randrange(14))) for _ in range(200)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "abab")]
    actual = collect_sorted_values(
        count_tokens(frame(spark, rows), SCORES),
        "doc_id",
        "n_pretokens",
        "n_tokens",
        "log_prob",
    )
    expected = [(doc_id, *brute_force(text)) for doc_id, text in rows]
    assert actual == sorted(expected, key=lambda row: -1 if row[0] is None else row[0])


def test_tie_break_prefers_longer_last_piece():
    assert (
        ScoreTrie({"▁": -1.0, "a": -1.0, "aa": -2.0})
        .count(pa.array(["aa"]))[0]["n_tokens"]
        .as_py()
        == 2
    )


def test_shared_prefix_is_scored_once():
    trie = ScoreTrie(SCORES)
    trie.count(pa.array(["abab abba", "ab abab"]))
    assert len(trie) == len({"", "▁", "▁a", "▁ab", "▁aba", "▁abab", "▁abb", "▁abba"})


def test_trie_reset_does_not_change_counts(monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_TRIE_NODES", 2)
    trie = ScoreTrie(SCORES)
    texts = pa.array(["abab bab aab"])
    assert trie.count(texts) == trie.count(texts)


def test_very_long_texts_and_words_are_not_truncated(spark):
    docs_df = frame(spark, [(1, "b" * 300_000), (2, " ".join(["a"] * 1_200_000))])
    assert collect_sorted_values(
        count_tokens(docs_df, SCORES), "doc_id", "n_tokens"
    ) == [(1, 300_001), (2, 1_200_000)]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(count_tokens(frame(spark, []), SCORES)) == []


def test_sample_data_matches_tokenizers_unigram_model(spark, sample_dir, sample_docs):
    scores = read_piece_scores()
    assert math.fsum(map(math.exp, scores.values())) == pytest.approx(1)
    reserved_pieces = [
        (piece, min(scores.values()))
        for piece in ("<unk>", *(f"<0x{byte:02X}>" for byte in range(256)))
    ]
    model = Unigram([*reserved_pieces, *scores.items()], 0, True)
    expected = [
        (doc_id, sum(len(model.tokenize("▁" + word)) for word in text.split(" ")))
        for doc_id, text, _ in sample_docs
    ]
    assert (
        collect_sorted_values(
            queries.token_counts(spark, sample_dir), "doc_id", "n_tokens"
        )
        == expected
    )

    bpe_tokenizer = SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    bpe_token_count = sum(len(bpe_tokenizer.encode(text)) for _, text, _ in sample_docs)
    assert sum(count for _, count in expected) == pytest.approx(
        bpe_token_count, rel=0.05
    )
