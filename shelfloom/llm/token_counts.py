"""Count tokens under a unigram model, using Viterbi scores memoized in a trie.

A text is split into pre-tokens before every space. The best segmentation of a pre-token's prefix does not
depend on what follows it, so each task inserts its distinct pre-tokens into a trie and computes one forward
score per node. A pre-token's count is read from its terminal node. No shuffle is required.
"""

import math
import os
from array import array
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from sentencepiece import SentencePieceProcessor

from shelfloom.llm.arrays import Pieces, map_texts, make_struct_array

# SentencePiece's whitespace marker, and its penalty for an unknown character relative to the lowest piece score.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0

# A task resets its trie once it exceeds this many nodes, which is about 100 MB.
MAX_TRIE_NODES = 600_000


def read_piece_scores(path: str | None = None) -> dict[str, float]:
    """Return the log probability of each non-special piece of a SentencePiece model.

    The default path is `$TOKENIZER_DIR/piece_bpe_32k.model`. A unigram model stores log probabilities.
    A BPE model stores only ranks, which are converted to probabilities using Zipf's law.
    """
    model = SentencePieceProcessor(
        model_file=path or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = [
        i
        for i in range(model.vocab_size())
        if not any(check(i) for check in special_checks)
    ]
    scores = {model.id_to_piece(i): model.get_score(i) for i in piece_ids}
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(ranked_pieces, start=1)
    }


def count_tokens(docs: DataFrame, scores: Mapping[str, float]) -> DataFrame:
    """Return each row's `doc_id` with the `n_tokens` and `log_prob` of its text's most likely segmentation.

    `n_pretokens` counts the space-delimited pre-tokens. As in SentencePiece, a space is prepended to the text,
    and an out-of-vocabulary character falls back to one token per UTF-8 byte. Ties go to the segmentation
    with the longer last piece. A null or empty text has no tokens, and long texts are not truncated. Rows are
    processed independently, so null and duplicate ids are preserved. Other columns are ignored.
    """
    return docs.select(
        "doc_id", compute_token_stats("text", scores).alias("counted")
    ).select("doc_id", "counted.*")


def compute_token_stats(text: Column | str, scores: Mapping[str, float]) -> Column:
    """Return the `count_tokens` statistics as a single struct column."""
    return map_texts(
        text,
        ScoreTrie(scores).count,
        "n_pretokens bigint, n_tokens bigint, log_prob double",
    )


class ScoreTrie:
    """A trie of pre-tokens. Each node holds the score and token count of its prefix's best segmentation."""

    def __init__(self, scores: Mapping[str, float]):
        self._unknown = min(scores.values()) - UNKNOWN_PENALTY
        # Store every suffix of every piece, so that the backward search can stop at its first miss.
        self._endings = {
            piece[start:]: -math.inf for piece in scores for start in range(len(piece))
        } | dict(scores)
        self._clear()

    def __len__(self) -> int:
        return len(self._forward)

    def count(self, texts: pa.Array) -> pa.Array:
        if len(self) > MAX_TRIE_NODES:
            self._clear()
        normalized = pc.if_else(
            pc.equal(texts, ""), None, pc.replace_substring(texts, SPACE_MARK, " ")
        )
        pretokens = Pieces.of_lists(pc.split_pattern(normalized, " "))
        distinct, inverse = pretokens.distinct()
        terminals = np.array(
            [self.insert(SPACE_MARK + word) for word in distinct.to_pylist()], np.int64
        )[inverse]
        return make_struct_array(
            n_pretokens=np.diff(pretokens.offsets),
            n_tokens=pretokens.totals(np.array(self._counts)[terminals]),
            log_prob=np.bincount(
                pretokens.owners(), np.array(self._forward)[terminals], len(texts)
            ).astype(float),
        )

    def insert(self, pretoken: str) -> int:
        """Insert a pre-token and return its terminal node. Only newly created nodes are scored."""
        edges = self._edges
        suffix_scores = self._endings
        forward = self._forward
        counts = self._counts
        node, path = 0, [0]
        for end, character in enumerate(pretoken, start=1):
            edge = node << 21 | ord(character)
            if edge not in edges:
                best_score = forward[node] + self._unknown
                count = counts[node] + len(character.encode())
                start = end - 1
                while (
                    start >= 0
                    and (score := suffix_scores.get(pretoken[start:end])) is not None
                ):
                    prefix_node = path[start]
                    if forward[prefix_node] + score >= best_score:
                        best_score = forward[prefix_node] + score
                        count = counts[prefix_node] + 1
                    start -= 1
                edges[edge] = len(forward)
                forward.append(best_score)
                counts.append(count)
            node = edges[edge]
            path.append(node)
        return node

    def _clear(self) -> None:
        self._edges: dict[int, int] = {}
        self._forward, self._counts = array("d", [0.0]), array("q", [0])
