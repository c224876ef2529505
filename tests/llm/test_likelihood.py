"""Tests for lattice likelihoods, checked against brute-force enumeration of all segmentations."""

from __future__ import annotations

import math
import random
import struct
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dinemart.llm.lattice import Lattice, PieceTrie
from dinemart.llm.likelihood import score_documents
from dinemart.llm.vocabularies import load_piece_probabilities
from tests.compare import assert_rows_equal
from tests.llm.texts import EDGE_CASE_DOCUMENTS, documents, generate_text

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module")
def pieces() -> dict[bytes, float]:
    return load_piece_probabilities()


def enumerate_segmentations(
    encoded_text: bytes, pieces: dict[bytes, float]
) -> Iterator[tuple[list[bytes], float]]:
    if not encoded_text:
        yield [], 1.0
    for prefix in (encoded_text[:length] for length in range(1, len(encoded_text) + 1)):
        if prefix in pieces:
            for rest, probability in enumerate_segmentations(
                encoded_text[len(prefix) :], pieces
            ):
                yield [prefix, *rest], pieces[prefix] * probability


def compute_unigram_baseline(rows: list[tuple], is_held_out) -> list[tuple]:
    tokenized_docs = [
        [*(text or "").encode().lower().split(), None] for _, text in rows
    ]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
        if not is_held_out(doc_id)
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (
            math.fsum(
                math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
            ),
        )
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
    ]


def test_vocabulary_is_a_distribution_covering_every_byte(pieces):
    assert sum(pieces.values()) == pytest.approx(1)
    assert all(pieces[bytes([byte])] > 0 for byte in range(256))
    assert pieces[b" the"] > pieces[b" there"] > pieces[b" therefore"]


def test_loads_unigram_model_scores_as_log_probabilities(tmp_path):
    def serialize_piece(piece: str, score: float, piece_type: int) -> bytes:
        """Serialize a piece as a protobuf entry of the model file. `piece_type` is 1 for normal, 2 for unknown."""
        fields = b"\x0a%c%b\x15%b\x18%c" % (
            len(piece.encode()),
            piece.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(fields), fields)

    expected = {"▁": 0.1, "▁a": 0.5, "b": 0.3, "ab": 0.0999, "z": 0.0001}
    path = tmp_path / "unigram.model"
    path.write_bytes(
        serialize_piece("<unk>", 0, 2)
        + b"".join(
            serialize_piece(piece, math.log(p), 1) for piece, p in expected.items()
        )
    )
    loaded = load_piece_probabilities(str(path))
    weights = np.array([loaded[piece.replace("▁", " ").encode()] for piece in expected])
    assert weights / weights.sum() == pytest.approx(list(expected.values()), rel=1e-5)
    assert sum(loaded.values()) == pytest.approx(1) and min(loaded.values()) > 0


def test_scores_multi_megabyte_word_without_truncation(pieces):
    trie = PieceTrie(list(pieces))
    log_weights = np.log(list(pieces.values()))
    words = pa.array(["therein😀" * repeats for repeats in (1, 2, 200_000)])
    single_score, double_score, long_score = Lattice(trie, words).log_marginals(
        log_weights
    )
    assert long_score == pytest.approx(
        single_score + 199_999 * (double_score - single_score), rel=1e-9
    )


def test_forward_backward_matches_sums_over_all_segmentations(pieces):
    words = ["a", "therein", "déjà", "😀x", "aaaaaaaa", "</s>"]
    counts = np.array([1, 5, 2, 1, 3, 1])
    lattice = Lattice(PieceTrie(list(pieces)), pa.array(words))
    log_weights = np.log(list(pieces.values()))
    segmentations_per_word = [
        list(enumerate_segmentations(f" {word}".encode(), pieces)) for word in words
    ]
    marginals = [
        sum(probability for _, probability in segmentations)
        for segmentations in segmentations_per_word
    ]
    assert lattice.log_marginals(log_weights) == pytest.approx(np.log(marginals))

    expected_counts = Counter()
    for segmentations, marginal, count in zip(
        segmentations_per_word, marginals, counts
    ):
        for segmentation, probability in segmentations:
            for piece in segmentation:
                expected_counts[piece] += count * probability / marginal
    assert lattice.expected_uses(log_weights, counts) == pytest.approx(
        [expected_counts[piece] for piece in pieces]
    )


@pytest.mark.parametrize("common_word_bytes", [0, 1000])
def test_score_matches_whole_document_lattice_regardless_of_join_strategy(
    as_if_large, pieces, common_word_bytes
):
    rows = [(0, "The cat"), (1, "the\tthe é"), (2, "a cat  sat"), (3, None)]
    options = {"adaptation_steps": 0, "common_word_bytes": common_word_bytes}
    scored_rows = (
        score_documents(documents(rows), F.col("doc_id") == 2, **options)
        .orderBy("doc_id")
        .collect()
    )
    assert_rows_equal(
        [row[:-1] for row in scored_rows],
        compute_unigram_baseline(rows, lambda doc_id: doc_id == 2),
    )

    eos_probability = 10 ** scored_rows[3].score
    scaled_pieces = {
        piece: probability * (1 - eos_probability)
        for piece, probability in pieces.items()
    }
    encoded_texts = [
        "".join(f" {word}" for word in (text or "").lower().split()).encode()
        for _, text in rows
    ]
    marginals = [
        eos_probability
        * sum(
            probability
            for _, probability in enumerate_segmentations(text, scaled_pieces)
        )
        for text in encoded_texts
    ]
    assert [row.score for row in scored_rows] == pytest.approx(np.log10(marginals))


def test_adaptation_improves_held_out_scores_without_data_leakage():
    rng = random.Random(0)
    rows = [(doc_id, generate_text(rng)) for doc_id in range(300)]

    def compute_held_out_score(rows: list[tuple], steps: int) -> float:
        scored_df = score_documents(
            documents(rows), F.col("doc_id") < 30, adaptation_steps=steps
        )
        return (
            scored_df.filter(F.col("doc_id").between(0, 29))
            .agg(F.sum("score"))
            .first()[0]
        )

    adapted_score = compute_held_out_score(rows, 2)
    assert adapted_score > 0.7 * compute_held_out_score(rows, 0)
    assert compute_held_out_score([*rows, (-1, rows[0][1] * 500)], 2) == pytest.approx(
        adapted_score
    )


@pytest.mark.parametrize("last_held_out", [9002, 9999])
def test_scores_edge_case_documents_with_little_training_data(last_held_out):
    scored_rows = score_documents(
        documents(EDGE_CASE_DOCUMENTS),
        F.col("doc_id") <= last_held_out,
        adaptation_steps=1,
    ).collect()
    expected = compute_unigram_baseline(
        EDGE_CASE_DOCUMENTS,
        lambda doc_id: doc_id is not None and doc_id <= last_held_out,
    )
    assert_rows_equal([row[:-1] for row in scored_rows], expected)
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_handles_empty_training_set_and_empty_input():
    scored_rows = score_documents(documents([(1, "a b")]), F.lit(True)).collect()
    assert_rows_equal([row[:-1] for row in scored_rows], [(1, True, 3, 0, 0, 0.0)])
    assert score_documents(documents([]), F.lit(False)).collect() == []
