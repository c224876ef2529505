"""Public pretrained tokenizer vocabularies, loaded on the driver and shipped to executors. None is trained here."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from dinemart.functions.columns import ColumnOrName
from dinemart.llm.words import sanitize_text

BYTE_PAIR_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"

# Pre-tokenization regex applied before BPE merges. Whitespace runs are capped to limit the regex engine's stack usage.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s{1,65536}(?!\S)|\s+"""


def resolve_vocabulary_path(path: str | None, default_name: str) -> Path:
    """Return `path` if given, otherwise the path of `default_name` under `TOKENIZER_DIR`."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass the path of a vocabulary, or set TOKENIZER_DIR to a folder that holds {default_name}"
        )
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)


def token_count(text: ColumnOrName = "text", ranks_path: str | None = None) -> Column:
    """Count the BPE tokens in the full text using a tiktoken ranks file. Null text counts as 0."""
    lines = (
        resolve_vocabulary_path(ranks_path, BYTE_PAIR_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        for texts in batches:
            counts = (
                len(encoding.encode_to_numpy(value.as_py(), disallowed_special=()))
                for value in texts
            )
            yield pa.array(counts, pa.int64())

    return count_tokens(sanitize_text(text))


def load_piece_probabilities(model_path: str | None = None) -> dict[bytes, float]:
    """Load a SentencePiece model and map each piece's bytes to a probability derived from its score.

    Unigram scores are log probabilities. BPE scores only rank pieces by frequency, so they are
    converted to probabilities using Zipf's law. All single bytes are included so that any text can
    be encoded. Pieces with a non-leading space are dropped because they cannot occur within a word.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(model_path, PIECE_FILE))
    )
    ids = [
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    piece_scores = {
        model.id_to_piece(i).replace("▁", " ").encode(): model.get_score(i) for i in ids
    }
    piece_scores = {
        piece: score for piece, score in piece_scores.items() if b" " not in piece[1:]
    }
    scores = np.array(list(piece_scores.values()))
    are_ranks = (scores == scores.round()).all()
    weights = (
        1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        if are_ranks
        else np.exp(scores)
    )
    piece_weights = {bytes([byte]): weights.min() for byte in range(256)} | dict(
        zip(piece_scores, weights)
    )
    total = sum(piece_weights.values())
    return {piece: float(weight / total) for piece, weight in piece_weights.items()}
