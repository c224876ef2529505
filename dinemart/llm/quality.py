"""Text quality classification using gradient-boosted trees over document-level features.

The features use no language-specific word lists. The trees are fitted on a bounded sample of labelled
documents; scoring is then a column expression that needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinemart.functions.columns import ColumnOrName
from dinemart.llm.boosting import GradientBoostedTrees, fit_boosted_trees
from dinemart.llm.samples import SAMPLE_ROWS, sample_labelled_texts
from dinemart.llm.words import (
    TokenizedTexts,
    to_list_array,
    chunk_slices,
    hash_together,
    sanitize_text,
)

# Each pattern matches the characters outside its class.
_CHARACTER_CLASSES = {
    "letters": r"\PL+",
    "capitals": r"\P{Lu}+",
    "digits": r"\PN+",
    "symbols": r"""[\pL\pM\pN.,;:'"()?-]+""",
}

# Word class predicates. Short words are mostly function words, in any language.
_WORD_CLASSES: dict[str, Callable[[pa.Array], pa.Array]] = {
    "short_words": lambda words: pc.match_substring_regex(words, r"^\pL{1,3}[.,]?$"),
    "long_words": lambda words: pc.greater(pc.utf8_length(words), 20),
    "plain_words": lambda words: pc.utf8_is_alpha(words),
    "shouted_words": lambda words: pc.utf8_is_upper(words),
    "letterless_words": lambda words: pc.invert(
        pc.match_substring_regex(words, r"\pL")
    ),
    "full_stops": lambda words: pc.ends_with(words, "."),
}

# Word n-gram sizes used for the repetition features.
_NGRAM_SIZES = (1, 2, 5)

FEATURE_NAMES = (
    "words",
    "word_length",
    "line_length",
    "white_space",
    *_CHARACTER_CLASSES,
    *_WORD_CLASSES,
    *(
        f"{metric}_{unit}"
        for unit in ("lines", *(f"{n}_grams" for n in _NGRAM_SIZES))
        for metric in ("repeated", "top")
    ),
)


@dataclass(frozen=True)
class QualityModel:
    """Gradient-boosted trees fitted on the features of labelled texts (see `FEATURE_NAMES`)."""

    forest: GradientBoostedTrees

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that a text is high quality. Null is scored as an empty string."""

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(self.forest.probability(_compute_features(texts)))

        return predict_quality(sanitize_text(text))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
    trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> QualityModel:
    """Fit a quality model on at most `sample_rows` of the `docs` labelled 0 or 1 in the `label` column of `labels`.

    The inputs are joined on `doc_id`, and features come from `text` only. If no document has a label,
    every score is 0.5.
    """
    sample = (
        sample_labelled_texts(docs, labels, label, sample_rows)
        .select(extract_text_features().alias("values"), "label")
        .toArrow()
    )
    features = (
        pc.list_flatten(sample["values"]).to_numpy().reshape(-1, len(FEATURE_NAMES))
    )
    targets = sample["label"].to_numpy()
    # Sort so that floating-point sums during fitting do not depend on the input row order.
    order = np.lexsort([targets, *features.T])
    return QualityModel(
        fit_boosted_trees(features[order], targets[order], trees, depth, learning_rate)
    )


def extract_text_features(text: ColumnOrName = "text") -> Column:
    """Return a text's features as an array in `FEATURE_NAMES` order. A null or empty text yields all zeros."""

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            _compute_features(texts).ravel(),
            np.arange(len(texts) + 1) * len(FEATURE_NAMES),
        )

    return extract_features(sanitize_text(text))


def _compute_features(texts: pa.Array) -> np.ndarray:
    features = np.empty((len(texts), len(FEATURE_NAMES)))
    for chunk_slice in chunk_slices(texts):
        features[chunk_slice] = _compute_chunk_features(texts[chunk_slice])
    return features


def _compute_chunk_features(texts: pa.Array) -> np.ndarray:
    words = TokenizedTexts.of(texts)
    lines = TokenizedTexts.of_lists(pc.split_pattern(texts, "\n"))
    vocabulary = words.vocabulary
    total_chars = pc.utf8_length(texts).to_numpy()
    word_chars = words.totals(pc.utf8_length(vocabulary))
    columns = [
        words.counts,
        _safe_ratio(word_chars, words.counts),
        _safe_ratio(words.counts, lines.counts),
        _safe_ratio(total_chars - word_chars, total_chars),
    ]
    for exclude_pattern in _CHARACTER_CLASSES.values():
        class_chars = pc.utf8_length(
            pc.replace_substring_regex(vocabulary, exclude_pattern, "")
        )
        columns.append(_safe_ratio(words.totals(class_chars), word_chars))
    columns += [
        _safe_ratio(words.totals(predicate(vocabulary)), words.counts)
        for predicate in _WORD_CLASSES.values()
    ]
    for tokens, ngram_size in [(lines, 1), *((words, n) for n in _NGRAM_SIZES)]:
        columns += _compute_repetition_ratios(tokens, ngram_size)
    return np.column_stack(columns)


def _compute_repetition_ratios(
    tokens: TokenizedTexts, ngram_size: int
) -> list[np.ndarray]:
    """Return each text's fraction of duplicate n-grams and the relative frequency of its most common n-gram."""
    num_texts = len(tokens.counts)
    num_ngrams = max(len(tokens.codes) - ngram_size + 1, 0)
    codes = tokens.codes.astype(np.uint64)
    hashes = hash_together(
        codes[offset : offset + num_ngrams] for offset in range(ngram_size)
    )
    within_text = tokens.owners[:num_ngrams] == tokens.owners[ngram_size - 1 :]
    # Pack the text index into the high bits so that a single sort groups identical n-grams within each text.
    keys = np.sort(
        (
            (tokens.owners[:num_ngrams] << 40)
            | (hashes >> np.uint64(24)).astype(np.int64)
        )[within_text]
    )
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    text_indices = keys[run_starts] >> 40
    ngram_counts = np.diff(run_starts, append=len(keys))
    totals = np.bincount(text_indices, ngram_counts, num_texts)
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, text_indices, ngram_counts)
    return [
        _safe_ratio(totals - np.bincount(text_indices, minlength=num_texts), totals),
        _safe_ratio(max_counts, totals),
    ]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
