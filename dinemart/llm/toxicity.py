"""Document- and sentence-level toxicity detection, trained on document-level labels.

This is multiple-instance learning. A document is a bag of sentences and is toxic if any sentence is,
so probabilities are combined with noisy-OR: `1 - (1 - leak) * product(1 - p(sentence))`. The leak term
covers toxicity that no sentence explains. The code uses hazards, `-log(1 - p)`, which are additive.

A sentence's probability is a logistic function of its cues (word and stem features). It is exactly 0
for a sentence with no cues, so length alone cannot make a clean document toxic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinemart.functions.columns import ColumnOrName
from dinemart.llm.boosting import sigmoid
from dinemart.llm.samples import SAMPLE_ROWS, sample_labelled_texts
from dinemart.llm.words import (
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    chunk_slices,
    split_by_byte_rule,
    rechunk_batches,
    sorted_distinct,
    sanitize_text,
)
from dinemart.session import materialize_as_table

# Maximum number of candidate cues used in training.
MAX_CUES = 20_000

_STEM_LENGTHS = (4, 5, 6, 7)

# Candidate cue thresholds: the number of toxic documents containing the cue, and its toxic-to-clean frequency ratio.
_MIN_SUPPORT = 2
_MIN_LIFT = 4

# With many cues, some reach the first log-likelihood ratio by chance. The L1 penalty decreases from there to the
# second. A small penalty remains so that near-duplicates of a toxic text do not give weight to its harmless words.
_EVIDENCE_THRESHOLDS = (10.0, 15.0)
_PENALTY_FACTORS = (1.0, 0.02)

# Baseline log-odds of a sentence, before its cue weights are added.
_BIAS = -4.0

# Fraction of sentences masked in each training step. Without dropout, an insult that only
# co-occurs with others would be redundant and lose its weight.
_DROPOUT = 0.15

_STEPS = 300
_LEARNING_RATE = 0.15


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the selected cues, their weights and the leak hazard. Stem cues end in `*`."""

    cues: tuple[str, ...]
    weights: np.ndarray
    leak: float

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that a text is toxic, or the leak probability if it is null or has no words."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            hazards = np.full(len(texts), self.leak)
            for chunk in chunk_slices(texts):
                sentences = _split_sentences(texts[chunk])
                hazards[chunk] += np.bincount(
                    _parent_indices(sentences), self._hazards(sentences), len(sentences)
                )
            return pa.array(-np.expm1(-hazards))

        return toxicity(sanitize_text(text))

    def offending_sentences(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return one row per sentence whose `score` is at least `threshold`.

        `start` and `end` (exclusive) are the zero-based code point offsets of `sentence` in document `doc_id`.
        """

        def find_toxic_sentences(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in rechunk_batches(batches, "text"):
                sentences = _split_sentences(chunk["text"])
                doc_indices = _parent_indices(sentences)
                flat_sentences = sentences.flatten().cast(pa.string())
                lengths = pc.utf8_length(flat_sentences).to_numpy()
                offsets = lengths_to_offsets(lengths)
                starts = (
                    offsets[:-1] - offsets[sentences.offsets.to_numpy()[doc_indices]]
                )
                scores = -np.expm1(-self._hazards(sentences))
                columns = [
                    chunk["doc_id"].take(doc_indices),
                    starts,
                    starts + lengths,
                    flat_sentences,
                    scores,
                ]
                scored = pa.record_batch(
                    columns, ["doc_id", "start", "end", "sentence", "score"]
                )
                yield scored.filter(scores >= threshold)

        texts = docs.select(
            F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
        )
        return texts.mapInArrow(
            find_toxic_sentences,
            "doc_id long, start long, end long, sentence string, score double",
        )

    def _hazards(self, sentences: pa.ListArray) -> np.ndarray:
        words = TokenizedTexts.of(sentences.flatten()).bare()
        weights = np.append(self.weights, 0.0)
        return _hazard(
            words.totals(
                sum(
                    weights[indices]
                    for indices in _lookup_cue_indices(words.vocabulary, self.cues)
                )
            )
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    sample_rows: int = SAMPLE_ROWS,
    max_cues: int = MAX_CUES,
    sparsity: float = 1.0,
) -> ToxicityModel:
    """Fit a model on up to `sample_rows` of the `docs` labelled 0 or 1 in the `label` column of `labels`.

    The inputs are joined on `doc_id`, and only `text` is used for features. Word counting and cue
    extraction run in Spark, so no text is collected to the driver. `sparsity` is the L1 penalty on cues
    that may correlate with toxicity by chance. Cues with strong evidence are penalised far less, so they
    can learn to flag a sentence on their own. If no document is labelled toxic, all scores are near 0.
    """
    sample = materialize_as_table(
        sample_labelled_texts(docs, labels, label, sample_rows)
    )
    evidence = _select_candidate_cues(sample, max_cues)
    cues = tuple(evidence)
    penalties = sparsity * np.interp(
        list(evidence.values()), _EVIDENCE_THRESHOLDS, _PENALTY_FACTORS
    )
    weights, leak = _fit_noisy_or(
        _SentenceBags.of(_extract_sentence_cues(sample, cues).toArrow()), penalties
    )
    nonzero_indices = np.flatnonzero(weights)
    return ToxicityModel(
        tuple(cues[index] for index in nonzero_indices), weights[nonzero_indices], leak
    )


def _split_sentences(texts: pa.Array) -> pa.ListArray:
    """Split texts into sentences at line breaks and at `.`, `!` or `?` followed by a space."""

    def is_boundary(before: np.ndarray, after: np.ndarray) -> np.ndarray:
        is_terminator = (
            (before == ord(".")) | (before == ord("!")) | (before == ord("?"))
        )
        return (after == ord("\n")) | (is_terminator & (after == ord(" ")))

    return split_by_byte_rule(texts, is_boundary)


def _parent_indices(lists: pa.ListArray) -> np.ndarray:
    return pc.list_parent_indices(lists).to_numpy()


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, _BIAS + weight_sums) - np.logaddexp(0, _BIAS)


def _iter_cue_forms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems for each stem length, with null where a word is too short."""
    words = words.cast(pa.string())
    yield words
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)


def _lookup_cue_indices(words: pa.Array, cues: tuple[str, ...]) -> list[np.ndarray]:
    """Return the index in `cues` of each form of each word, or -1 if it is not a cue."""
    cue_array = pa.array(cues, pa.string())
    return [
        pc.index_in(forms, cue_array).fill_null(-1).to_numpy()
        for forms in _iter_cue_forms(words)
    ]


def _select_candidate_cues(sample: DataFrame, max_cues: int) -> dict[str, float]:
    """Return the cues most associated with toxic documents, mapped to their log-likelihood ratios."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, "text"):
            words, is_toxic = (
                TokenizedTexts.of(chunk["text"]).bare(),
                chunk["label"].to_numpy() == 1,
            )
            for forms in _iter_cue_forms(words.vocabulary):
                encoded = forms.dictionary_encode(null_encoding="encode")
                num_cues, codes = (
                    len(encoded.dictionary),
                    encoded.indices.to_numpy()[words.codes],
                )
                doc_indices, cues = np.divmod(
                    sorted_distinct(words.owners * num_cues + codes), num_cues
                )
                toxic, clean = (
                    np.bincount(cues[mask[doc_indices]], minlength=num_cues)
                    for mask in (is_toxic, ~is_toxic)
                )
                yield pa.record_batch(
                    [encoded.dictionary, toxic, clean], ["cue", "toxic", "clean"]
                ).drop_null()

    total_toxic, total_clean = sample.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    counts = sample.mapInArrow(count_documents, "cue string, toxic long, clean long")
    counts = counts.groupBy("cue").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    lift = (F.col("toxic") / max(total_toxic, 1)) / (
        (F.col("clean") + 0.1) / (total_clean + 1)
    )
    candidates = counts.filter(
        (F.col("toxic") >= _MIN_SUPPORT) & ((lift >= _MIN_LIFT) | (F.col("clean") == 0))
    )
    top_cues = candidates.orderBy((F.col("toxic") * F.log(lift)).desc(), "cue").limit(
        max_cues
    )
    return {
        cue: _log_likelihood_ratio((toxic, clean), (total_toxic, total_clean))
        for cue, toxic, clean in top_cues.collect()
    }


def _log_likelihood_ratio(counts: tuple[int, int], totals: tuple[int, int]) -> float:
    """Return the log-likelihood ratio of the observed class `counts` against the class proportions in `totals`."""
    pooled_rate = sum(counts) / sum(totals)
    return sum(
        count * math.log(count / (pooled_rate * total))
        for count, total in zip(counts, totals)
        if count
    )


def _extract_sentence_cues(sample: DataFrame, cues: tuple[str, ...]) -> DataFrame:
    """Return each text's sort `key`, `label`, and parallel index arrays of matched `cues` and their `sentences`."""

    def match_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, "text"):
            sentences = _split_sentences(chunk["text"])
            words = TokenizedTexts.of(sentences.flatten()).bare()
            cue_ids = np.column_stack(_lookup_cue_indices(words.vocabulary, cues))[
                words.codes
            ]
            sentence_ids = words.owners[np.nonzero(cue_ids >= 0)[0]].astype(np.int32)
            offsets = np.searchsorted(sentence_ids, sentences.offsets.to_numpy())
            columns = [
                chunk["key"],
                chunk["label"],
                to_list_array(cue_ids[cue_ids >= 0], offsets),
                to_list_array(sentence_ids, offsets),
            ]
            yield pa.record_batch(columns, ["key", "label", "cues", "sentences"])

    keyed = sample.withColumn("key", F.xxhash64("text", "label"))
    return keyed.mapInArrow(
        match_cues, "key long, label int, cues array<int>, sentences array<int>"
    )


@dataclass(frozen=True)
class _SentenceBags:
    """The training sample as flat arrays. Sentences with no cues are omitted because their hazard is 0."""

    is_toxic: np.ndarray
    bag_of_sentence: np.ndarray
    sentence_of_find: np.ndarray
    cue_of_find: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _SentenceBags:
        table = table.sort_by("key")
        bag_ids = np.repeat(
            np.arange(len(table)), pc.list_value_length(table["cues"]).to_numpy()
        )
        sentence_ids, cue_ids = (
            pc.list_flatten(table[name]).to_numpy() for name in ("sentences", "cues")
        )
        sentence_keys, sentence_of_match = np.unique(
            (bag_ids << 32) | sentence_ids, return_inverse=True
        )
        return cls(
            table["label"].to_numpy() == 1,
            sentence_keys >> 32,
            sentence_of_match,
            cue_ids,
        )

    def gradient(
        self, weights: np.ndarray, leak: float, keep_mask: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the loss gradient with respect to the weights and the leak, using the sentences in `keep_mask`."""
        weight_sums = np.bincount(
            self.sentence_of_find, weights[self.cue_of_find], len(self.bag_of_sentence)
        )
        hazard = leak + np.bincount(
            self.bag_of_sentence, _hazard(weight_sums) * keep_mask, len(self.is_toxic)
        )
        bag_grad = np.where(self.is_toxic, np.exp(-hazard) / np.expm1(-hazard), 1.0)
        sentence_grad = (
            bag_grad[self.bag_of_sentence] * sigmoid(_BIAS + weight_sums) * keep_mask
        )
        return (
            np.bincount(
                self.cue_of_find, sentence_grad[self.sentence_of_find], len(weights)
            ),
            bag_grad.sum(),
        )


def _fit_noisy_or(
    bags: _SentenceBags, penalties: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and the leak with Adam. The last optimised parameter is the log of the leak."""
    parameters = np.append(np.ones_like(penalties), np.log(0.01))
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    rng = np.random.default_rng(0)
    for step in range(1, _STEPS + 1):
        leak = np.exp(parameters[-1])
        weight_grad, leak_grad = bags.gradient(
            parameters[:-1], leak, rng.random(len(bags.bag_of_sentence)) >= _DROPOUT
        )
        gradient = np.append(weight_grad + penalties, leak_grad * leak)
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-3)
        )
        parameters -= _LEARNING_RATE * min(1, 3 * (1 - step / _STEPS)) * update
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters[:-1], float(np.exp(parameters[-1]))
