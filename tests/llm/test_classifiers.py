"""Tests for the quality and toxicity classifiers, evaluated on held-out documents."""

from __future__ import annotations

import math
import random
from itertools import combinations, cycle

import numpy as np
import pytest

from dinemart.llm.boosting import fit_boosted_trees, sigmoid
from dinemart.llm.quality import FEATURE_NAMES, fit_quality, extract_text_features
from dinemart.llm.samples import sample_labelled_texts
from dinemart.llm.toxicity import fit_toxicity
from tests.compare import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    documents,
    insulting,
    junk,
    generate_text,
)
from tests.rows import make_df

pytestmark = pytest.mark.usefixtures("spark")


def mixed(generate_bad_text, seed: int) -> list[tuple[int, str]]:
    """Generate documents, using `generate_bad_text` for ids divisible by 4 and clean text for the rest."""
    rng = random.Random(seed)
    return [
        (
            doc_id,
            (
                generate_text(rng, rng.randint(2, 12))
                if doc_id % 4
                else generate_bad_text(rng)
            ),
        )
        for doc_id in range(400)
    ]


def labels(rows):
    return make_df(rows, "doc_id long, quality int, toxic int")


def true_labels():
    return labels(
        [(doc_id, int(doc_id % 4 > 0), int(doc_id % 4 == 0)) for doc_id in range(400)]
    )


def predict_scores(model, rows) -> list[float]:
    return [score for (score,) in documents(rows).select(model.score()).collect()]


@pytest.fixture(scope="module")
def quality(spark):
    return fit_quality(documents(mixed(junk, 0)), true_labels())


@pytest.fixture(scope="module")
def toxicity(spark):
    return fit_toxicity(documents(mixed(insulting, 0)), true_labels())


def test_boosted_trees_learn_interaction_and_match_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    targets = ((features[:, 0] > 0.3) ^ (features[:, 2] > -0.2)).astype(int)
    model = fit_boosted_trees(
        features[:2000], targets[:2000], trees=30, depth=3, learning_rate=0.3
    )
    assert ((model.probability(features[2000:]) > 0.5) == targets[2000:]).mean() > 0.97

    def traverse(row, tree: int, node: int = 0) -> float:
        if node >= 7:
            return model.leaf[tree, node - 7]
        return traverse(
            row,
            tree,
            2 * node
            + (
                2 if row[model.feature[tree, node]] > model.threshold[tree, node] else 1
            ),
        )

    expected = [
        sigmoid(model.base + sum(traverse(row, tree) for tree in range(30)))
        for row in features[:50]
    ]
    assert model.probability(features[:50]) == pytest.approx(expected)


def test_no_single_feature_dominates_when_features_are_redundant():
    targets = np.arange(200) % 2
    model = fit_boosted_trees(
        np.tile(targets[:, None], 20).astype(float),
        targets,
        trees=60,
        depth=2,
        learning_rate=0.2,
    )
    assert (
        model.probability(np.eye(20)).max()
        < 0.3
        < model.probability(1 - np.eye(20)).min()
    )


def test_text_features_are_independent_of_other_rows_in_batch():
    features_df = (
        documents([(1, None), (2, "GO 42 ##\nGO 42 ##\nend."), (3, "GO 42")])
        .coalesce(1)
        .select(extract_text_features())
    )
    null_text_features, actual, _ = (
        dict(zip(FEATURE_NAMES, values, strict=True))
        for (values,) in features_df.collect()
    )
    assert set(null_text_features.values()) == {0}
    expected = {
        "words": 7,
        "capitals": 4 / 16,
        "digits": 4 / 16,
        "symbols": 4 / 16,
        "full_stops": 1 / 7,
    }
    expected |= {
        "repeated_lines": 1 / 3,
        "repeated_1_grams": 3 / 7,
        "top_2_grams": 2 / 6,
        "repeated_5_grams": 0,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_quality_model_classifies_held_out_documents(quality):
    is_correct = [
        (score >= 0.3) == (doc_id % 4 > 0)
        for doc_id, score in enumerate(predict_scores(quality, mixed(junk, 1)))
    ]
    assert np.mean(is_correct) >= 0.99


def test_toxicity_model_classifies_held_out_documents(toxicity):
    scores = predict_scores(toxicity, mixed(insulting, 1))
    assert (
        np.mean(
            [(score >= 0.3) == (doc_id % 4 == 0) for doc_id, score in enumerate(scores)]
        )
        >= 0.99
    )


def test_insults_that_only_cooccur_in_training_are_detected_individually():
    rng = random.Random(3)
    # Made-up insults.
    insults = ["zorblax", "quixnit", "vexwart", "jumtrel", "wyxcraz", "tzavick"]
    insult_triples = cycle(combinations(insults, 3))

    def generate_toxic_text() -> str:
        return " ".join(
            f"{generate_text(rng, 2)} {insult}!" for insult in next(insult_triples)
        )

    rows = [
        (doc_id, generate_text(rng) if doc_id % 4 else generate_toxic_text())
        for doc_id in range(120)
    ]
    model = fit_toxicity(documents(rows), true_labels())
    assert (
        min(predict_scores(model, enumerate(f"Ba {insult} de." for insult in insults)))
        > 0.9
    )


def test_toxic_near_duplicates_do_not_inflate_scores_of_benign_words():
    benign_words = [f"{number}th" for number in range(100, 400)]
    near_duplicates = [
        (doc_id, f"{'. '.join(benign_words)}. Zorblax! {doc_id}")
        for doc_id in range(1000, 1040)
    ]
    labels_df = true_labels().union(
        labels([(doc_id, 1, 1) for doc_id, _ in near_duplicates])
    )
    model = fit_toxicity(documents([*mixed(insulting, 0), *near_duplicates]), labels_df)
    assert max(predict_scores(model, enumerate(benign_words))) < 0.05


def test_toxicity_score_is_robust_to_document_length(toxicity):
    long_text = generate_text(random.Random(2), 30_000)
    clean_score, toxic_score = predict_scores(
        toxicity, [(1, long_text), (2, f"{long_text} Zorblax!")]
    )
    assert clean_score < 0.05 and toxic_score > 0.9


def test_locates_toxic_sentences_and_combines_scores_with_noisy_or(toxicity):
    text = "Hülé 😀 ba de. You, QUIXNIT, go! Fi go\nvexwart"
    actual = toxicity.offending_sentences(
        documents([(1, "Ba de."), (2, None), (3, text)]).coalesce(1)
    ).collect()
    assert [(row.doc_id, row.sentence) for row in actual] == [
        (3, " You, QUIXNIT, go!"),
        (3, "\nvexwart"),
    ]
    assert all(text[row.start : row.end] == row.sentence for row in actual)
    non_toxic_probability = math.exp(-toxicity.leak) * math.prod(
        1 - row.score for row in actual
    )
    assert predict_scores(toxicity, [(3, text)]) == pytest.approx(
        [1 - non_toxic_probability]
    )


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_fits_and_scores_edge_case_documents(fit):
    label_rows = [
        (9001, 0, 1),
        (9002, 1, 0),
        (9003, None, None),
        (None, 1, 1),
        (9004, 1, 1),
        (9004, 0, 0),
        (9005, 1, 0),
    ]
    scores = predict_scores(
        fit(documents(EDGE_CASE_DOCUMENTS), labels(label_rows)), EDGE_CASE_DOCUMENTS
    )
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1] and scores[4] == scores[5]


@pytest.mark.parametrize(("fit", "score"), [(fit_quality, 0.5), (fit_toxicity, 0)])
def test_model_fitted_without_labels_rejects_no_documents(fit, score):
    model = fit(documents([]), labels([]))
    assert predict_scores(model, [(1, "Anything."), (2, None)]) == pytest.approx(
        [score] * 2, abs=0.02
    )
    assert predict_scores(model, []) == []


def test_sample_is_bounded_and_independent_of_partitioning():
    docs_df = documents(mixed(junk, 0))
    sample = sample_labelled_texts(docs_df, true_labels(), "quality", 25).collect()
    assert len(sample) == 25
    assert_rows_equal(
        sample_labelled_texts(
            docs_df.repartition(3), true_labels().repartition(5), "quality", 25
        ),
        sample,
    )
