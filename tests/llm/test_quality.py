"""Tests for the factorisation machine and the quality classifier."""

from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows, table
from tillwise.llm.quality import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
    quality_score,
    train_quality_model,
)


def labelled_text(seed):
    """Generate a synthetic (text, label) pair: prose labelled 1, or corrupted prose labelled 0."""
    words = generate_words(seed, 20 + seed % 70)
    corrupted = [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(words[:1] * len(words)),
    ]
    return (corrupted[seed % 3], 0) if seed % 4 == 0 else (" ".join(words), 1)


def labels(spark, records):
    return table(spark, "doc_id long, quality int", records)


def collect_scores(docs, model, metadata=()):
    scored_df = docs.select("doc_id", quality_score("text", model, metadata))
    return [score for _, score in rows(scored_df)]


@pytest.fixture(scope="module")
def examples(spark):
    texts, quality_labels = zip(*map(labelled_text, range(200)))
    label_rows = [*enumerate(quality_labels), (3, 1), (200, None), (999, 0)]
    return with_conflicting_columns(documents(spark, [*texts, None])), labels(
        spark, label_rows
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_quality_model(*examples)


def test_forward_pass_matches_explicit_pairwise_sum():
    parameters = np.random.default_rng(0).normal(0, 0.5, (9, 4))
    features = [(1, 0.5), (4, 2.0), (5, -1.0), (8, 0.25)]
    margin = 0.3 + sum(parameters[i, 0] * x for i, x in features)
    for (i, x), (j, y) in combinations(features, 2):
        margin += parameters[i, 1:] @ parameters[j, 1:] * x * y
    vectors = SparseRows(*map(np.array, zip(*features)), np.array([0, 0, 4]))
    actual = FactorisationMachine(0.3, parameters).forward(vectors)[0]
    assert actual == pytest.approx(1 / (1 + np.exp([-0.3, -margin])))


def test_factorisation_machine_learns_xor():
    vectors = SparseRows(
        np.tile([0, 2, 0, 3, 1, 2, 1, 3], 100), np.ones(800), np.arange(0, 801, 2)
    )
    targets = np.tile([0, 1, 1, 0], 100)
    assert fit_factorisation_machine(vectors, targets).forward(vectors)[
        0
    ] == pytest.approx(targets, abs=0.1)


def test_model_classifies_held_out_texts(spark, model):
    texts, quality_labels = zip(*map(labelled_text, range(1000, 1100)))
    assert [
        score >= 0.7 for score in collect_scores(documents(spark, texts), model)
    ] == list(quality_labels)


def test_model_learns_from_nullable_metadata(spark):
    docs = documents(spark, ["same text"] * 200).selectExpr(
        "*", "nullif(doc_id % 2, 0) AS site"
    )
    site_model = train_quality_model(
        docs, labels(spark, [(n, n % 2) for n in range(200)]), ["site"]
    )
    assert [round(score) for score in collect_scores(docs, site_model, ["site"])] == [
        0,
        1,
    ] * 100


def test_capped_training_sample_is_independent_of_partitioning_and_duplicates(examples):
    docs, labels_df = examples
    first = train_quality_model(docs, labels_df, max_examples=20, steps=5)
    second = train_quality_model(
        docs.union(docs).repartition(3), labels_df, max_examples=20, steps=5
    )
    assert np.array_equal(first.parameters, second.parameters)
    assert any(
        np.exp(first.bias) == pytest.approx((n + 1) / (21 - n)) for n in range(21)
    )


def test_edge_case_scores_are_independent_of_batching(spark, model):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS * 2))
    scores = collect_scores(docs, model)
    assert all(0 <= score <= 1 for score in scores)
    assert scores[: len(EDGE_CASE_TEXTS)] * 2 == pytest.approx(
        collect_scores(docs.coalesce(1), model)
    )
    assert "Exchange" not in get_physical_plan(
        docs.select(quality_score("text", model))
    )


def test_empty_training_set_yields_neutral_scores(spark):
    empty_model = train_quality_model(documents(spark, []), labels(spark, []))
    assert collect_scores(documents(spark, ["text", None], [None, 1]), empty_model) == [
        0.5,
        0.5,
    ]
    assert collect_scores(documents(spark, []), empty_model) == []
