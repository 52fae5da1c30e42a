"""Test language identification on three synthetic languages."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows, table
from tillwise.llm import language_id
from tillwise.llm.language_id import (
    DIMENSIONS,
    filter_by_language,
    train_language_profiles,
    predict_language,
    trigram_vectors,
)

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ne"),
    "bb": ("ak", "ol", "im", "en"),
    "cc": ("ที", "жу", "é"),
}


def generate_text(lang, seed, num_words=30):
    return " ".join(generate_words(seed, num_words, SYLLABLES[lang]))


TRAINING_EXAMPLES = [
    (lang, generate_text(lang, seed)) for lang in SYLLABLES for seed in range(10)
]


def train_profiles(spark, examples):
    return train_language_profiles(table(spark, "lang string, text string", examples))


def collect_predictions(spark, texts, profiles):
    predictions_df = documents(spark, texts).select(
        "doc_id", predict_language("text", profiles)
    )
    return [tuple(prediction) for _, prediction in rows(predictions_df)]


def get_trigram_vector(trigram):
    code = sum(
        ord(letter) << 21 * position
        for position, letter in enumerate(reversed(trigram))
    )
    return trigram_vectors(np.array([code]), DIMENSIONS)[0].astype(float)


def brute_force_profile(texts):
    counts = Counter()
    for text in texts:
        normalized = re.sub(
            " +", " ", "".join(c.lower() if c.isalpha() else " " for c in f" {text} ")
        )
        counts.update(normalized[i : i + 3] for i in range(len(normalized) - 2))
    total = sum(
        math.ceil(count**0.5) * get_trigram_vector(trigram)
        for trigram, count in counts.items()
    )
    return total / np.linalg.norm(total)


@pytest.fixture(scope="module")
def profiles(spark):
    return train_profiles(
        spark,
        [*TRAINING_EXAMPLES, (None, "unlabelled"), ("aa", None), ("digits", "123")],
    )


def test_classifies_unseen_texts_even_when_only_letter_order_differs(spark, profiles):
    examples = [
        (lang, generate_text(lang, seed, 4))
        for lang in SYLLABLES
        for seed in range(100, 130)
    ]
    predictions = collect_predictions(
        spark, [text.upper() for _, text in examples], profiles
    )
    assert [lang for lang, _ in predictions] == [lang for lang, _ in examples]


def test_scores_match_brute_force_cosine_similarity(spark, profiles):
    assert profiles.languages == ("aa", "bb", "cc")
    text = f"{generate_text('bb', 50, 300)}, 42 -- {generate_text('aa', 51, 5)}!"
    prototype = brute_force_profile(
        text for lang, text in TRAINING_EXAMPLES if lang == "bb"
    )
    cosine = brute_force_profile([text]) @ prototype
    assert collect_predictions(spark, ["kalo", text], profiles)[1] == (
        "bb",
        pytest.approx(cosine),
    )


def test_permuted_trigrams_have_nearly_orthogonal_vectors():
    vectors = np.array(
        [
            get_trigram_vector(trigram)
            for trigram in ("abc", "acb", "cba", "aab", "bbb", "abd")
        ]
    )
    assert set(vectors.ravel()) == {-1, 1}
    assert np.abs(vectors @ vectors.T / DIMENSIONS - np.eye(6)).max() < 0.1


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    for text, (lang, score) in zip(
        EDGE_CASE_TEXTS, collect_predictions(spark, EDGE_CASE_TEXTS, profiles)
    ):
        assert (lang == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= score <= (lang != "und")


def test_ties_resolve_to_first_language_and_empty_profiles_return_und(spark):
    tied_profiles = train_profiles(
        spark, [("y", "same words"), ("x", "same words")] * 2
    )
    assert collect_predictions(spark, ["same words"], tied_profiles) == [("x", 1.0)]
    assert collect_predictions(spark, ["words"], train_profiles(spark, [])) == [
        ("und", 0.0)
    ]
    assert collect_predictions(spark, [], tied_profiles) == []


def test_training_rejects_high_cardinality_language_column(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="distinct"):
        train_profiles(spark, TRAINING_EXAMPLES)


def test_filter_drops_unknown_and_excluded_languages_and_preserves_columns(
    spark, profiles
):
    texts = [
        generate_text("aa", 70),
        generate_text("bb", 71),
        "γλώσσα άγνωστη εδώ",
        "1 2 3",
        None,
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    filtered_df = filter_by_language(docs.union(docs), profiles)
    assert rows(filtered_df) == sorted(rows(docs)[:2] * 2)
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert rows(filter_by_language(docs, profiles, ["bb"]), "doc_id") == [(1,)]
