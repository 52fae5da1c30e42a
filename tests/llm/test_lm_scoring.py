"""Test language model scores against a context-tree weighting reference using exact fractions."""

import random
from collections import Counter
from fractions import Fraction
from math import log2, log10

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    tokenize_on_whitespace,
    generate_words,
    with_conflicting_columns,
)
from tests.support import rows
from tillwise.llm.context_tree import gram_log_probabilities
from tillwise.llm.lm_scoring import score_documents, train_language_model

TRAINING_TEXTS = [" ".join(generate_words(seed, 60)) for seed in range(30)]


def extract_bit_events(text, depth):
    """Yield (bit prefix within the byte, preceding bytes reversed, bit) for each encoded bit."""
    data = (
        b"\t" * depth
        + b"".join(word + b" " for word in tokenize_on_whitespace(text))
        + b"\n"
    )
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[offset - depth : offset][::-1], bits[bit_index]


def weighted_probability(events, depth):
    """Compute the probability of (context, bit) events under one tree from the CTW definition."""
    kt_estimate, bit_counts = Fraction(1), Counter()
    for _, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
    if depth == 0:
        return kt_estimate
    children_probability = Fraction(1)
    for byte in {context[0] for context, _ in events}:
        child_events = [
            (context[1:], bit) for context, bit in events if context[0] == byte
        ]
        children_probability *= weighted_probability(child_events, depth - 1)
    return (kt_estimate + children_probability) / 2


def brute_force_score(text, training_texts, depth):
    """Return the log10 probability of a text, summed over its bits.

    Each bit's probability is the ratio of the corpus's probabilities with and without it.
    """
    training_events = [
        event for doc in training_texts for event in extract_bit_events(doc, depth)
    ]
    score = 0
    for bit_prefix, context, bit in extract_bit_events(text, depth):
        events = [event[1:] for event in training_events if event[0] == bit_prefix]
        joint_probability = weighted_probability([*events, (context, bit)], depth)
        score += log10(joint_probability / weighted_probability(events, depth))
    return score


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, [*TRAINING_TEXTS, None, ""]))


@pytest.mark.parametrize(("depth", "head_size"), [(0, 100), (2, 3), (6, 0)])
def test_scores_match_brute_force_context_tree_weighting(spark, depth, head_size):
    training_texts = ["abab abba Bab", "ab ab\nab ba", "ab ab\nab ba", "é", None]
    texts = ["ab ab ba", "BABA  zé\x00", "", None]
    trained_model = train_language_model(documents(spark, training_texts), depth)
    scored_df = score_documents(documents(spark, texts), trained_model, head_size)
    assert rows(scored_df, "doc_id", "score") == [
        (n, pytest.approx(brute_force_score(text, training_texts, depth), rel=1e-8))
        for n, text in enumerate(texts)
    ]


def test_next_byte_probabilities_sum_to_one(spark, model):
    contexts = [
        int.from_bytes(context) for context in (b"kalo", b"a mi", b"QQka", b"QQQQ")
    ]
    ngrams_df = spark.range(256).selectExpr(
        f"explode(array{tuple(contexts)}) AS context", "id"
    )
    log_probs_df = gram_log_probabilities(
        ngrams_df.selectExpr("context * 256L + id AS key"), model.levels
    )
    by_context = log_probs_df.selectExpr(
        "key DIV 256 AS context", "pow(10, log_p) AS p"
    ).groupBy("context")
    assert rows(by_context.sum("p"), "sum(p)") == [(pytest.approx(1),)] * 4


@pytest.mark.parametrize("head_size", [5, 100_000])
def test_unigram_baseline_counts_all_tokens_in_edge_case_texts(
    spark, model, head_size, without_broadcasts
):
    counts = Counter(
        word
        for text in [*TRAINING_TEXTS, "", ""]
        for word in [*tokenize_on_whitespace(text), None]
    )
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words(99, 200))]
    denominator = counts.total() + (len(counts) + 1) / 2
    expected = []
    for doc_id, text in enumerate(texts):
        token_counts = [counts[word] for word in [*tokenize_on_whitespace(text), None]]
        score = sum(log10((count + 0.5) / denominator) for count in token_counts)
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                pytest.approx(score),
            )
        )
    scored_df = score_documents(
        with_conflicting_columns(documents(spark, texts)), model, head_size
    )
    assert rows(scored_df, "doc_id", "n_tokens", "n_known", "base_score") == expected


def test_unseen_text_has_lower_bits_per_byte_than_shuffled_text(spark, model):
    text = " ".join(generate_words(77, 200))
    shuffled = "".join(random.Random(0).sample(text, len(text)))
    scored_df = score_documents(documents(spark, [text, shuffled]), model)
    (_, score, original_bpb), (_, _, shuffled_bpb) = rows(
        scored_df, "doc_id", "score", "bits_per_byte"
    )
    assert original_bpb == pytest.approx(-score * log2(10) / (len(text) + 2))
    assert original_bpb < 2 < 5 < shuffled_bpb


def test_handles_duplicate_rows_null_ids_empty_input_and_invalid_depth(spark):
    untrained_model = train_language_model(documents(spark, []), depth=1)
    scored_df = score_documents(
        documents(spark, ["a b", "a b", "c"], [1, 1, None]), untrained_model
    )
    assert rows(scored_df.drop("score")) == [
        (doc_id, n_tokens, 0, 0, pytest.approx(8))
        for doc_id, n_tokens in [(None, 2), (1, 3), (1, 3)]
    ]
    assert score_documents(documents(spark, []), untrained_model).isEmpty()
    with pytest.raises(ValueError, match="depth"):
        train_language_model(documents(spark, []), depth=7)
