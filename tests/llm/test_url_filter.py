"""Tests for URL rules and the fallback classifier. All URLs are synthetic."""

import pytest

from tests.llm.corpus import generate_words, with_conflicting_columns
from tests.support import get_physical_plan, rows, table
from tillwise.llm.queries import URL_RULES
from tillwise.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlModel,
    UrlRule,
    classify_urls,
    label_by_rules,
    train_url_model,
)

ALLOW_ALL_MODEL = UrlModel(None, 0.0)

# Input URL, followed by the expected host, path, rule and verdict.
CASES = [
    (
        "https://WWW.Example.ORG/es/1?a#b",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    ("http://example.org/en/17", "example.org", "/en/17", "example.org/en/1", BLOCK),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
    ("http://example.org?next=/es/", "example.org", "", None, ALLOW),
    ("http://example.com/de/#x", "example.com", "/de/", "com/de/", BLOCK),
    ("http://example.com.test/de/", "example.com.test", "/de/", None, ALLOW),
    ("a://É.test/to/http://b.com/de/", "É.test", "/to/http://b.com/de/", None, ALLOW),
    ("://com/fr/\nx", "com", "/fr/\nx", "com/fr/", ALLOW),
    ("example.org/es/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def pages(spark, urls):
    return table(spark, "page_id long, url string", list(enumerate(urls)))


def generate_labelled_urls(seed):
    """Return (url, blocked) pairs where "casino" is blocked in the host but allowed in the path."""
    words = generate_words(seed, 200)
    blocked = [
        (f"http://{word}-casino.test/news/{n}", True)
        for n, word in enumerate(words[:100])
    ]
    allowed = [
        (f"http://{word}-news.test/casino/{n}", False)
        for n, word in enumerate(words[100:])
    ]
    return blocked + allowed


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        *generate_labelled_urls(1),
        (None, False),
        ("http://unlabelled.test/", None),
    ]
    return train_url_model(table(spark, "url string, blocked boolean", examples))


def test_longest_matching_rule_takes_precedence(spark):
    classified_df = classify_urls(
        pages(spark, [case[0] for case in CASES]), URL_RULES, ALLOW_ALL_MODEL
    )
    assert [row[1:-1] for row in rows(classified_df)] == CASES


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [
        UrlRule(BLOCK, "test", "/ab"),
        UrlRule(ALLOW, "a.test"),
        UrlRule(ALLOW, "b.test"),
    ]
    urls = pages(spark, ["x://a.test/ab", "x://b.test/"])
    classified_df = classify_urls(
        urls, [*rules, UrlRule(BLOCK, "b.test")], ALLOW_ALL_MODEL
    )
    assert rows(classified_df, "rule", "verdict") == [
        ("a.test/", ALLOW),
        ("b.test/", BLOCK),
    ]
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("maybe", "test")


def test_model_classifies_held_out_urls_by_host_and_path(spark, model):
    held_out_df = table(spark, "url string, blocked boolean", generate_labelled_urls(2))
    classified_df = classify_urls(held_out_df, [], model)
    assert classified_df.filter("blocked != (verdict = 'block')").isEmpty()
    assert not [
        node
        for node in ("Exchange", "Python")
        if node in get_physical_plan(classified_df)
    ]


def test_rule_overrides_model(spark, model):
    urls = pages(spark, ["http://a-casino.test/news/1", "http://b-casino.test/news/1"])
    classified_df = classify_urls(urls, [UrlRule(ALLOW, "b-casino.test")], model)
    assert rows(classified_df, "page_id", "verdict") == [(0, BLOCK), (1, ALLOW)]


def test_rules_label_only_matching_urls(spark):
    labelled_df = label_by_rules(pages(spark, [case[0] for case in CASES]), URL_RULES)
    assert rows(labelled_df) == sorted((c[0], c[4] == BLOCK) for c in CASES if c[3])


def test_insufficient_training_data_yields_constant_model(spark):
    for examples, verdict in [([], ALLOW), ([("x://a.test/", True)], BLOCK)]:
        constant_model = train_url_model(
            table(spark, "url string, blocked boolean", examples)
        )
        assert rows(
            classify_urls(pages(spark, [None]), [], constant_model), "verdict"
        ) == [(verdict,)]


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark, model):
    long_url = "http://a.test/" + "é/" * 100_000
    input_df = with_conflicting_columns(pages(spark, [None, "", long_url, long_url]))
    classified_df = classify_urls(
        input_df.selectExpr("*", "1 AS Host", "2 AS verdict"), URL_RULES, model
    )
    assert classified_df.columns == [
        *input_df.columns,
        "host",
        "path",
        "rule",
        "verdict",
        "block_score",
    ]
    actual = rows(classified_df)
    assert [row[: len(input_df.columns)] for row in actual] == rows(input_df)
    assert actual[2][1:] == actual[3][1:] and all(0 <= row[-1] <= 1 for row in actual)
    assert classify_urls(pages(spark, []), URL_RULES, model).isEmpty()
