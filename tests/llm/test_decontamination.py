"""Test the FM-index and benchmark overlap detection against a sliding-window reference."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows, table
from tillwise.llm.arrays import offsets_of
from tillwise.llm.decontamination import (
    benchmark_overlap,
    drop_contaminated,
    remove_benchmark_passages,
)
from tillwise.llm.fm_index import FmIndex, build_suffix_array

SYMBOLS = st.sampled_from([1, 1, 1, 2, 2, 3, 1 << 29])


def benchmark(spark, items):
    return table(spark, "item_id long, text string", items)


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_overlap(text, items):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        size = min(len(item), 10)
        ngrams = {
            tuple(item[i : i + size]) for i in range(len(item) - size + 1) if size
        }
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in ngrams:
                matched_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        sorted(matched_positions),
    )


@settings(deadline=None, database=None)
@given(st.lists(SYMBOLS, max_size=150), st.integers(1, 20))
def test_fm_index_finds_all_pattern_occurrences(symbols, sample_rate):
    text = [*symbols, 0]
    assert build_suffix_array(np.int32(text)).tolist() == sorted(
        range(len(text)), key=lambda n: text[n:]
    )

    patterns = [
        [1],
        [2, 1],
        [1, 1, 1],
        [4],
        [1, -1],
        [1 << 30],
        symbols[3:9] or [3],
        symbols or [2],
    ]
    sizes = np.array(list(map(len, patterns)))
    index = FmIndex(np.int32(symbols), sample_rate)
    matches = index.search(np.concatenate(patterns), offsets_of(sizes)[:-1], sizes)
    for pattern, first, count in zip(patterns, *matches):
        expected = [
            n for n in range(len(symbols)) if symbols[n : n + len(pattern)] == pattern
        ]
        assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize(
    "options", [{}, {"shard_bytes": 700}, {"max_broadcast_bytes": 0}]
)
def test_overlaps_match_brute_force(spark, options):
    rng = random.Random(4)
    passages = [generate_words(seed, 25) for seed in range(6)]
    items = [(8 + n, " ".join(passage)) for n, passage in enumerate(passages)]
    items += [(100, items[0][1]), (8, "X"), (1, "same " * 12), (None, "a test")]
    items += [(2, None), (3, "?")]
    texts = list(EDGE_CASE_TEXTS)
    for seed in range(10, 70):
        excerpts = [
            rng.choice(passages)[rng.randrange(9) : rng.randrange(12, 26)] for _ in "ab"
        ]
        words = [
            *generate_words(seed, seed % 3),
            *excerpts[0],
            *generate_words(seed, seed % 2),
            *excerpts[1],
        ]
        texts.append(rng.choice([" ", ", ", "_\n"]).join(words).title())

    overlap_col = benchmark_overlap("text", benchmark(spark, items), **options)
    overlaps_df = documents(spark, texts).select("doc_id", overlap_col)
    for text, (_, overlap) in zip(texts, rows(overlaps_df), strict=True):
        span_positions = [
            n for span in overlap.spans for n in range(span.first_word, span.end_word)
        ]
        assert (*overlap[:3], span_positions) == brute_force_overlap(text, items)
        assert all(
            a.end_word < b.first_word for a, b in zip(overlap.spans, overlap.spans[1:])
        )
    assert "Exchange" not in get_physical_plan(overlaps_df)


def test_ignores_nine_word_overlaps_and_passages_split_across_documents(spark):
    words = generate_words(1, 10)
    texts = [" ".join(part) for part in (words[:9], words[:5], words[5:], words)]
    docs = documents(spark, texts).coalesce(1)
    clean_df = drop_contaminated(docs, benchmark(spark, [(1, texts[3])]))
    assert rows(clean_df, "doc_id") == [(0,), (1,), (2,)]


def test_remove_benchmark_passages_removes_only_merged_spans(spark):
    benchmark_df = benchmark(spark, [(1, "one two three four"), (2, "four été")])
    texts = [
        "Été: ONE, two three-four été! So two three four.",
        "one two",
        "four été",
        "",
        None,
    ]
    clean_df = documents(spark, texts).select(
        "doc_id", remove_benchmark_passages("text", benchmark_df, 3)
    )
    assert [text for _, text in rows(clean_df)] == [
        "Été: ! So .",
        "one two",
        "",
        "",
        None,
    ]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    texts = ["a b", "a b", "c", "c", None]
    docs = with_conflicting_columns(documents(spark, texts, [1, 1, 2, 2, None]))
    benchmark_df = benchmark(spark, [(1, "b")]).selectExpr("*", "0 AS doc_id")
    assert rows(drop_contaminated(docs, benchmark_df)) == [
        row for row in rows(docs) if row[0] != 1
    ]
    assert rows(drop_contaminated(docs, benchmark(spark, []))) == rows(docs)
    assert drop_contaminated(documents(spark, []), benchmark_df).isEmpty()
