"""Test the helpers shared by the corpus operators."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import tokenize_on_whitespace, with_conflicting_columns
from tests.support import get_physical_plan, rows, table
from tillwise.llm import counting
from tillwise.llm.arrays import ALPHANUMERIC, block_slices, list_array, split_words
from tillwise.llm.frames import (
    ID_FILTER_BITS,
    most_frequent,
    split_by_ids,
    deterministic_sample,
)

TEXTS = st.lists(st.none() | st.text("aZ9 _\n\x0b\x1cé\u00a0", max_size=12), max_size=6)


def decode_words(words):
    return list_array(words.vocabulary.take(words.ids), words.offsets).to_pylist()


@settings(deadline=None, database=None)
@given(TEXTS)
def test_split_words_respects_document_boundaries(texts):
    sliced = pa.array(["before", *texts, "after"])[1:-1]
    assert decode_words(split_words(sliced)) == [
        tokenize_on_whitespace(text) for text in texts
    ]
    assert decode_words(split_words(sliced, ALPHANUMERIC)) == [
        re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        for text in texts
    ]


def test_block_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["aaaa", None, "bb", "c" * 50, "", "d"])
    assert [(s.start, s.stop) for s in block_slices(texts, 5)] == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]
    assert not list(block_slices(texts[:0]))


def test_count_keys_is_exact_with_early_flushes(monkeypatch):
    monkeypatch.setattr(counting, "MAX_TALLIED_KEYS", 40)
    blocks = [np.random.default_rng(n).integers(-30, 30, 10 * n) for n in range(9)]
    partial_counts = list(counting.count_keys(blocks))
    totals = Counter()
    for keys, counts in partial_counts:
        totals.update(dict(zip(keys, counts)))
    assert len(partial_counts) > 1 and totals == Counter(np.concatenate(blocks))


def test_most_frequent_excludes_ties_that_exceed_limit(spark):
    counts_df = table(spark, "key long, count long", list(enumerate([9, 5, 5, 5, 1])))
    assert [most_frequent(counts_df, limit).count() for limit in range(7)] == [
        0,
        1,
        1,
        1,
        4,
        5,
        5,
    ]


def test_deterministic_sample_has_requested_size_and_ignores_duplicates_and_partitioning(
    spark,
):
    numbers_df = spark.range(5000)
    sample = rows(deterministic_sample(numbers_df, 50))
    assert len(sample) == 50
    assert (
        rows(deterministic_sample(numbers_df.union(numbers_df).repartition(3), 50))
        == sample
    )


def test_split_by_ids_has_no_false_negatives_and_no_shuffle(spark):
    target_ids = [None, -(2**63), -1, 0, 7, 7, 8, 32_767, 32_768, 2**63 - 1]
    other_ids = [-2, 1, 6, 9, 32_769, 10**6]
    colliding_id = 7 + ID_FILTER_BITS
    ids_df = table(
        spark, "doc_id long", [(n,) for n in [*target_ids, *other_ids, colliding_id]]
    )
    docs = with_conflicting_columns(ids_df).selectExpr(
        "0 AS page", "1 AS bit", "2 AS bitmap", "*"
    )
    candidates_df, unmatched_df = split_by_ids(
        docs, table(spark, "doc_id long", [(n,) for n in target_ids])
    )
    assert candidates_df.dtypes == unmatched_df.dtypes == docs.dtypes
    assert rows(candidates_df) == [row for row in rows(docs) if row[3] not in other_ids]
    assert rows(unmatched_df) == [row for row in rows(docs) if row[3] in other_ids]
    assert "Exchange hashpartitioning" not in get_physical_plan(
        candidates_df.union(unmatched_df)
    )
