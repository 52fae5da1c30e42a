"""Test exact deduplication with and without heavy-hitter digests."""

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import sort_records, get_physical_plan, rows
from tillwise.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitter_survivors,
    misra_gries,
)


def generate_skewed_texts():
    rng = random.Random(1)
    hot_texts = [
        rng.choice(["hot text", "hot  text", "h\tot text", "hottext"])
        for _ in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *hot_texts,
        *(f"cold {rng.randrange(200)}" for _ in range(300)),
    ]
    return rng.sample(texts, len(texts))


def brute_force_dedup(texts):
    texts = [text or "" for text in texts]
    digests = [
        hashlib.sha256(b"".join(text.encode().split())).digest() for text in texts
    ]
    for doc_id, digest in enumerate(digests):
        group = [
            other_id
            for other_id, other_digest in enumerate(digests)
            if other_digest == digest
        ]
        keep_id = max(group, key=lambda other_id: (len(texts[other_id]), -other_id))
        yield doc_id, keep_id, len(group), doc_id == keep_id, digest


@pytest.mark.parametrize("counters", [1, 5, 10_000])
def test_result_is_independent_of_detected_heavy_hitters(spark, counters):
    texts = generate_skewed_texts()
    docs = documents(spark, texts)
    expected = list(brute_force_dedup(texts))
    assert rows(find_exact_duplicates(docs, counters)) == expected
    expected_deduped = [
        (doc_id, texts[doc_id]) for doc_id, _, _, is_kept, _ in expected if is_kept
    ]
    assert rows(drop_exact_duplicates(docs, counters)) == expected_deduped


@pytest.mark.parametrize("filter_bits", [1, 3, 101])
def test_keeps_unique_texts_on_id_or_filter_bit_collision(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr("tillwise.llm.frames.ID_FILTER_BITS", filter_bits)
    docs = documents(spark, ["a", "a ", "b", "c", "d", "e"], [1, 2, 1, 4, 6, None])
    assert rows(drop_exact_duplicates(docs)) == [
        (None, "e"),
        (1, "b"),
        (2, "a "),
        (4, "c"),
        (6, "d"),
    ]


def test_misra_gries_respects_error_bound():
    rng = random.Random(2)
    stream = [
        b"%d" % min(rng.randrange(400), rng.randrange(1, 9) ** 3) for _ in range(3000)
    ]
    batches = [
        pa.record_batch({"digest": stream[i : i + 70]}) for i in range(0, 3000, 70)
    ]
    weights = dict(
        zip(*pa.Table.from_batches(misra_gries(batches, 20)).to_pydict().values())
    )
    assert 0 < len(weights) <= 20
    for digest, count in Counter(stream).items():
        assert count - 3000 / 21 <= weights.get(digest, 0) <= count


def test_selects_survivors_only_for_verified_heavy_hitters(spark):
    keys_df = spark.range(300).selectExpr(
        "binary(string(if(id % 3 = 1, -1, id))) digest", "id rank"
    )
    assert rows(find_heavy_hitter_survivors(keys_df, 10)) == [(b"-1", 1, 100)]


def test_removes_heavy_hitter_duplicates_before_shuffle(spark):
    plan = get_physical_plan(
        drop_exact_duplicates(documents(spark, generate_skewed_texts()))
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") < plan.index("Filter (isnull(winner")


@pytest.mark.parametrize("counters", [1, 100])
def test_deduplicates_identical_rows_and_ranks_null_ids_last(spark, counters):
    docs = documents(spark, ["a", "a", "a", "b", "b"], [None, 7, 7, None, None])
    assert rows(find_exact_duplicates(docs, counters).drop("digest")) == sort_records(
        [(None, 7, 3, False), (7, 7, 3, False), (7, 7, 3, True)]
        + [(None, None, 2, False), (None, None, 2, True)]
    )
    assert rows(drop_exact_duplicates(docs, counters)) == [(None, "b"), (7, "a")]


def test_ranks_by_character_length_and_ignores_only_ascii_whitespace(spark):
    docs = documents(spark, ["a b", "a\u00a0b", "a  b", "ab  ", "A b"])
    assert rows(
        find_exact_duplicates(docs).filter(~F.col("kept")), "doc_id", "keep_id"
    ) == [
        (0, 2),
        (3, 2),
    ]


def test_handles_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(documents(spark, ["a", "a ", "b"]))
    assert rows(drop_exact_duplicates(docs)) == rows(docs)[1:]
    assert rows(find_exact_duplicates(docs), "keep_id") == [(1,), (1,), (2,)]
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
