"""Test the Jaccard similarity join and its signatures against an all-pairs reference."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    tokenize_on_whitespace,
    generate_words,
    with_conflicting_columns,
)
from tests.support import rows
from tillwise.llm import partenum, set_tiles
from tillwise.llm.arrays import offsets_of
from tillwise.llm.jaccard_join import (
    _build_signature_rows,
    drop_near_duplicates,
    jaccard_components,
)


def shingles(text, size):
    words = tokenize_on_whitespace(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_components(texts, threshold, size):
    sets = [shingles(text, size) for text in texts]
    min_similarity = Fraction(str(threshold))
    neighbors = [
        [
            j
            for j, b in enumerate(sets)
            if i != j and a and len(a & b) >= min_similarity * len(a | b)
        ]
        for i, a in enumerate(sets)
    ]
    component_ids = {}
    for root in range(len(sets)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return [
        (i, len(sets[i]), component_ids[i], len(neighbors[i])) for i in range(len(sets))
    ]


def generate_near_duplicate_corpus():
    """Generate a shuffled corpus for near-duplicate detection.

    Includes edge cases, exact duplicates, a large near-duplicate cluster, a chain of overlapping
    texts, and texts that share a passage.
    """
    rng = random.Random(3)
    base = generate_words(1, 120)
    passage = generate_words(2, 60)
    near_duplicates = [
        [w if rng.random() > 0.015 else f"{w}{n}" for w in base] for n in range(90)
    ]
    chain = [generate_words(4, 300)[start : start + 60] for start in range(0, 200, 5)]
    with_passage = [generate_words(100 + n, n) + passage for n in range(40)]
    word_lists = [
        *near_duplicates,
        *chain,
        *with_passage,
        *[base[:3]] * 20,
        base[:4],
        base[:5],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *map(" ".join, word_lists),
        "\n".join(base).upper(),
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("threshold", "size", "block_sets"),
    [(0.8, 5, 512), (0.8, 5, 4), (0.5, 2, 16), (1, 3, 16)],
)
def test_components_and_neighbor_counts_match_brute_force(
    spark, threshold, size, block_sets
):
    texts = generate_near_duplicate_corpus()
    components_df = jaccard_components(
        documents(spark, texts), threshold, size, block_sets
    )
    assert rows(components_df) == brute_force_components(texts, threshold, size)


def test_components_match_brute_force_without_broadcasts(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr("tillwise.llm.frames.MAX_BROADCAST_ROWS", -1)
    texts = generate_near_duplicate_corpus()
    assert rows(jaccard_components(documents(spark, texts))) == brute_force_components(
        texts, 0.8, 5
    )


def generate_clusters_with_shared_footer(num_clusters, cluster_size, most_edits):
    """Generate clusters of near-duplicate texts that all end with the same long footer."""
    rng = random.Random(5)
    footer = generate_words(6, 150)
    texts = []
    for cluster_id in range(num_clusters):
        for variant_id in range(cluster_size):
            words = generate_words(200 + cluster_id, 100)
            for position in rng.sample(range(100), rng.randint(1, most_edits)):
                words[position] = f"edit{variant_id}"
            texts.append(" ".join(words + footer))
    return texts


def test_clusters_with_shared_footer_skip_pairwise_set_comparison(spark, monkeypatch):
    tiled_row_counts = []
    copy_to_tiles = set_tiles._copy_to_tiles

    def spy_copy_to_tiles(sets_df):
        tiled_row_counts.append(sets_df.count())
        return copy_to_tiles(sets_df)

    monkeypatch.setattr(set_tiles, "_copy_to_tiles", spy_copy_to_tiles)
    texts = generate_clusters_with_shared_footer(3, 80, most_edits=1)
    components_df = jaccard_components(documents(spark, texts), block_sets=40)
    assert rows(components_df) == brute_force_components(texts, 0.8, 5)
    assert tiled_row_counts == [0]


def test_preserves_edges_between_peripheral_and_core_cluster_members(
    spark, without_broadcasts
):
    texts = generate_clusters_with_shared_footer(3, 60, most_edits=8)
    components_df = jaccard_components(documents(spark, texts), block_sets=30)
    assert rows(components_df) == brute_force_components(texts, 0.8, 5)


@pytest.mark.parametrize("threshold", ["0.3", "0.5", "0.8", "0.95"])
def test_pairs_at_threshold_share_a_signature_across_all_bands(threshold):
    min_similarity = Fraction(threshold)
    rng = np.random.default_rng(0)
    sets = []
    for union_size in [*range(1, 200), *range(200, 3000, 37)] * 4:
        members = rng.integers(0, 2**64, union_size, np.uint64)
        diff_size = int(union_size * (1 - min_similarity))
        left_only_size = rng.choice([0, diff_size // 2, diff_size])
        sets += [
            np.delete(members, slice(left_only_size, diff_size)),
            members[left_only_size:],
        ]
    members = np.concatenate(sets)
    offsets = offsets_of(list(map(len, sets)))
    rarity_filter = partenum.build_rarity_filter(
        members[rng.random(len(members)) < 0.3]
    )
    set_indices, signatures = partenum.compute_signatures(
        members, offsets, min_similarity, rarity_filter
    )
    pair_ids, sides = np.divmod(set_indices, 2)
    left, right = (
        {*zip(pair_ids[sides == side], signatures[sides == side])} for side in (0, 1)
    )
    assert {pair_id for pair_id, _ in left & right} == set(range(len(sets) // 2))


def test_documents_that_only_share_boilerplate_share_no_signature():
    boilerplate = " ".join(generate_words(0, 100))
    unique_bodies = (
        " ".join(f"{doc}-{word}" for word in range(100)) for doc in range(300)
    )
    texts = pa.array([f"{body} {boilerplate}" for body in unique_bodies])
    rarity_filter = partenum.build_rarity_filter(
        partenum.build_shingle_sets(pa.array([boilerplate]), 5)[0]
    )
    _, signatures = partenum.compute_signatures(
        *partenum.build_shingle_sets(texts, 5), Fraction(4, 5), rarity_filter
    )
    assert signatures.min() >= 0 and len(set(signatures)) == len(signatures)


def test_duplicate_sets_emit_signatures_once_per_task(spark):
    def collect_signatures(num_copies):
        text_expr = (
            f"concat('{' '.join(generate_words(7, 400))}', space(int(id % 50))) AS text"
        )
        texts_df = spark.range(num_copies, numPartitions=1).selectExpr(text_expr)
        return rows(
            _build_signature_rows(texts_df, Fraction(4, 5), 5, np.zeros(0, np.int64))
        )

    assert collect_signatures(1000) == collect_signatures(1) != []


def test_similarity_threshold_is_inclusive_and_exact(spark):
    words = [f"w{n}" for n in range(104)]
    texts = [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    assert rows(jaccard_components(documents(spark, texts))) == [
        (0, 100, 0, 1),
        (1, 80, 0, 1),
        (2, 79, 2, 0),
    ]


def test_duplicate_rows_match_and_null_id_rows_are_isolated(spark):
    text = " ".join(generate_words(5, 80))
    docs = documents(
        spark, [text, text, f"{text} more", text, "other"], [3, 3, 8, None, 3]
    )
    assert rows(jaccard_components(docs)) == [
        (None, 76, None, 0),
        (3, 1, 3, 0),
        (3, 76, 3, 2),
        (3, 76, 3, 2),
        (8, 77, 3, 2),
    ]


@pytest.mark.parametrize("few", [1000, -1])
def test_dedup_keeps_one_row_per_component_and_preserves_columns(
    spark, monkeypatch, few
):
    monkeypatch.setattr("tillwise.llm.frames.MAX_BROADCAST_ROWS", few)
    monkeypatch.setattr("tillwise.llm.frames.ID_FILTER_BITS", 151)
    texts = generate_near_duplicate_corpus()
    docs = with_conflicting_columns(documents(spark, texts))
    root_ids = {
        component_id for _, _, component_id, _ in brute_force_components(texts, 0.8, 5)
    }
    assert rows(drop_near_duplicates(docs)) == [
        row for row in rows(docs) if row[0] in root_ids
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert jaccard_components(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(documents(spark, []), 0)
