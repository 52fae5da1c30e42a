"""Verify the exact similarity of candidate sets without emitting pairs or collecting whole groups.

Each cluster of similar sets in a large candidate group (a ``family``) gets a centre, and the sets
within half the maximum distance of it form a ``core``. Jaccard distance satisfies the triangle
inequality, so all sets in a core are linked and need no pairwise comparison. Likewise, a set more
than 1.5 times the maximum distance from the centre links to none of them. Each core is then treated
as a separate family.

For each pair of families, including a family with itself, the sets that share a bucket are
partitioned into blocks of bounded size. A task compares one pair of blocks (a tile) and returns one
row per linked set. Each pair of sets appears in at most one tile, so link counts can be summed.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.arrays import row_indices, run_start_mask, to_ragged_values
from tillwise.llm.frames import broadcast_if_small
from tillwise.operators.joins import join_lookup
from tillwise.storage import materialize

FINGERPRINT = "fingerprint struct<key long, rest long>"

# Target number of sets per block. Sets with over 1,024 shingles count proportionally more.
BLOCK_SETS = 512
_FULL_WEIGHT_SHINGLES = 1024

# Maximum cores per family. The remaining sets are compared in tiles, so the result is unaffected.
MAX_CORES = 32

_MATRIX_CELLS = 1 << 20


def link_similar_sets(
    shingled: DataFrame,
    bucket_members: DataFrame,
    threshold: Fraction,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return each set's ``links`` count and ``local_root`` for every core or tile it is linked in.

    ``shingled`` holds each set's ``fingerprint``, ``key``, ``doc_id``, ``copies``, ``family``,
    ``shingles`` and ``n_shingles``. ``bucket_members`` has one row per ``key`` and ``bucket``.
    Both inputs must be materialized.
    """
    centres = materialize(_compute_centres(shingled, threshold, block_sets))
    cores = materialize(_assign_cores(shingled, centres, threshold))
    candidates = materialize(_build_candidate_pairs(bucket_members, shingled, cores))
    if not cores.isEmpty():
        candidates = materialize(
            _prune_distant_candidates(candidates, shingled, centres, threshold)
        )
    tile_links = (
        shingled.select("fingerprint", "doc_id", "copies", "shingles")
        .join(broadcast_if_small(_assign_blocks(candidates, block_sets)), "fingerprint")
        .transform(_copy_to_tiles)
        .groupBy("low", "high")
        .applyInArrow(
            lambda tile: _compare_tile(tile, threshold),
            f"{FINGERPRINT}, doc_id long, local_root long, links long",
        )
    )
    return tile_links.unionByName(_count_intra_core_links(cores))


def _compute_centres(
    shingled: DataFrame, threshold: Fraction, block_sets: int
) -> DataFrame:
    """Compute the ``centres`` of each multi-block ``family``, using its first block as a sample."""
    large_families = (
        shingled.groupBy("family").agg(_block_count(block_sets)).filter("blocks > 1")
    )
    return (
        join_lookup(
            shingled.select("family", "key", "shingles"), large_families, "family"
        )
        .filter("pmod(key, blocks) = 0")
        .groupBy("family")
        .applyInArrow(
            lambda block: _select_block_centres(block, threshold),
            "family long, centres array<array<long>>",
        )
    )


def _explode_centres(rows: DataFrame) -> DataFrame:
    exploded = rows.selectExpr("*", "posexplode(centres) AS (number, centre)")
    return exploded.withColumn("core", F.xxhash64("family", "number")).drop(
        "centres", "number"
    )


def _is_near_centre(min_similarity: Fraction) -> Column:
    numerator, denominator = min_similarity.as_integer_ratio()
    overlap = F.size(F.array_intersect("shingles", "centre")).cast("long")
    return (
        overlap * (denominator + numerator)
        >= (F.col("n_shingles") + F.size("centre")) * numerator
    )


def _assign_cores(
    shingled: DataFrame, centres: DataFrame, threshold: Fraction
) -> DataFrame:
    """Assign each set that is near one of its family's centres to exactly one ``core``."""
    return (
        _explode_centres(join_lookup(shingled, centres, "family"))
        .filter(_is_near_centre((1 + threshold) / 2))
        .groupBy("fingerprint", "doc_id", "copies")
        .agg(F.min("core").alias("core"))
    )


def _count_intra_core_links(cores: DataFrame) -> DataFrame:
    totals = cores.groupBy("core").agg(
        F.expr("min(doc_id) local_root"), F.expr("sum(copies) rows")
    )
    return join_lookup(cores, totals, "core").selectExpr(
        "fingerprint", "doc_id", "local_root", "rows - copies AS links"
    )


def _build_candidate_pairs(
    bucket_members: DataFrame, shingled: DataFrame, cores: DataFrame
) -> DataFrame:
    """Pair each set with every family (``other``) in its buckets, treating cores as families."""
    assignments = shingled.join(
        cores.select("fingerprint", "core"), "fingerprint", "left"
    ).selectExpr(
        "key", "fingerprint", "n_shingles", "core", "coalesce(core, family) AS family"
    )
    bucketed_sets = materialize(bucket_members.join(assignments, "key"))
    bucket_families = bucketed_sets.groupBy("bucket").agg(
        F.collect_set("family").alias("families")
    )
    return (
        join_lookup(bucketed_sets, bucket_families, "bucket")
        .withColumn("other", F.explode(F.array_except("families", F.array("core"))))
        .select("fingerprint", "n_shingles", F.struct("family", "other").alias("side"))
        .distinct()
    )


def _prune_distant_candidates(
    candidates: DataFrame, shingled: DataFrame, centres: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop set-core pairs where the set is too far from the centre to link to any core member."""
    core_centres = materialize(_explode_centres(centres).select("core", "centre"))
    keyed_candidates = candidates.withColumn("core", F.col("side.other"))
    core_candidates = materialize(
        join_lookup(keyed_candidates, core_centres.select("core"), "core", "left_semi")
    )
    shingle_sets = shingled.select("fingerprint", "shingles")
    with_centres = join_lookup(
        shingle_sets.join(broadcast_if_small(core_candidates), "fingerprint"),
        core_centres,
        "core",
    )
    distant_candidates = with_centres.filter(~_is_near_centre((3 * threshold - 1) / 2))
    return candidates.join(distant_candidates, ["fingerprint", "side"], "left_anti")


def _assign_blocks(candidates: DataFrame, block_sets: int) -> DataFrame:
    """Add the ``blocks`` and ``other_blocks`` counts to each candidate and materialize the result.

    Family pairs with sets on only one side are dropped.
    """
    pair_window = Window.partitionBy(F.sort_array(F.array("side.family", "side.other")))
    # A family paired with itself is compared against its own blocks.
    other_blocks = F.sum("blocks").over(pair_window) - F.expr(
        "if(side.family = side.other, 0, blocks)"
    )
    block_counts = candidates.groupBy("side").agg(_block_count(block_sets))
    paired_counts = block_counts.withColumn("other_blocks", other_blocks).filter(
        "other_blocks > 0"
    )
    return materialize(
        join_lookup(candidates.drop("n_shingles"), paired_counts, "side")
    )


def _copy_to_tiles(seated: DataFrame) -> DataFrame:
    """Replicate each set to every tile of its ``block``, keyed by block ids ``low``, ``high``."""
    return (
        seated.selectExpr("*", "explode(sequence(0, other_blocks - 1)) AS number")
        .withColumn("block", F.expr("xxhash64(side.*, pmod(fingerprint.key, blocks))"))
        .withColumn("facing", F.xxhash64("side.other", "side.family", "number"))
        .withColumns(
            {"low": F.least("block", "facing"), "high": F.greatest("block", "facing")}
        )
        .drop("side", "blocks", "other_blocks", "number", "facing")
    )


def _block_count(block_sets: int) -> Column:
    weight = F.greatest(F.col("n_shingles"), F.lit(_FULL_WEIGHT_SHINGLES))
    return F.ceil(F.sum(weight) / (block_sets * _FULL_WEIGHT_SHINGLES)).alias("blocks")


def _compare_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked set's link count and its component's minimum ``doc_id`` in this tile."""
    tile = tile.sort_by("doc_id")
    left, right = (
        np.flatnonzero(np.equal(tile["block"], tile[key])) for key in ("low", "high")
    )
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[np.ix_(left, right)] = _build_adjacency_matrix(
        tile, left, right, threshold
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)

    link_counts = adjacency @ tile["copies"].to_numpy()
    result_cols = {
        "local_root": tile["doc_id"].take(_label_components(adjacency)),
        "links": link_counts,
    }
    id_cols = {name: tile[name] for name in ("fingerprint", "doc_id")}
    return pa.table(id_cols | result_cols).filter(link_counts > 0)


def _select_block_centres(block: pa.Table, threshold: Fraction) -> pa.Table:
    """Compute centres for a block's largest clusters by majority vote on their shingles.

    A cluster qualifies if its estimated size across the whole family is at least half a block.
    """
    block, all_rows = block.sort_by("key"), np.arange(len(block))
    adjacency = _build_adjacency_matrix(block, all_rows, all_rows, threshold)
    np.fill_diagonal(adjacency, True)
    centres = []
    min_cluster_size = max(2, len(block) / block["blocks"][0].as_py() / 2)
    while len(centres) < MAX_CORES:
        cluster_rows = np.flatnonzero(adjacency[adjacency.sum(1).argmax()])
        if len(cluster_rows) < min_cluster_size:
            break
        cluster_shingles, _ = to_ragged_values(
            block["shingles"].take(cluster_rows).combine_chunks()
        )
        shingles, counts = np.unique(cluster_shingles, return_counts=True)
        centres.append(shingles[2 * counts > len(cluster_rows)])
        adjacency[cluster_rows] = adjacency[:, cluster_rows] = False
    centres_array = pa.array([centres], pa.list_(pa.list_(pa.int64())))
    return pa.table({"family": block["family"][:1], "centres": centres_array})


def _build_adjacency_matrix(
    sets: pa.Table, left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return which pairs of distinct ``left`` and ``right`` rows meet the Jaccard threshold."""
    shingles, offsets = to_ragged_values(sets["shingles"].combine_chunks())
    overlap = _count_intersections(shingles, offsets, left, right)
    sizes = np.diff(offsets)
    union = sizes[left, None] + sizes[right] - overlap
    return overlap * threshold.denominator >= union * threshold.numerator


def _count_intersections(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by distinct sets, multiplying bounded-size indicator matrices."""
    order = np.argsort(shingles)
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = row_indices(offsets)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    width = columns.max(initial=-1) + 1
    step = _MATRIX_CELLS // len(offsets)
    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, width, step):
        chunk = slice(*np.searchsorted(columns, [start, start + step]))
        indicator = np.zeros((len(offsets) - 1, min(step, width - start)), np.float32)
        indicator[rows[chunk], columns[chunk] - start] = 1
        overlap += (indicator[left] @ indicator[right].T).astype(np.int64)
    return overlap


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(1)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]
