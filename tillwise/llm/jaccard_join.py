"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Text is split on ASCII whitespace, with A to Z lowercased. A document's set holds its distinct
shingles, or its whole word sequence if that is shorter than a shingle.

1. Deduplicate identical sets by fingerprint, and collect the frequent shingles.
2. Bucket the sets by PartEnum signature. Every similar pair shares at least one bucket.
3. Group the candidate sets into families around the largest buckets.
4. Verify the candidate pairs exactly with ``set_tiles``, in tasks of bounded size.
5. Merge the connected components from those tasks by star contraction.

The cost is linear, except for clusters whose similarities are close to the threshold, which need
pairwise comparison. Texts are scanned three times. If step 3 finds too many sets to broadcast
their ids, a bitmap of those ids prefilters the texts before the shuffle.

Null, empty and blank texts have empty sets and match nothing. Long texts are not truncated, and
the threshold is inclusive. Duplicate rows count as copies of each other. Rows that share an id can
connect components through it. A row with a null id matches nothing and has no component. Other
columns are ignored.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm import partenum
from tillwise.llm.arrays import (
    list_array,
    offsets_of,
    row_sums,
    run_start_mask,
    struct_array,
    iter_text_blocks,
)
from tillwise.llm.frames import (
    select_id_and_text,
    is_broadcastable,
    most_frequent,
    split_by_ids,
)
from tillwise.llm.set_tiles import BLOCK_SETS, FINGERPRINT, link_similar_sets
from tillwise.operators.components import find_component_roots
from tillwise.operators.joins import join_lookup
from tillwise.storage import materialize

JACCARD_THRESHOLD = 0.8
SHINGLE_WORDS = 5

# Cap on the shingles treated as frequent. They affect signature selection, not the result.
MAX_FREQUENT_SHINGLES = 4_000_000

# Computing signatures takes about 50 bytes of memory per byte of text, so it uses smaller blocks.
_SIGNATURE_BLOCK_BYTES = 256 << 10

# Each task clears its cache of already processed sets once it exceeds this size.
_MAX_SEEN_SETS = 1 << 18

Batches = Iterable[pa.RecordBatch]


def jaccard_components(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Two rows are linked if their similarity is at least ``threshold``. The component id is the
    lowest ``doc_id`` in the row's connected component. Empty input gives an empty result.
    """
    if not 0 < threshold <= 1 or min(shingle_words, block_sets) < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and both sizes positive"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    texts = select_id_and_text(docs)
    profiles = materialize(_profile_shingle_sets(texts, shingle_words))
    distinct_sets = materialize(
        profiles.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    signatures = _build_signature_rows(
        texts, ratio, shingle_words, _collect_frequent_shingles(profiles)
    )
    members = _find_bucket_members(signatures)
    candidates = materialize(
        distinct_sets.join(
            _assign_bucket_families(members), F.expr("fingerprint.key = key")
        )
    )
    shingled = materialize(_with_shingles(texts, candidates, shingle_words))
    linked = materialize(link_similar_sets(shingled, members, ratio, block_sets))
    set_components = (
        distinct_sets.join(
            linked.groupBy("fingerprint").sum("links"), "fingerprint", "left"
        )
        .join(
            find_component_roots(linked, "doc_id", "local_root"),
            F.expr("doc_id = node"),
            "left",
        )
        .selectExpr(
            "fingerprint",
            "coalesce(root, doc_id) AS root",
            "copies - 1 + coalesce(`sum(links)`, 0) AS links",
        )
    )
    return join_lookup(
        profiles.drop("repeated"), set_components, "fingerprint", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "coalesce(links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the document with the lowest id in each component, with all columns unchanged.

    Rows that share an id are kept or dropped together. Rows with a null id or no words are kept.
    """
    components = jaccard_components(docs, threshold, shingle_words)
    duplicate_ids = materialize(
        components.filter("doc_id != component_id").select("doc_id")
    )
    if is_broadcastable(duplicate_ids):
        return docs.join(
            F.broadcast(duplicate_ids),
            docs["doc_id"] == duplicate_ids["doc_id"],
            "left_anti",
        )
    candidates, unmatched = split_by_ids(docs, duplicate_ids)
    return unmatched.union(
        candidates.join(
            duplicate_ids, candidates["doc_id"] == duplicate_ids["doc_id"], "left_anti"
        )
    )


def _profile_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's set size, fingerprint, and shingles seen for the third time in its block."""

    def profile_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingles, offsets = partenum.build_shingle_sets(
                block["text"], shingle_words
            )
            sizes = np.diff(offsets)
            order = np.argsort(shingles)
            is_run_start = run_start_mask(shingles[order])
            is_third_occurrence = np.zeros(len(shingles), bool)
            is_third_occurrence[order[2:]] = (
                is_run_start[:-2] & ~is_run_start[1:-1] & ~is_run_start[2:]
            )
            key, rest = partenum.compute_fingerprints(shingles, offsets).T
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_shingles": sizes,
                    "fingerprint": struct_array(key=key, rest=rest),
                    "repeated": list_array(
                        shingles[is_third_occurrence].view(np.int64),
                        offsets_of(row_sums(is_third_occurrence, offsets)),
                    ),
                }
            )

    schema = f"doc_id long, n_shingles long, {FINGERPRINT}, repeated array<long>"
    fingerprint_or_null = F.expr(
        "if(n_shingles > 0 AND doc_id IS NOT NULL, fingerprint, NULL)"
    )
    return texts.mapInArrow(profile_batches, schema).withColumn(
        "fingerprint", fingerprint_or_null
    )


def _collect_frequent_shingles(profiles: DataFrame) -> np.ndarray:
    counts = (
        profiles.select(F.explode("repeated").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    top_shingles = most_frequent(materialize(counts), MAX_FREQUENT_SHINGLES)
    return top_shingles.select("shingle").toArrow()["shingle"].to_numpy()


def _build_signature_rows(
    texts: DataFrame,
    threshold: Fraction,
    shingle_words: int,
    frequent_shingles: np.ndarray,
) -> DataFrame:
    """Return a row per ``signature`` of each set, with the ``key`` half of the set's fingerprint.

    Each task skips sets it has already processed, so duplicates do not skew their signatures.
    """
    rarity_filter = partenum.build_rarity_filter(frequent_shingles)

    def generate_signatures(batches: Batches) -> Iterator[pa.RecordBatch]:
        seen_keys = set()
        for block in iter_text_blocks(batches, _SIGNATURE_BLOCK_BYTES):
            shingles, offsets = partenum.build_shingle_sets(
                block["text"].unique(), shingle_words
            )
            rows, signatures = partenum.compute_signatures(
                shingles, offsets, threshold, rarity_filter
            )
            keys = partenum.compute_fingerprints(shingles, offsets)[:, 0]
            new_rows_by_key = {
                key: row
                for row, key in enumerate(keys.tolist())
                if key not in seen_keys
            }
            is_new = np.isin(rows, list(new_rows_by_key.values()))
            yield pa.record_batch(
                {"signature": signatures[is_new], "key": keys[rows[is_new]]}
            )
            if len(seen_keys) > _MAX_SEEN_SETS:
                seen_keys.clear()
            seen_keys.update(new_rows_by_key)

    return texts.select("text").mapInArrow(
        generate_signatures, "signature long, key long"
    )


def _find_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return ``bucket``, ``size`` and set ``key`` for each member of a bucket with multiple sets.

    Nearly all signatures belong to a single set and are filtered out. Signatures shared by the
    same sets merge into one bucket. Negative signatures can be shared by any number of sets, so
    their window is also partitioned by key to avoid skew.
    """
    signature_window = Window.partitionBy(
        "signature", F.expr("if(signature < 0, key, 0)")
    )
    min_key, max_key, key_xor = (
        agg("key").over(signature_window) for agg in (F.min, F.max, F.bit_xor)
    )
    members = materialize(
        signatures.withColumns(
            {"lowest": min_key, "highest": max_key, "mixed": key_xor}
        )
        .filter("signature < 0 OR lowest < highest")
        .selectExpr(
            "if(signature < 0, signature, xxhash64(lowest, highest, mixed)) bucket",
            "key",
        )
        .distinct()
    )
    bucket_sizes = (
        members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return materialize(join_lookup(members, bucket_sizes, "bucket"))


def _assign_bucket_families(members: DataFrame) -> DataFrame:
    """Assign each set a ``family``: the largest bucket of any member of its own largest bucket."""
    largest_buckets = materialize(
        members.groupBy("key").agg(F.expr("max(struct(size, bucket)) AS own"))
    )
    families = (
        members.join(largest_buckets, "key")
        .groupBy("bucket")
        .agg(F.expr("max(own).bucket AS family"))
    )
    return join_lookup(
        largest_buckets.select("key", "own.bucket"), families, "bucket"
    ).drop("bucket")


def _with_shingles(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Add ``shingles`` to each candidate set, computed from its representative document.

    Extra rows joined through a duplicate id are dropped, whether or not their text is the same.
    """

    def add_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingles, offsets = partenum.build_shingle_sets(
                block["text"], shingle_words
            )
            shingle_sets = list_array(shingles.view(np.int64), offsets)
            shingled = block.drop_columns("text").append_column(
                "shingles", shingle_sets
            )
            yield shingled.filter(
                partenum.compute_fingerprints(shingles, offsets)[:, 0] == block["key"]
            )

    if is_broadcastable(candidates):
        candidate_texts = texts.join(F.broadcast(candidates), "doc_id")
    else:
        candidate_texts = split_by_ids(texts, candidates)[0].join(candidates, "doc_id")
    schema = (
        candidate_texts.drop("text")
        .withColumn("shingles", F.lit(None).cast("array<long>"))
        .schema
    )
    return candidate_texts.mapInArrow(add_shingles, schema).dropDuplicates(
        ["fingerprint"]
    )
