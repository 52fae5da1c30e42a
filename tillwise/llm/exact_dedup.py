"""Exact deduplication that avoids skew by keeping very frequent texts out of the shuffle.

Texts are duplicates if they are identical after removing all ASCII whitespace. The survivor of each
group is the row with the most characters, with ties broken by the lowest ``doc_id``.

Misra-Gries summaries identify candidate heavy-hitter digests. An exact aggregation verifies the
candidates and selects their survivors, which are broadcast so that their duplicates are resolved
map-side. Only the remaining rows are shuffled, where no digest accounts for more than
1 / ``num_counters`` of all input rows. Digests are shuffled first, so unique texts need not be.

Null text is treated as empty, so null, empty and blank texts form one group. Texts are hashed in
full, regardless of length. A null ``doc_id`` sorts last. Exactly one row per group is kept, even
among identical rows. Empty input produces an empty result.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.frames import most_frequent, split_by_ids
from tillwise.storage import materialize

MISRA_GRIES_COUNTERS = 10_000


def find_exact_duplicates(
    docs: DataFrame, num_counters: int = MISRA_GRIES_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and a binary ``digest`` per input row.

    Other input columns are ignored.
    """
    keys = _materialize_dedup_keys(docs)
    return _resolve_duplicates(keys, find_heavy_hitter_survivors(keys, num_counters))


def drop_exact_duplicates(
    docs: DataFrame, num_counters: int = MISRA_GRIES_COUNTERS
) -> DataFrame:
    """Keep one row per group of duplicate texts, with all columns unchanged."""
    keys = _materialize_dedup_keys(docs)
    survivors = find_heavy_hitter_survivors(keys, num_counters)
    candidate_docs, unique_docs = split_by_ids(
        docs, _resolve_duplicates(keys, survivors).filter("group_size > 1")
    )
    survivor_ranks = survivors.select(
        "digest", F.col("winner").dropFields("serial").alias("winner")
    )
    return unique_docs.union(
        candidate_docs.select(*_digest_and_rank(), F.struct("*").alias("row"))
        .join(F.broadcast(survivor_ranks), "digest", "left")
        .filter(~_is_known_duplicate())
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("digest").orderBy("rank"))
        )
        .filter("place = 1")
        .select("row.*")
    )


def find_heavy_hitter_survivors(keys: DataFrame, num_counters: int) -> DataFrame:
    """Return the ``winner`` and ``group_size`` of each heavy-hitter digest.

    A heavy hitter is a duplicated digest that covers more than 1 / ``num_counters`` of the rows.
    Summing the per-task summaries and keeping the largest counters is itself a Misra-Gries merge
    (Agarwal et al., "Mergeable Summaries", 2012), so no heavy hitter is missed.
    """
    summaries = keys.select("digest").mapInArrow(
        lambda batches: misra_gries(batches, num_counters), "digest binary, weight long"
    )
    merged = materialize(
        summaries.groupBy("digest").agg(F.sum("weight").alias("count"))
    )
    candidates = most_frequent(merged, num_counters)
    return materialize(
        keys.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("rank").alias("winner"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > max(1, keys.count() // num_counters))
    )


def misra_gries(
    batches: Iterable[pa.RecordBatch], num_counters: int
) -> Iterator[pa.RecordBatch]:
    """Summarise n digests in k = ``num_counters`` weights, each undercounting by at most n / (k + 1)."""
    summary = []
    for batch in batches:
        weighted_batch = batch.append_column(
            "weight", pa.array(np.ones(len(batch), np.int64))
        )
        merged = pa.Table.from_batches([*summary, weighted_batch])
        sums = merged.group_by("digest", use_threads=False).aggregate(
            [("weight", "sum")]
        )
        weights = sums["weight_sum"].to_numpy()
        if len(weights) > num_counters:
            weights = (
                weights - np.partition(weights, -num_counters - 1)[-num_counters - 1]
            )
        reduced = pa.table([sums["digest"], weights], schema=weighted_batch.schema)
        summary = reduced.filter(pc.greater(reduced["weight"], 0)).to_batches()
    yield from summary


def _materialize_dedup_keys(docs: DataFrame) -> DataFrame:
    """Materialize digests and ranks. A unique id breaks ties, so identical rows have one survivor."""
    rank = F.col("rank").withField("serial", F.monotonically_increasing_id())
    return materialize(docs.select(*_digest_and_rank()).withColumn("rank", rank))


def _resolve_duplicates(keys: DataFrame, survivors: DataFrame) -> DataFrame:
    """Resolve heavy-hitter duplicates map-side, and all other rows after a shuffle."""
    joined = keys.join(F.broadcast(survivors), "digest", "left")
    known_duplicates = joined.filter(_is_known_duplicate()).withColumn(
        "kept", F.lit(False)
    )
    digest_window = Window.partitionBy("digest").orderBy("rank")
    unbounded_window = digest_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shuffled = joined.filter(~_is_known_duplicate()).withColumns(
        {
            "winner": F.first("rank").over(digest_window),
            "group_size": F.coalesce("group_size", F.count("*").over(unbounded_window)),
            "kept": F.row_number().over(digest_window) == 1,
        }
    )
    return known_duplicates.unionByName(shuffled).select(
        "rank.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        "kept",
        "digest",
    )


def _digest_and_rank() -> tuple[Column, Column]:
    """Return the SHA-256 of the text without whitespace, and a key that sorts the survivor first."""
    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.unhex(F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""), 256))
    rank = F.struct(
        (-F.length(text)).alias("shortness"),
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
    )
    return digest.alias("digest"), rank.alias("rank")


def _is_known_duplicate() -> Column:
    return F.col("winner").isNotNull() & (F.col("rank") != F.col("winner"))
