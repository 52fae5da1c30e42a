"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.arrays import BLOCK_BYTES
from tillwise.storage import join_path, materialize

# Assumes a few numeric columns per row, so the broadcast hash table takes tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

# Maximum size of the id bitmap filter (32 MB). The number is prime so that evenly spaced ids spread
# over all bits. The page size is fixed by Spark's bitmap functions.
ID_FILTER_BITS = (1 << 28) - 57
_PAGE_BITS = 1 << 15


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few text blocks, unless the session already sets a batch size.

    The JVM and the Python workers retain several times their largest batch in off-heap memory.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, 2 * BLOCK_BYTES)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a directory on any filesystem that Spark supports."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, coercing text to valid UTF-8 and null text to empty."""
    text = F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"))


def deterministic_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by a hash of their values, regardless of row order.

    A first pass estimates the distinct count, then a hash threshold prefilters the input to about
    twice ``max_rows``.
    """
    hash_fraction = F.pmod(F.xxhash64(*df.columns), F.lit(1 << 52)) / (1 << 52)
    (distinct_count,) = df.agg(F.approx_count_distinct(hash_fraction)).first()
    candidates = df.filter(
        hash_fraction * distinct_count < 2 * max_rows + 100
    ).distinct()
    return candidates.orderBy(hash_fraction, *df.columns).limit(max_rows)


def most_frequent(counts: DataFrame, max_rows: int) -> DataFrame:
    """Return the top ``max_rows`` rows by ``count``, excluding ties that straddle the cutoff.

    The threshold comes from a histogram of the materialized table, which avoids moving its rows
    to a single partition.
    """
    histogram = counts.groupBy("count").agg(F.count("*").alias("rows"))
    top_bins = histogram.orderBy(F.desc("count")).limit(max_rows + 1).toArrow()
    excluded_counts = top_bins["count"].filter(
        top_bins["rows"].to_numpy().cumsum() > max_rows
    )
    return counts.filter(
        F.col("count") > (excluded_counts[0].as_py() if len(excluded_counts) else 0)
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized table of narrow rows is small enough to broadcast."""
    return df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of narrow rows if its row count allows.

    Broadcasting avoids shuffling document text. Larger tables fall back to a shuffle join.
    """
    return F.broadcast(df) if is_broadcastable(df) else df


def split_by_ids(docs: DataFrame, ids_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches and definite non-matches on ``doc_id`` in ``ids_df``.

    A broadcast bitmap filter avoids shuffling text, and only the possible matches need an exact
    join. The filter is exact within a range of ``ID_FILTER_BITS`` consecutive ids; beyond that,
    false positives increase as it fills up. Rows with a null id count as possible matches. All
    columns are unchanged.
    """
    bit_index = f"pmod(bigint(doc_id), {ID_FILTER_BITS})"
    address_exprs = (
        f"{bit_index} DIV {_PAGE_BITS} AS page",
        f"{bit_index} % {_PAGE_BITS} AS bit",
    )
    bits = ids_df.filter("doc_id IS NOT NULL").selectExpr(*address_exprs)
    pages = materialize(
        bits.groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    )
    joined = docs.selectExpr("struct(*) AS row", *address_exprs).join(
        F.broadcast(pages), "page", "left"
    )
    byte_expr = "int(conv(hex(substring(bitmap, int(bit DIV 8) + 1, 1)), 16, 10))"
    is_candidate = F.expr(f"bit IS NULL OR getbit({byte_expr}, int(bit % 8)) <=> 1")
    return joined.filter(is_candidate).select("row.*"), joined.filter(
        ~is_candidate
    ).select("row.*")
