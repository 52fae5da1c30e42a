"""Market basket analysis: find products bought together more often than expected by chance.

A basket is the line items that share a file, customer and timestamp. The pair count is quadratic
in basket size, and a walk-in account can have a very large basket. One shuffle therefore collects
each basket's products. Small baskets are paired directly, and the rest are optimized as follows:

- Products below the minimum support cannot be in a frequent pair, so they are pruned first.
- A pair in n baskets also occurs outside the n - 1 largest baskets of both its products. These
  large baskets are deferred: they generate no candidate pairs and are only probed for existing ones.
- The rest of each basket is split into chunks, and each pair of chunks is processed independently.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.amounts import sum_or_zero
from tillwise.operators.cleaning import drop_null_keys
from tillwise.operators.joins import HOT_KEY_SAMPLE, join_lookup
from tillwise.storage import materialize

MIN_BASKETS = 5

# Up to this size a basket has under eight pairs per product, so pairing is cheaper than pruning.
SMALL_BASKET_MAX_PRODUCTS = 16

# Baskets with more products than this are treated as large.
PRODUCTS_PER_CHUNK = 200

# The most selective column comes first, so it resolves most sort comparisons.
_BASKET_KEY_COLUMNS = ["transaction_date", "customer_id", "file_id"]
_PAIR_COLUMNS = ["product_a", "product_b"]


def products_bought_together(
    tx: DataFrame,
    min_baskets: int = MIN_BASKETS,
    chunk_products: int = PRODUCTS_PER_CHUNK,
) -> DataFrame:
    """Return exact count, support, confidence and lift for pairs in ``min_baskets`` or more baskets."""
    valid_tx = drop_null_keys(tx, ["customer_id", "product_id", "transaction_date"])
    lines = materialize(valid_tx.select(*_BASKET_KEY_COLUMNS, "product_id")).select(
        "*", _basket_key()
    )
    oversized_baskets = materialize(_find_oversized_baskets(lines, chunk_products))
    baskets = materialize(
        _aggregate_basket_products(
            lines, oversized_baskets, min(SMALL_BASKET_MAX_PRODUCTS, chunk_products)
        )
    )
    items = baskets.select("*", F.posexplode("products").alias("place", "product_id"))

    # Count each unsplit basket once, at its first product.
    first_item_count = F.expr("count_if(is_whole AND place = 0) AS first_in")
    product_counts = materialize(
        items.groupBy("product_id").agg(F.count("*").alias("count"), first_item_count)
    )
    partial_counts = product_counts.select("first_in").union(
        oversized_baskets.select(F.lit(1))
    )
    total_baskets = float(partial_counts.agg(sum_or_zero("first_in")).first()[0])
    frequent_products = product_counts.filter(F.col("count") >= min_baskets).drop(
        "first_in"
    )

    remaining_items = items.filter("NOT is_small").select("basket", "product_id")
    frequent_items = materialize(
        join_lookup(
            materialize(remaining_items), frequent_products, "product_id", "left_semi"
        )
    )
    pairs = _find_frequent_pairs(
        baskets.filter("is_small"), frequent_items, min_baskets, chunk_products
    )
    return _with_product_basket_counts(materialize(pairs), frequent_products).select(
        *_PAIR_COLUMNS,
        "basket_count",
        (F.col("basket_count") / total_baskets).alias("support"),
        F.expr("basket_count / with_a AS confidence_a_to_b"),
        F.expr("basket_count / with_b AS confidence_b_to_a"),
        (
            F.col("basket_count") * total_baskets / F.expr("double(with_a) * with_b")
        ).alias("lift"),
    )


def _basket_key() -> Column:
    return F.struct(*_BASKET_KEY_COLUMNS).alias("basket")


def _find_oversized_baskets(lines: DataFrame, chunk_products: int) -> DataFrame:
    """Return baskets estimated to be too large for one array, with the number of ``parts`` for each.

    Sizes are estimated from a sample. This only affects how lines are grouped; none are dropped.
    """
    num_parts = F.ceil(F.count("*") / HOT_KEY_SAMPLE / chunk_products).alias("parts")
    return (
        lines.sample(HOT_KEY_SAMPLE, seed=0)
        .groupBy("basket")
        .agg(num_parts)
        .filter("parts > 1")
    )


def _aggregate_basket_products(
    lines: DataFrame, oversized_baskets: DataFrame, max_small_size: int
) -> DataFrame:
    """Collect the distinct ``products`` of each basket, or of each part of an oversized basket."""
    is_unsplit = F.col("part").isNull()
    is_small = is_unsplit & (F.array_size("products") <= max_small_size)
    return (
        join_lookup(lines, oversized_baskets, "basket", "left")
        .groupBy(
            *_BASKET_KEY_COLUMNS, F.expr("pmod(xxhash64(product_id), parts) AS part")
        )
        .agg(F.collect_set("product_id").alias("products"))
        .select(
            _basket_key(),
            "products",
            is_unsplit.alias("is_whole"),
            is_small.alias("is_small"),
        )
    )


def _with_product_basket_counts(
    pairs: DataFrame, product_counts: DataFrame
) -> DataFrame:
    """Add each product's basket count as ``with_a`` and ``with_b``, using a single lookup join."""
    exploded_pairs = pairs.withColumn("product_id", F.explode(F.array(*_PAIR_COLUMNS)))
    return (
        join_lookup(exploded_pairs, product_counts, "product_id")
        .groupBy(*pairs.columns)
        .agg(
            F.min_by("count", "product_id").alias("with_a"),
            F.max_by("count", "product_id").alias("with_b"),
        )
    )


def _find_frequent_pairs(
    small_baskets: DataFrame, items: DataFrame, min_baskets: int, chunk_products: int
) -> DataFrame:
    """Count the frequent pairs across ``small_baskets`` and the ``items`` of all other baskets."""
    basket_sizes = (
        items.groupBy("basket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    items = materialize(join_lookup(items, basket_sizes, "basket"))
    large_basket_items = items.filter(F.col("size") > chunk_products)
    size_window = Window.partitionBy("product_id").orderBy(F.desc("size"), "basket")
    ranked = large_basket_items.withColumn("rank", F.row_number().over(size_window))
    deferred = materialize(ranked.filter(F.col("rank") < min_baskets))

    if deferred.isEmpty():
        counts = _count_pairs(small_baskets, items, chunk_products)
    else:
        candidate_items = items.join(deferred, ["basket", "product_id"], "left_anti")
        candidate_pairs = materialize(
            _count_pairs(small_baskets, candidate_items, chunk_products)
        )
        partial_counts = candidate_pairs.unionByName(
            _find_deferred_cooccurrences(candidate_pairs, deferred, large_basket_items)
        )
        counts = partial_counts.groupBy(*_PAIR_COLUMNS).agg(
            F.sum("basket_count").alias("basket_count")
        )
    return counts.filter(F.col("basket_count") >= min_baskets)


def _count_pairs(
    small_baskets: DataFrame, items: DataFrame, chunk_products: int
) -> DataFrame:
    chunks = (
        items.withColumn("chunks", F.ceil(F.col("size") / chunk_products))
        .groupBy(
            "basket", "chunks", F.expr("pmod(xxhash64(product_id), chunks) AS own")
        )
        .agg(F.collect_list("product_id").alias("products"))
        .selectExpr(
            "basket", "own", "explode(sequence(0, chunks - 1)) AS other", "products"
        )
    )
    join_keys = ["basket", "own", "other"]
    right_chunks = chunks.toDF("basket", "other", "own", "partners")
    # Small arrays explode into many pairs, so Spark must not size the partitions by input bytes.
    num_partitions = int(
        small_baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    small_baskets = small_baskets.filter(F.array_size("products") > 1).repartition(
        num_partitions, "basket"
    )
    return (
        chunks.repartition(num_partitions, *join_keys)
        .join(right_chunks.repartition(num_partitions, *join_keys), join_keys)
        .select("products", "partners")
        .union(small_baskets.select("products", "products"))
        .selectExpr("explode(products) AS product_a", "partners")
        .selectExpr("product_a", "explode(partners) AS product_b")
        .filter("product_a < product_b")
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("basket_count"))
    )


def _find_deferred_cooccurrences(
    pairs: DataFrame, deferred: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Return a row per candidate pair and basket that has both products but was deferred for either."""
    baskets_by_product = deferred.groupBy("product_id").agg(F.collect_list("basket"))
    for product_col, baskets_col in zip(_PAIR_COLUMNS, ("of_a", "of_b")):
        pairs = join_lookup(
            pairs,
            baskets_by_product.toDF(product_col, baskets_col),
            product_col,
            "left",
        )
    deferred_baskets = F.coalesce(F.array_union("of_a", "of_b"), "of_a", "of_b")
    probes = pairs.select(*_PAIR_COLUMNS, F.explode(deferred_baskets).alias("basket"))
    for product_col in _PAIR_COLUMNS:
        basket_products = large_basket_items.select(
            "basket", F.col("product_id").alias(product_col)
        )
        probes = probes.join(basket_products, ["basket", product_col], "left_semi")
    return probes.select(*_PAIR_COLUMNS, F.lit(1).alias("basket_count"))
