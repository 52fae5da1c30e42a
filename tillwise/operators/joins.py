"""A many-to-one lookup join that handles key skew by broadcasting or salting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.text import quoted
from tillwise.storage import materialize

# Number of most frequent keys treated as hot, so that no other key exceeds 0.05% of the rows.
# Hot keys are detected from a sample, which affects partitioning but never the join result.
HOT_KEYS = 2_000
HOT_KEY_SAMPLE = 0.01

# Salt values per shuffle partition, allocated to hot keys in proportion to their row counts.
SALTS_PER_PARTITION = 4

# The broadcast threshold assumes compressed Parquet; the size as text may exceed it by this factor.
TEXT_TO_PARQUET_RATIO = 8


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    num_partitions: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has at most one row per ``key``.

    ``how`` is an inner, left, semi or anti join. The lookup's columns follow those of ``rows``.

    A lookup within the session's broadcast threshold is broadcast. Otherwise the join key of
    ``rows`` is scanned for hot keys and the join uses one salted shuffle. This keeps skewed keys,
    such as a walk-in account, a best seller or a very large file, from overloading one task. The
    shuffle uses ``num_partitions`` if given, or else Spark chooses based on its compressed size.
    """
    can_broadcast = _estimated_bytes(lookup) <= _broadcast_limit(lookup)
    if not can_broadcast:
        # Spark often greatly overestimates aggregates and joins, so measure before falling back.
        lookup = materialize(lookup)
        can_broadcast = _fits_broadcast(lookup)
    if can_broadcast:
        joined_df = rows.join(F.broadcast(lookup), key, how)
    else:
        joined_df = _salted_join(rows, lookup, key, how, num_partitions)
    lookup_cols = [name for name in joined_df.columns if name not in rows.columns]
    return joined_df.selectExpr(*map(quoted, rows.columns + lookup_cols))


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize and measure a lookup once for reuse, adding a broadcast hint if it fits."""
    materialized_df = materialize(lookup)
    return (
        F.broadcast(materialized_df)
        if _fits_broadcast(materialized_df)
        else materialized_df
    )


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Join with hot keys salted by input partition id and their lookup rows replicated per salt."""
    hot_keys = F.broadcast(_find_hot_keys(rows, key))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        salted_df = df.join(hot_keys, F.col(key).eqNullSafe(F.col("_hot_key")), "left")
        salted_df = salted_df.withColumn("_salt", F.expr(salt_expr)).drop(
            "_hot_key", "_salts"
        )
        return (
            salted_df.repartition(num_partitions, key, "_salt")
            if num_partitions
            else salted_df
        )

    salted_rows = add_salt(rows, "spark_partition_id() % coalesce(_salts, 1)")
    replicated_lookup = add_salt(
        lookup, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    return salted_rows.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return up to ``HOT_KEYS`` keys with salt counts, materialized so both join sides agree."""
    total_salts = SALTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sampled_keys = rows.select(F.col(key).alias("_hot_key")).sample(
        HOT_KEY_SAMPLE, seed=0
    )
    top_keys = (
        sampled_keys.groupBy("_hot_key")
        .count()
        .orderBy(F.desc("count"))
        .limit(HOT_KEYS)
    )
    return materialize(
        top_keys.agg(
            F.sum("count").alias("total"), F.collect_list(F.struct("*")).alias("keys")
        )
        .select("total", F.inline("keys"))
        .selectExpr("_hot_key", f"int(ceil({total_salts} * count / total)) AS _salts")
    )


def _fits_broadcast(materialized_df: DataFrame) -> bool:
    """Return whether a materialized table can be broadcast; scan it only if its file size fits."""
    max_bytes = _broadcast_limit(materialized_df) * TEXT_TO_PARQUET_RATIO
    return (
        _estimated_bytes(materialized_df) <= max_bytes
        and _measured_bytes(materialized_df) <= max_bytes
    )


def _broadcast_limit(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark uses to decide whether to broadcast."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _measured_bytes(df: DataFrame) -> int:
    """Return the uncompressed size of ``df``, measured conservatively as its JSON byte length."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
