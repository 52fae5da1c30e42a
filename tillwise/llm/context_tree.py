"""Byte-level context-tree weighting, implemented with Spark aggregations and joins.

A byte is predicted as eight binary decisions. Each decision has its own tree, whose nodes at depth
d represent the d preceding bytes. A node computes the Krichevsky-Trofimov (KT) estimate from its
zero and one counts, and averages it with the product of its children's probabilities. The root is
thus a Bayesian mixture of all prunings of the tree (Willems, Shtarkov and Tjalkens, "The
Context-Tree Weighting Method: Basic Properties", 1995).

The weights depend only on counts, not on the order of the text, so the tree is built level by level
from n-gram counts and is never pruned or collected. An n-gram is encoded as an integer whose lowest
byte is the prediction target and whose higher bytes are the context, most recent first.
"""

from collections.abc import Sequence
from math import log, pi, prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.storage import materialize

# An n-gram at this depth takes seven bytes, so it never sets the sign bit of a long.
MAX_DEPTH = 6

# Up to this depth, a level has at most 256 * 255 nodes and is small enough to broadcast.
_SHALLOW_DEPTH = 1


def build_context_tree(gram_counts: DataFrame, depth: int) -> tuple[DataFrame, ...]:
    """Build one materialized node table per depth, root first, from ``key`` and ``count`` rows.

    Each node has ``zeros`` and ``ones`` counts, ``evidence`` (the natural log of its weighted
    probability) and ``weight`` (the share of that probability from its own KT estimate).
    """
    children = _explode_gram_bits(gram_counts).selectExpr(
        "path AS node",
        "count * (1 - bit) AS zeros",
        "count * bit AS ones",
        "0D AS evidence",
    )
    log_kt = F.col("own")
    log_split = F.col("evidence")
    levels = []
    leaf_cols = {"evidence": log_kt, "weight": F.lit(1.0)}
    internal_cols = {
        "evidence": F.greatest(log_kt, log_split)
        + F.log1p(F.exp(-F.abs(log_kt - log_split)))
        - log(2),
        "weight": 1 / (1 + F.exp(log_split - log_kt)),
    }
    for level in range(depth, -1, -1):
        sums = [F.sum(name).alias(name) for name in ("zeros", "ones", "evidence")]
        nodes = children.groupBy(_ancestor("node", level).alias("node")).agg(*sums)
        estimated = nodes.withColumn("own", _log_kt(F.col("zeros"), F.col("ones")))
        children = materialize(
            estimated.withColumns(leaf_cols if level == depth else internal_cols).drop(
                "own"
            )
        )
        levels.insert(0, children)
    return tuple(levels)


def gram_log_probabilities(grams: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """For each distinct ``key``, compute the base-10 ``log_p`` of its last byte given its context."""
    bit_probs = _explode_gram_bits(grams.select("key")).withColumn("p", F.lit(0.5))
    kt_estimate = F.expr("(if(bit = 1, ones, zeros) + 0.5D) / (zeros + ones + 1)")
    weighted_prob = F.col("weight") * kt_estimate + (1 - F.col("weight")) * F.col("p")
    for level, nodes in reversed(list(enumerate(levels))):
        nodes = F.broadcast(nodes) if level <= _SHALLOW_DEPTH else nodes
        joined = bit_probs.join(
            nodes, _ancestor("path", level) == F.col("node"), "left"
        )
        bit_probs = joined.select(
            "key", "path", "bit", F.coalesce(weighted_prob, "p").alias("p")
        )
    return bit_probs.groupBy("key").agg(F.sum(F.log10("p")).alias("log_p"))


def _explode_gram_bits(grams: DataFrame) -> DataFrame:
    """Explode each n-gram into eight rows of ``bit`` and ``path`` (context plus preceding bits)."""
    return grams.withColumn(
        "later", F.explode(F.sequence(F.lit(0), F.lit(7)))
    ).selectExpr(
        "*",
        "key & ~255 | shiftright(key & 255 | 256, later + 1) AS path",
        "shiftright(key, later) & 1 AS bit",
    )


def _ancestor(path_col: str, level: int) -> Column:
    return F.col(path_col).bitwiseAND(256 ** (level + 1) - 1)


def _log_kt(zeros: Column, ones: Column) -> Column:
    """Return the log probability of a bit sequence under the Krichevsky-Trofimov estimator."""
    log_denominator = _log_gamma(zeros + ones + 1.0)
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - log_denominator - log(pi)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma using Stirling's series at ``x + 8``, where the error is below 1e-9."""
    z = x + 8
    series = (1 / 12 - (1 / 360 - 1 / 1260 / (z * z)) / (z * z)) / z
    rising_factorial = prod((x + i for i in range(1, 8)), start=x)
    return (z - 0.5) * F.log(z) - z + log(2 * pi) / 2 + series - F.log(rising_factorial)
