"""Product category suggestions based on product name tokens.

The model is a table of token counts per category. Counts make leave-one-out scoring cheap: each
product's own label is subtracted, so its suggestion depends only on the other products. The
suggestions can therefore flag miscategorized products as well as fill in missing categories.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.text import ascii_lower
from tillwise.operators.dimensions import get_current_rows
from tillwise.operators.feeds import PRODUCT_DEFAULTS
from tillwise.operators.joins import join_lookup
from tillwise.storage import materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Sentinel token added to every name. It provides the fallback when no other token is known.
_ANY_NAME = ""

# Scale votes to integers so that their sum is deterministic regardless of summation order.
_VOTE_SCALE = 10**12


def suggest_categories(products: DataFrame) -> DataFrame:
    """Return the current and suggested category of each product with a non-placeholder name.

    Each token votes for its most frequent category. Votes are weighted by the square of that
    category's share, so that discriminative tokens outweigh brands and pack sizes, and are
    discounted for rare tokens.
    """
    tokens = materialize(_tokenize_names(products))
    weight = F.expr("pow(choice.count / others, 2) * others / (others + 1)")
    vote = F.when(F.col("word") == _ANY_NAME, 0).otherwise(F.ceil(_VOTE_SCALE * weight))
    votes = (
        join_lookup(tokens, _get_top_categories(tokens), "word", "left")
        .withColumn("others", F.expr("total - int(label IS NOT NULL)"))
        .withColumn(
            "choice",
            F.greatest(_exclude_own_label("first"), _exclude_own_label("second")),
        )
        .groupBy("product_id", "category", F.col("choice.label").alias("suggestion"))
        .agg(F.sum(F.when(F.col("others") > 0, vote)).alias("votes"))
    )
    top_suggestion = F.max(F.struct("votes", "suggestion"))["suggestion"]
    return votes.groupBy("product_id", "category").agg(
        top_suggestion.alias("suggested_category")
    )


def _tokenize_names(products: DataFrame) -> DataFrame:
    """Return one row per named product and distinct token.

    ``label`` is the product's category, or null if that is blank or the default placeholder.
    """
    name = F.col("product_name")
    category = F.col("category")
    label = F.when(~category.isin("", PRODUCT_DEFAULTS["category"]), category)
    tokens = F.regexp_extract_all(ascii_lower(name), F.lit(_WORD_PATTERN), 0)
    token = F.explode(F.array_union(tokens, F.lit([_ANY_NAME])))
    return (
        get_current_rows(products, "product_id")
        .filter(~name.isin("", PRODUCT_DEFAULTS["product_name"]))
        .select("product_id", "category", label.alias("label"), token.alias("word"))
    )


def _get_top_categories(tokens: DataFrame) -> DataFrame:
    """Return each token's labelled product count (``total``) and its top two categories.

    Leaving one product out decrements only one count, so the most frequent category is then
    always ``first`` or ``second``.
    """
    counts = materialize(
        tokens.filter("label IS NOT NULL").groupBy("word", "label").count()
    )
    label_count = F.struct("count", "label")
    top_labels = counts.groupBy("word").agg(
        F.max(label_count).alias("first"), F.sum("count").alias("total")
    )
    return (
        join_lookup(counts, top_labels, "word")
        .groupBy("word", "first", "total")
        .agg(F.max(F.when(F.expr("label != first.label"), label_count)).alias("second"))
    )


def _exclude_own_label(struct_col: str) -> Column:
    """Subtract the current product from a (count, label) struct; return null if the count is 0."""
    count = F.expr(f"{struct_col}.count - int({struct_col}.label <=> label)")
    return F.when(
        count > 0, F.struct(count.alias("count"), F.col(f"{struct_col}.label"))
    )
