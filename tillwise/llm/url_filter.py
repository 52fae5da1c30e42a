"""Filter URLs with explicit rules, falling back to logistic regression when no rule matches.

The model uses hashed character n-grams, extracted separately from the host and the path.
Classification is a single projection in the JVM, without a shuffle.

The host runs from the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased,
and the path runs from there up to ``?`` or ``#``. A null URL, or one without ``://``, has an empty
host and path; no rule matches it, so the model classifies it. Long URLs are not truncated. Each row
is classified by its URL alone, so duplicate rows get the same verdict.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.text import ascii_lower, quoted
from tillwise.llm.frames import deterministic_sample
from tillwise.storage import materialize

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)
HASH_BUCKETS = 1 << 16
MAX_EXAMPLES = 10_000

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_ADDED_COLUMNS = ("host", "path", "rule", "verdict", "block_score")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a ``path`` prefix on a lowercase host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(
                f"A rule needs a host and the verdict {ALLOW} or {BLOCK}: {self}"
            )

    def precedence(self) -> tuple[int, int, bool]:
        """Return the rule's sort key. When several rules match a URL, the highest key wins."""
        return len(self.host + self.path), len(self.host), self.verdict == BLOCK


@dataclass(frozen=True)
class UrlModel:
    """A fitted logistic regression, or just the blocked rate for single-class training data."""

    regression: LogisticRegressionModel | None
    blocked_share: float


def train_url_model(labelled: DataFrame, max_examples: int = MAX_EXAMPLES) -> UrlModel:
    """Train on at most ``max_examples`` distinct rows of ``url`` and the boolean ``blocked``.

    Unlabelled rows are dropped. With no training examples, the model allows every URL.
    """
    url_labels = labelled.select("url", F.col("blocked").cast("double").alias("label"))
    examples = materialize(
        deterministic_sample(url_labels.dropna(subset="label"), max_examples)
    )
    blocked_rate = examples.agg(F.avg("label")).first()[0] or 0.0
    if blocked_rate in (0, 1):
        return UrlModel(None, blocked_rate)
    classifier = LogisticRegression(maxIter=30, regParam=1e-4, standardization=False)
    return UrlModel(
        classifier.fit(_with_features(examples.select("label", *_parse_url("url")))),
        blocked_rate,
    )


def label_by_rules(pages: DataFrame, rules: Iterable[UrlRule]) -> DataFrame:
    """Label the URLs that match a rule, for use as training data. Unmatched URLs are dropped."""
    with_rules = pages.select("url", *_parse_url("url")).withColumn(
        "fit", _match_longest_rule(rules)
    )
    return with_rules.select(
        "url", (F.col("fit.verdict") == BLOCK).alias("blocked")
    ).dropna()


def classify_urls(
    pages: DataFrame, rules: Iterable[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_score`` to each row.

    The longest rule matching ``url`` wins; ties go to the longer host, then to a block rule. If no
    rule matches, the URL is blocked when its score exceeds ``threshold``. Input columns with any
    of these five names are replaced, and all others are preserved.
    """
    passthrough_cols = [
        quoted(name) for name in pages.columns if name.lower() not in _ADDED_COLUMNS
    ]
    parsed = pages.select(F.struct(*passthrough_cols).alias("row"), *_parse_url("url"))
    if model.regression is None:
        scored = parsed.withColumn("block_score", F.lit(model.blocked_share))
    else:
        predictions = model.regression.transform(_with_features(parsed))
        scored = predictions.withColumn(
            "block_score", vector_to_array("probability")[1]
        )
    model_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("fit", _match_longest_rule(rules)).select(
        "row.*",
        "host",
        "path",
        "fit.rule",
        F.coalesce("fit.verdict", model_verdict).alias("verdict"),
        "block_score",
    )


def _parse_url(url_col: str) -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(F.coalesce(url_col, F.lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def _match_longest_rule(rules: Iterable[UrlRule]) -> Column:
    """Return a ``rule`` and ``verdict`` struct for the best match on ``host`` and ``path``."""
    best_match = F.when(
        F.lit(False), F.lit(None).cast("struct<rule string, verdict string>")
    )
    dotted_host = F.concat(F.lit("."), "host")
    for rule in sorted(rules, key=UrlRule.precedence, reverse=True):
        is_match = dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(
            rule.path
        )
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        best_match = best_match.when(
            is_match, F.struct(name.alias("rule"), verdict.alias("verdict"))
        )
    return best_match


def _with_features(urls: DataFrame) -> DataFrame:
    """Add hashed character n-gram features, prefixing each n-gram with its URL component.

    A regex lookahead extracts overlapping n-grams in a single pass.
    """

    def extract_ngrams(component: str, size: int) -> Column:
        padded = F.concat(F.lit("^"), component, F.lit("$"))
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{size}}}))."), 1)
        return F.transform(
            ngrams, lambda ngram: F.concat(F.lit(f"{component}:"), ngram)
        )

    all_ngrams = F.concat(
        *(
            extract_ngrams(component, size)
            for component in ("host", "path")
            for size in NGRAM_SIZES
        )
    )
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=HASH_BUCKETS, binary=True
    )
    return hashing_tf.transform(urls.withColumn("grams", all_ngrams))
