"""Scan text for credentials, using a random forest to filter out false positives.

A deliberately broad regex extracts candidates. The forest scores each on its length, character
class transitions, dictionary word coverage, document path and surrounding words. MLlib trains the
forest on labelled findings; its nodes are then converted to array literals, so that scanning and
scoring use only SQL functions.

Null and empty texts have no findings, and long texts are not truncated. A null path is treated as
empty, and a null ``doc_id`` is passed through. Rows with the same id, path and text are
deduplicated. Other columns are ignored. Only candidates are shuffled, never full texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.frames import deterministic_sample
from tillwise.storage import join_path, materialize, create_scratch_dir

MAX_EXAMPLES = 20_000
CONTEXT_CHARACTERS = 40

# Matches a value after "=" or ":", a password in a URL, or a long run of token characters with a
# digit or uppercase letter after the first character.
CANDIDATE_PATTERN = (
    r"(?<![\w+/-])(?=\S{8})(?:"
    r"""(?<=[=:]|[=:][ "']|[=:] ["'])(?!//)[^\s"',;:@=]{8,}+={0,2}"""
    r"|(?=[\w+/-]{16})[\w+/-][a-z_+/-]*+[A-Z0-9][\w+/-]*+={0,2})"
)

# Words that are common in identifiers and placeholders, and unlikely in random keys.
DICTIONARY = (
    "access account admin api app application auth base build cache change class client code "
    "config connection content context controller create data default delete dummy error event "
    "example factory fake field file format get handler header here index insert item key list "
    "local manager message model module name none null number object option page pass path "
    "placeholder private project provider public query read redacted replace request resource "
    "response result sample secret server service session set source state stream string system "
    "table test text the this time todo token type update user value version view word write your"
).split()

# Credential prefixes of widely used services.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xox",
    "eyJ",
)

# Context words and path segments that make a live credential more or less likely.
CREDENTIAL_WORDS = (
    "key",
    "secret",
    "token",
    "pass",
    "pwd",
    "auth",
    "credential",
    "bearer",
)
IDENTIFIER_WORDS = (
    "commit",
    "checksum",
    "digest",
    "hash",
    "sha1",
    "sha256",
    "md5",
    "uuid",
    "id",
)
SAMPLE_WORDS = ("example", "sample", "dummy", "fake", "test", "mock", "doc", "readme")
CONFIG_WORDS = (
    "env",
    "config",
    "settings",
    "deploy",
    "prod",
    "secrets",
    "yaml",
    "yml",
    "ini",
)

# Input columns for feature extraction.
_FINDING_COLUMNS = ("value", "before", "after", "path")


@dataclass(frozen=True)
class SecretForest:
    """A random forest flattened into parallel lists of node attributes.

    A leaf is its own child, and ``shares`` holds its positive-class probability.
    """

    roots: Sequence[int]
    features: Sequence[int]
    thresholds: Sequence[float]
    lefts: Sequence[int]
    rights: Sequence[int]
    shares: Sequence[float]
    depth: int


def find_candidates(docs: DataFrame, path: Column | str = "source") -> DataFrame:
    """Return one row per candidate secret.

    The columns are ``doc_id``, ``path``, ``start``, ``value``, ``before`` and ``after``. ``start``
    is a zero-based character offset, and the context stops at adjacent candidates. Label these
    rows with a boolean ``is_secret`` to use them as training data for the forest.
    """
    texts = docs.select("doc_id", F.coalesce(path, F.lit("")).alias("path"), "text")
    matching_docs = texts.filter(F.col("text").rlike(CANDIDATE_PATTERN))
    doc_keys = ["doc_id", "path", "text_hash"]
    end_offset = F.sum("advance").over(Window.partitionBy(*doc_keys).orderBy("pos"))
    return (
        matching_docs.withColumn("text_hash", F.xxhash64("text"))
        .select(*doc_keys, F.posexplode(_split_on_candidates("text")))
        .select(*doc_keys, "pos", "col.*")
        .filter("value IS NOT NULL")
        .withColumn("advance", F.length("gap") + F.length("value"))
        .drop("gap")
        .distinct()
        .withColumn("start", end_offset - F.length("value"))
        .select("doc_id", "path", "start", "value", "before", "after")
    )


def train_secret_forest(
    findings: DataFrame,
    num_trees: int = 40,
    max_depth: int = 8,
    max_examples: int = MAX_EXAMPLES,
) -> SecretForest:
    """Train a random forest on at most ``max_examples`` distinct labelled candidates.

    Unlabelled findings are dropped, and nulls in other columns are treated as empty strings. With
    no training examples there is no evidence against a candidate, so the forest flags them all.
    """
    labelled = findings.select(
        *_FINDING_COLUMNS, F.col("is_secret").cast("double").alias("label")
    )
    sample = deterministic_sample(
        labelled.dropna(subset="label").fillna(""), max_examples
    )
    examples = materialize(
        sample.withColumn("features", _build_features(*map(F.col, _FINDING_COLUMNS)))
    )
    positive_rate = examples.agg(F.avg("label")).first()[0]
    if positive_rate in (None, 0, 1):
        return SecretForest(
            [0],
            [0],
            [0.0],
            [0],
            [0],
            [1.0 if positive_rate is None else positive_rate],
            1,
        )

    classifier = RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=0)
    model_dir = join_path(create_scratch_dir(findings.sparkSession, "forest"), "model")
    classifier.fit(examples.withColumn("features", array_to_vector("features"))).save(
        model_dir
    )
    model_data = findings.sparkSession.read.parquet(join_path(model_dir, "data"))
    nodes = model_data.select("treeID", "nodeData.*").orderBy("treeID", "id").collect()
    node_index = {(node.treeID, node.id): i for i, node in enumerate(nodes)}
    return SecretForest(
        roots=[i for i, node in enumerate(nodes) if node.id == 0],
        features=[max(node.split.featureIndex, 0) for node in nodes],
        thresholds=[
            (node.split.leftCategoriesOrThreshold or [0.0])[0] for node in nodes
        ],
        lefts=[
            node_index.get((node.treeID, node.leftChild), i)
            for i, node in enumerate(nodes)
        ],
        rights=[
            node_index.get((node.treeID, node.rightChild), i)
            for i, node in enumerate(nodes)
        ],
        shares=[
            node.impurityStats[1] / max(sum(node.impurityStats), 1) for node in nodes
        ],
        depth=max_depth,
    )


def secret_score(
    forest: SecretForest, finding_cols: Sequence[Column] | None = None
) -> Column:
    """Return the probability that a candidate is a secret, averaged over all trees.

    Reads the columns ``value``, ``before``, ``after`` and ``path``, unless ``finding_cols``
    supplies four expressions to use instead.
    """
    roots, features, lefts, rights = (
        _array_literal(values, "int")
        for values in (forest.roots, forest.features, forest.lefts, forest.rights)
    )
    thresholds, probabilities = (
        _array_literal(v, "double") for v in (forest.thresholds, forest.shares)
    )

    def predict_probability(feature_values: Column) -> Column:
        def descend(node: Column, _: Column) -> Column:
            go_left = feature_values[features[node]] <= thresholds[node]
            return F.when(go_left, lefts[node]).otherwise(rights[node])

        levels = F.sequence(F.lit(1), F.lit(forest.depth))
        leaves = F.transform(roots, lambda root: F.aggregate(levels, root, descend))
        total = F.aggregate(
            leaves, F.lit(0.0), lambda acc, leaf: acc + probabilities[leaf]
        )
        return total / len(forest.roots)

    # Bind the features to a lambda argument so they are computed once rather than at every node.
    return F.transform(
        F.array(_build_features(*(finding_cols or map(F.col, _FINDING_COLUMNS)))),
        predict_probability,
    )[0]


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: Column | str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Find and score candidate secrets, returning one row per candidate.

    The columns are ``doc_id``, ``start``, ``length``, ``preview``, ``score`` and ``is_secret``.
    Scores at or above ``threshold`` are flagged as secrets. The preview shows only the first four
    characters, so that the report does not leak credentials.
    """
    scored = find_candidates(docs, path).withColumn("score", secret_score(forest))
    return scored.select(
        "doc_id",
        "start",
        F.length("value").cast("long").alias("length"),
        F.concat(F.substring("value", 1, 4), F.lit("...")).alias("preview"),
        "score",
        (F.col("score") >= threshold).alias("is_secret"),
    )


def redact_secrets(
    text: Column | str,
    forest: SecretForest,
    path: Column | str = "source",
    threshold: float = 0.5,
    mask: str = "[SECRET]",
) -> Column:
    """Replace each secret in the text with ``mask``, without a shuffle. Nulls are preserved."""

    def redact_segment(segment: Column) -> Column:
        finding_cols = (
            segment.value,
            segment.before,
            segment.after,
            F.coalesce(path, F.lit("")),
        )
        is_secret = secret_score(forest, finding_cols) >= threshold
        replacement = (
            F.when(segment.value.isNull(), "")
            .when(is_secret, mask)
            .otherwise(segment.value)
        )
        return F.concat(segment.gap, replacement)

    return F.array_join(F.transform(_split_on_candidates(text), redact_segment), "")


def _split_on_candidates(text: Column | str) -> Column:
    """Split text into segments of a ``gap`` and the next candidate ``value`` (null in the last)."""
    candidates = F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0)
    context_length = F.lit(CONTEXT_CHARACTERS)

    def build_segments(parts: Column) -> Column:
        def build_segment(gap: Column, index: Column) -> Column:
            return F.struct(
                gap.alias("gap"),
                F.get(parts.found, index).alias("value"),
                F.right(gap, context_length).alias("before"),
                F.left(F.get(parts.gaps, index + 1), context_length).alias("after"),
            )

        return F.transform(parts.gaps, build_segment)

    parts = F.struct(
        candidates.alias("found"), F.split(text, CANDIDATE_PATTERN).alias("gaps")
    )
    return F.transform(F.array(parts), build_segments)[0]


def _build_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    length = F.greatest(F.length(value), F.lit(1))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def contains_any(text: Column, words: Sequence[str]) -> Column:
        return text.rlike(f"(?i)(?<![a-z])({'|'.join(words)})s?(?![a-z])")

    dictionary_pattern = "(?i)" + "|".join(sorted(DICTIONARY, key=len, reverse=True))
    context = F.concat_ws(" ", before, after)
    features = [
        length,
        *map(match_rate, ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]", "[0-9A-Fa-f]")),
        *map(
            match_rate,
            ("[a-z](?=[A-Z])", "[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])", r"(.)(?=\1)"),
        ),
        match_rate("[A-Za-z0-9](?=[^A-Za-z0-9])"),
        1 - F.length(F.regexp_replace(value, dictionary_pattern, "")) / length,
        value.rlike(f"^({'|'.join(KEY_PREFIXES)})"),
        before.rlike(rf"(?i)({'|'.join(CREDENTIAL_WORDS)})\w*\W*\z|://\w+:\z"),
        contains_any(before, IDENTIFIER_WORDS),
        contains_any(context, SAMPLE_WORDS),
        contains_any(path, SAMPLE_WORDS),
        contains_any(path, CONFIG_WORDS),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _array_literal(values: Sequence[float], element_type: str) -> Column:
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(
        f"array<{element_type}>"
    )
