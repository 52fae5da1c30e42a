"""Predefined queries that run the corpus operators on a directory of ``NAME.parquet`` tables.

The tables are ``documents``, ``labels``, ``benchmark`` and ``pages``. Vocabulary files are read
from ``tokenizer_dir``, which defaults to the environment variable ``TOKENIZER_DIR``. Where DuckDB
can express a result, or its model-independent part, the equivalent SQL follows the query.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.byte_bpe import BpeVocabulary, encode_documents, read_vocabulary
from tillwise.llm.decontamination import benchmark_overlap
from tillwise.llm.exact_dedup import find_exact_duplicates
from tillwise.llm.frames import read_corpus_table
from tillwise.llm.jaccard_join import jaccard_components
from tillwise.llm.language_id import train_language_profiles, predict_language
from tillwise.llm.lm_scoring import score_documents, train_language_model
from tillwise.llm.quality import quality_score, train_quality_model
from tillwise.llm.token_files import TokenizerSpec, read_token_files, write_token_files
from tillwise.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    label_by_rules,
    train_url_model,
)
from tillwise.storage import create_scratch_dir

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
BYTE_BPE_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"
END_ID = 2
MIN_QUALITY_SCORE = 0.7


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    duplicates = find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return duplicates.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


EXACT_COPIES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first(doc_id) OVER (PARTITION BY text_sha256 ORDER BY characters DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = keep_id AS kept, text_sha256
FROM digests
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on rule-labelled URLs."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    model = train_url_model(label_by_rules(pages, URL_RULES))
    return classify_urls(pages, URL_RULES, model).drop("url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, holding out 20% of them from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(0, of=5)
    prediction = predict_language(
        "text", train_language_profiles(docs.filter(~held_out))
    )
    predicted = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return predicted.select("doc_id", "held_out", "found.*")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = encode_documents(
        docs, byte_bpe_vocabulary(tokenizer_dir), as_bytes=True, decode=True
    )
    return encoded.selectExpr(
        "doc_id",
        "length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicates (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard_components(read_corpus_table(spark, data_dir, "documents"))


_LOWER_CASE_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = rf"regexp_extract_all({_LOWER_CASE_SQL}, '[^\x20\x09-\x0D]+')"

NEAR_COPY_COMPONENTS_SQL = f"""
WITH RECURSIVE
texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i : i + 4], ' ')
    )) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM (shingles JOIN sizes USING (doc_id)) a
    JOIN (shingles JOIN sizes USING (doc_id)) b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""


def packed_token_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to packed token files and return each one's offset and checksum."""
    path = _tokenizer_path(WORD_BPE_FILE, tokenizer_dir)
    output_dir = create_scratch_dir(spark, "tokens")
    spec = TokenizerSpec.from_file(path, END_ID, by_word=True)
    write_token_files(read_corpus_table(spark, data_dir, "documents"), output_dir, spec)
    return read_token_files(spark, output_dir, as_bytes=True).selectExpr(
        "doc_id",
        "start",
        "length(token_ids) DIV 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log probability of each document, holding out 20% of them from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, of=5)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the items they match."""
    overlap = benchmark_overlap("text", read_corpus_table(spark, data_dir, "benchmark"))
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select("doc_id", overlap.alias("found")).selectExpr(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        "bigint(size(found.item_ids)) AS n_items",
        "sha2(array_join(found.item_ids, ','), 256) AS items_sha256",
        "found.n_hit > 0 AS contaminated",
    )


_PLAIN_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_CASE_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION_SQL = f"""
WITH
texts AS (SELECT doc_id, {_PLAIN_WORDS_SQL} AS words FROM documents),
items AS (
    SELECT item_id, {_PLAIN_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark
),
windows AS (
    SELECT item_id::VARCHAR AS item_id, size, unnest(list_transform(
        range(1, len(words) - size + 2), lambda i: array_to_string(words[i : i + size - 1], ' ')
    )) AS phrase
    FROM items WHERE size > 0
),
phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start, unnest(list_transform(
        range(1, len(words) - size + 2), lambda i: array_to_string(words[i : i + size - 1], ' ')
    )) AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
        FROM phrases JOIN windows USING (phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a quality score for each document, holding out 25% of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, of=4)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    metadata = [F.floor(F.log2("n_chars"))]
    score = quality_score("text", train_quality_model(docs, labels, metadata), metadata)
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def byte_bpe_vocabulary(tokenizer_dir: str | None = None) -> BpeVocabulary:
    """Load the multilingual byte-level BPE vocabulary."""
    return read_vocabulary(_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, where ``of`` is the number of folds."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
