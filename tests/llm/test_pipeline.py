"""Test the pipeline and its stages on a corpus with one document for each filter to reject."""

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, with_conflicting_columns
from tests.support import rows, table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_TEXTS = [" ".join(generate_words(seed, 120)) for seed in range(6)]
BENCHMARK_QUESTION = " ".join(generate_words(50, 15))

# Synthetic test data: the document that each filter stage must remove.
REJECTED_DOC_BY_STAGE = {
    "language_id": (10, "1234 5678 ---"),
    "exact_dedup": (11, CLEAN_TEXTS[0].replace(" ", "")),
    "jaccard_join": (12, f"{CLEAN_TEXTS[1]} kalo mine"),
    "decontamination": (
        13,
        f"{' '.join(generate_words(51, 80))} {BENCHMARK_QUESTION.upper()}",
    ),
}
RECORDS = [
    (doc_id, text, None if doc_id == 2 else "xx", None, None)
    for doc_id, text in [*enumerate(CLEAN_TEXTS), *REJECTED_DOC_BY_STAGE.values()]
]
STAGES_BY_NAME = dict(corpus_pipeline.PIPELINE_STAGES)

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    table(spark, DOCUMENT_SCHEMA, RECORDS).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    benchmark_df = table(spark, "item_id long, text string", [(1, BENCHMARK_QUESTION)])
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_pipeline_encodes_only_clean_documents(spark, data_dir, tmp_path):
    corpus_pipeline.main([data_dir, f"{tmp_path}/tokens"])
    encoded_df = spark.read.parquet(f"{tmp_path}/tokens")
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in CLEAN_TEXTS]
    assert rows(encoded_df, "doc_id", "decoded_sha256") == list(enumerate(digests))


@pytest.mark.parametrize("name", REJECTED_DOC_BY_STAGE)
def test_filter_stage_drops_expected_document_and_preserves_columns(
    spark, data_dir, name
):
    docs = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, RECORDS)).selectExpr(
        "0 AS first", "*"
    )
    filtered_df = STAGES_BY_NAME[name](spark, docs, data_dir)
    assert filtered_df.dtypes == docs.dtypes
    assert rows(filtered_df) == [
        row for row in rows(docs) if row[1] != REJECTED_DOC_BY_STAGE[name][0]
    ]


# Each edge-case text appears twice. Three are null or blank, and one more contains no letters.
@pytest.mark.parametrize(
    ("name", "survivors"),
    [
        ("language_id", 2 * (len(EDGE_CASE_TEXTS) - 4)),
        ("exact_dedup", len(EDGE_CASE_TEXTS) - 2),
        ("jaccard_join", 2 * len(EDGE_CASE_TEXTS)),
        ("decontamination", 2 * len(EDGE_CASE_TEXTS)),
        ("byte_bpe", 2 * len(EDGE_CASE_TEXTS)),
    ],
)
def test_stage_handles_nulls_duplicate_rows_and_empty_input(
    spark, data_dir, name, survivors
):
    edge_case_rows = [
        (n or None, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    assert (
        len(
            STAGES_BY_NAME[name](
                spark, table(spark, DOCUMENT_SCHEMA, edge_case_rows), data_dir
            ).collect()
        )
        == survivors
    )
    assert STAGES_BY_NAME[name](
        spark, table(spark, DOCUMENT_SCHEMA, []), data_dir
    ).isEmpty()


def test_invalid_utf8_passes_all_stages_as_a_replacement_character(spark, data_dir):
    # Synthetic test data: append a Latin-1 byte to make the text invalid UTF-8.
    docs = table(spark, DOCUMENT_SCHEMA, RECORDS[:1]).withColumn(
        "text", F.expr("text || string(X'E9')")
    )
    for stage in STAGES_BY_NAME.values():
        docs = stage(spark, docs, data_dir)
    expected_digest = hashlib.sha256(f"{CLEAN_TEXTS[0]}\ufffd".encode()).hexdigest()
    assert rows(docs, "decoded_sha256") == [(expected_digest,)]
