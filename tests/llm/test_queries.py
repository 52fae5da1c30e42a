"""Test the built-in corpus queries on sample data against SQL, libraries and held-out rows."""

import base64
import hashlib
import zlib
from collections import Counter
from itertools import accumulate
from math import log10

import duckdb
import numpy as np
import pandas as pd
import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.llm.corpus import tokenize_on_whitespace
from tests.support import rows
from tillwise.llm import queries
from tillwise.llm.byte_bpe import SPLIT_PATTERN


@pytest.fixture(scope="module")
def docs(sample_dir):
    return pd.read_parquet(f"{sample_dir}/documents.parquet").sort_values("doc_id")


def assign_folds(doc_ids, num_folds):
    return np.array(
        [zlib.crc32(str(doc_id).encode()) % num_folds for doc_id in doc_ids]
    )


def little_endian(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, queries.EXACT_COPIES_SQL),
        (queries.near_copy_components, queries.NEAR_COPY_COMPONENTS_SQL),
        (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["exact copies", "near copies", "contamination"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table().sort_by("doc_id")
    actual = query(spark, sample_dir).toArrow().sort_by("doc_id")
    assert actual.schema.types == expected.schema.types
    assert actual.to_pylist() == expected.to_pylist()


def test_url_verdicts_classifies_every_page(spark, sample_dir):
    result = queries.url_verdicts(spark, sample_dir).toPandas()
    assert sorted(result.page_id) == sorted(
        pd.read_parquet(f"{sample_dir}/pages.parquet").page_id
    )
    matched = result.dropna()
    verdict_by_rule = {r.host + r.path: r.verdict for r in queries.URL_RULES}
    assert (matched.rule.map(verdict_by_rule) == matched.verdict).all()
    assert ((matched.block_score > 0.5) == (matched.verdict == "block")).mean() > 0.95


def test_language_detection_accuracy_on_held_out_rows(spark, sample_dir, docs):
    result = docs.merge(queries.document_languages(spark, sample_dir).toPandas())
    assert (
        len(result) == len(docs)
        and (result.held_out == (assign_folds(result.doc_id, 5) == 0)).all()
    )
    assert (result.lang == result.lang_pred)[result.held_out].mean() > 0.98


def test_quality_classifier_recall_on_held_out_rows(spark, sample_dir, docs):
    result = queries.quality_scores(spark, sample_dir).toPandas()
    assert (
        len(result) == len(docs)
        and (result.held_out == (assign_folds(result.doc_id, 4) == 2)).all()
    )
    test_set = result[result.held_out].merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    )
    assert (test_set.predicted == test_set.quality).groupby(
        test_set.quality
    ).mean().min() > 0.9


def test_byte_bpe_ids_match_tiktoken(spark, sample_dir, docs, tokenizer_dir):
    lines = map(
        bytes.split, (tokenizer_dir / queries.BYTE_BPE_FILE).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = [
        (
            doc_id,
            len(ids),
            *(hashlib.sha256(b).hexdigest() for b in (little_endian(ids), text_bytes)),
        )
        for doc_id, text_bytes, ids in zip(
            docs.doc_id,
            map(str.encode, docs.text),
            map(encoding.encode_ordinary, docs.text),
        )
    ]
    assert rows(queries.bpe_round_trip(spark, sample_dir)) == expected


def test_packed_ids_match_hugging_face_tokenizer(
    spark, sample_dir, docs, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.WORD_BPE_FILE))
    ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in docs.text
    ]
    token_counts = list(map(len, ids))
    checksums = map(zlib.crc32, map(little_endian, ids))
    expected = zip(
        docs.doc_id, accumulate(token_counts, initial=0), token_counts, checksums
    )
    assert rows(queries.packed_token_index(spark, sample_dir)) == list(expected)


def test_language_model_trains_on_four_of_five_folds(spark, sample_dir, docs):
    result = docs.merge(queries.language_model_scores(spark, sample_dir).toPandas())
    assert (
        len(result) == len(docs)
        and (result.held_out == (assign_folds(result.doc_id, 5) == 1)).all()
    )
    tokens = result.text.map(lambda text: [*tokenize_on_whitespace(text), None])
    counts = Counter(token for row in tokens[~result.held_out] for token in row)
    smoothed_total = counts.total() + (len(counts) + 1) / 2
    baseline = [
        sum(log10((counts[token] + 0.5) / smoothed_total) for token in row)
        for row in tokens
    ]
    assert result.base_score.tolist() == pytest.approx(baseline)
    assert result.n_known.tolist() == [
        sum(token in counts for token in row) for row in tokens
    ]
    assert set(result.train_tokens) == {counts.total()}
    assert result.bits_per_byte[result.held_out].median() < 2.5
