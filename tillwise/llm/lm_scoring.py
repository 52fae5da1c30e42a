"""Document scoring with a byte-level context-tree model and a word unigram baseline.

Text is tokenized by splitting on ASCII whitespace, lowercasing A to Z, and appending one end
token. The tree encodes each word with a trailing space, and the end token as a line feed. Both
models therefore assign a probability to the same sequence of tokens.

Training counts every word and every byte context of the corpus in one pass. Scoring takes one
more: the most frequent words and n-grams (the head) are looked up in memory in each task, and the
rest (the tail) through a join. Words are identified by 63-bit hashes.

A null, empty or blank text has only the end token, and long texts are not truncated. Each row is
scored independently, regardless of ``doc_id``, and duplicate rows count each time in training.
Other columns are ignored. A model trained on empty input gives every byte the probability 1 / 256.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    to_ragged_bytes,
    hash_values,
    list_array,
    offsets_of,
    row_sums,
    split_words,
    iter_text_blocks,
)
from tillwise.llm.context_tree import (
    MAX_DEPTH,
    gram_log_probabilities,
    build_context_tree,
)
from tillwise.llm.counting import count_keys
from tillwise.llm.frames import select_id_and_text, most_frequent
from tillwise.operators.joins import join_lookup
from tillwise.storage import materialize

CONTEXT_DEPTH = 4

# Up to this many words, and as many n-grams, are shipped to each task. Affects speed, not scores.
HEAD_SIZE = 1 << 17

# Words and n-grams share one key column, in which word keys are negative.
_IS_WORD_PREDICATE = "key < 0"

# Whitespace never occurs in a word, so these can mark the end and pad the initial context.
_END, _PADDING = b"\n", b"\t"

RaggedArray = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Materialized word and n-gram counts, context-tree levels, and corpus totals."""

    counts: DataFrame
    levels: tuple[DataFrame, ...]
    tokens: int
    distinct_tokens: int

    def word_log_p(self, count: Column) -> Column:
        """Return a word's base-10 log probability, with additive smoothing of 0.5."""
        return F.log10((count + 0.5) / (self.tokens + 0.5 * (self.distinct_tokens + 1)))


def train_language_model(docs: DataFrame, depth: int = CONTEXT_DEPTH) -> LanguageModel:
    """Train a model on the ``text`` column, with contexts of up to ``depth`` bytes."""
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must lie between 0 and {MAX_DEPTH}, not {depth}")

    def count_partition_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            _extract_words_and_grams(block["text"], depth)
            for block in iter_text_blocks(batches)
        )
        for keys, counts in count_keys(
            np.append(words[0], grams[0]) for words, grams in blocks
        ):
            yield pa.record_batch({"key": keys, "count": counts})

    texts = docs.select(F.make_valid_utf8("text").alias("text"))
    partial_counts = texts.mapInArrow(count_partition_keys, "key long, count long")
    counts = materialize(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
    )
    total_tokens, distinct_tokens = (
        counts.where(_IS_WORD_PREDICATE).agg(F.sum("count"), F.count("*")).first()
    )
    levels = build_context_tree(counts.where(f"NOT {_IS_WORD_PREDICATE}"), depth)
    return LanguageModel(counts, levels, total_tokens or 0, distinct_tokens)


def score_documents(
    docs: DataFrame, model: LanguageModel, head_size: int = HEAD_SIZE
) -> DataFrame:
    """Return one row per input row, with base-10 log probabilities of the whole text.

    The columns are ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score``
    (unigram baseline), ``score`` (context tree), and ``bits_per_byte`` (the tree's code length).
    """
    head_scores = _sum_head_log_probabilities(
        select_id_and_text(docs), _head(model, head_size), len(model.levels) - 1
    )
    indexed_rows = materialize(
        head_scores.withColumn("row", F.monotonically_increasing_id())
    )

    rare_grams = indexed_rows.select(F.explode("rare_grams").alias("key")).distinct()
    lookup = _log_probabilities(
        model, model.counts.where(_IS_WORD_PREDICATE), rare_grams
    )
    rare_keys = indexed_rows.select(
        "row", F.explode(F.concat("rare_words", "rare_grams")).alias("key")
    )
    word_log_p = F.coalesce("log_p", model.word_log_p(F.lit(0)))
    tail_scores = (
        join_lookup(rare_keys, lookup, "key", "left")
        .groupBy("row")
        .agg(
            F.count_if(F.col("log_p").isNull()).alias("unknown"),
            F.sum(F.when(F.expr(_IS_WORD_PREDICATE), word_log_p)).alias("words_tail"),
            F.sum(F.when(~F.expr(_IS_WORD_PREDICATE), F.col("log_p"))).alias(
                "grams_tail"
            ),
        )
    )
    return indexed_rows.join(tail_scores, "row", "left").selectExpr(
        "doc_id",
        "n_words AS n_tokens",
        "n_words - coalesce(unknown, 0) AS n_known",
        "words_head + coalesce(words_tail, 0) AS base_score",
        "grams_head + coalesce(grams_tail, 0) AS score",
        f"-score / {log10(2)}D / n_grams AS bits_per_byte",
    )


def _log_probabilities(
    model: LanguageModel, words: DataFrame, grams: DataFrame
) -> DataFrame:
    scored_words = words.select("key", model.word_log_p(F.col("count")).alias("log_p"))
    return scored_words.union(gram_log_probabilities(grams, model.levels))


def _head(model: LanguageModel, size: int) -> pa.Table:
    """Collect log probabilities of the most frequent words and n-grams, up to ``size`` of each."""
    words = most_frequent(model.counts.where(_IS_WORD_PREDICATE), size)
    grams = most_frequent(model.counts.where(f"NOT {_IS_WORD_PREDICATE}"), size)
    return _log_probabilities(model, words, grams).toArrow()


def _sum_head_log_probabilities(
    texts: DataFrame, head_lookup: pa.Table, depth: int
) -> DataFrame:
    """Return the count, head log probability sum and tail keys of each row's words and n-grams."""
    head_keys = head_lookup["key"].to_numpy()
    log_p = np.append(head_lookup["log_p"].to_numpy(), 0)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head_index = pd.Index(head_keys)
        for block in iter_text_blocks(batches):
            columns = {"doc_id": block["doc_id"]}
            words_and_grams = _extract_words_and_grams(block["text"], depth)
            for kind, (keys, offsets) in zip(("words", "grams"), words_and_grams):
                positions = head_index.get_indexer(keys)
                rare_offsets = offsets_of(row_sums(positions < 0, offsets))
                columns[f"n_{kind}"] = np.diff(offsets)
                columns[f"{kind}_head"] = row_sums(log_p[positions], offsets)
                columns[f"rare_{kind}"] = list_array(keys[positions < 0], rare_offsets)
            yield pa.record_batch(columns)

    schema_template = "n_{0} long, {0}_head double, rare_{0} array<long>"
    return texts.mapInArrow(
        score_batches,
        f"doc_id long, {schema_template.format('words')}, {schema_template.format('grams')}",
    )


def _extract_words_and_grams(
    texts: pa.Array, depth: int
) -> tuple[RaggedArray, RaggedArray]:
    """Return each text's token keys, and the n-gram ending at each byte of its encoded tokens."""
    words = split_words(texts)
    delimited_words = pc.binary_join_element_wise(words.vocabulary, b"", b" ")
    encoded_vocabulary = pa.concat_arrays(
        [delimited_words, pa.array([_END + _PADDING * depth])]
    )
    token_ids = np.insert(words.ids, words.offsets[1:], len(delimited_words))
    token_offsets = words.offsets + np.arange(len(words.offsets))
    word_keys = (hash_values(encoded_vocabulary) | 1 << 63).view(np.int64)[token_ids]

    data, byte_offsets = to_ragged_bytes(encoded_vocabulary.take(token_ids))
    padded = _PADDING * 7 + data.tobytes()
    windows = (
        np.ndarray(len(data), ">i8", padded, strides=(1,)) & 256 ** (depth + 1) - 1
    )
    gram_offsets = byte_offsets[token_offsets] - depth * np.arange(len(token_offsets))
    return (word_keys, token_offsets), (windows[data != ord(_PADDING)], gram_offsets)
