"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. An n-gram vector binds its letter vectors:
each is rotated according to its position, and they are multiplied element-wise. The profile of a
text or a language bundles (sums) its n-gram vectors. A text is assigned the language whose profile
has the highest cosine similarity to its own (Joshi, Halseth and Kanerva,
"Language Geometry Using Random Indexing", 2016).

Each n-gram is weighted by the square root of its count, rounded up, so that a repeated word does
not dominate the profile. Case is ignored, and each run of non-letters counts as one space.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    blockwise_udf,
    splitmix64,
    struct_array,
    iter_text_blocks,
)
from tillwise.llm.counting import count_keys

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 2000

# A trigram is packed into one integer as three code points of this many bits each.
_LETTER_BITS = 21
_SPACE = ord(" ")

# Limits on text bytes per block and cells per matrix when computing profiles.
_BLOCK_BYTES = 256 << 10
_MATRIX_CELLS = 1 << 20


@dataclass(frozen=True)
class LanguageProfiles:
    """The trained languages in sorted order, each with a unit-length prototype vector."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """Three standard deviations of the cosine similarity of profiles that share no n-grams."""
        return 3 / self.prototypes.shape[1] ** 0.5


def train_language_profiles(
    docs: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageProfiles:
    """Aggregate ``text`` into one prototype vector per value of ``lang``.

    Rows with a null language or no letters are ignored, and duplicate rows count each time.
    Only the prototypes are collected; more than ``MAX_LANGUAGES`` of them raise ``ValueError``.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError(
            f"dimensions must be a positive multiple of 64, not {dimensions}"
        )

    def build_partial_profiles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            rows, trigrams, counts = (
                c.to_numpy() for c in (langs.indices, *batch.columns[1:])
            )
            sums = _bundle_trigram_vectors(
                rows, trigrams, counts, (len(langs.dictionary), dimensions), np.float64
            )
            yield pa.record_batch({"lang": langs.dictionary, "profile": list(sums)})

    dimension_sums = (
        docs.select(
            F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
        )
        .dropna()
        .mapInArrow(_count_trigrams_per_language, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count"))
        .mapInArrow(build_partial_profiles, "lang string, profile array<double>")
        .select("lang", F.posexplode("profile"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("value"))
    )
    profile_col = F.array_sort(F.collect_list(F.struct("pos", "value")))["value"].alias(
        "profile"
    )
    profile_table = (
        dimension_sums.groupBy("lang")
        .agg(profile_col)
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(profile_table) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    profiles = (
        pc.list_flatten(profile_table["profile"]).to_numpy().reshape(-1, dimensions)
    )
    return LanguageProfiles(
        tuple(profile_table["lang"].to_pylist()), _l2_normalize_rows(profiles)
    )


def predict_language(text: Column | str, profiles: LanguageProfiles) -> Column:
    """Return a struct of the nearest language ``lang_pred`` and its cosine ``score`` in [0, 1].

    Long texts are not truncated. Ties go to the language that sorts first. A text that is null or
    has no letters gets ``und`` and 0, as does every text if ``profiles`` has no languages.
    """
    labels = pa.array([*profiles.languages, UNDETERMINED])
    prototypes = profiles.prototypes

    def nearest_language(texts: pa.Array) -> pa.Array:
        rows, trigrams, counts = _count_trigrams_per_text(texts)
        label_indices = np.full(len(texts), len(prototypes))
        scores = np.zeros(len(texts))
        if len(prototypes):
            vectors = _bundle_trigram_vectors(
                rows, trigrams, counts, (len(texts), prototypes.shape[1]), np.float32
            )
            nonempty_rows = np.unique(rows)
            similarities = (
                _l2_normalize_rows(vectors[nonempty_rows]) @ prototypes.T
            ).round(12)
            label_indices[nonempty_rows], scores[nonempty_rows] = similarities.argmax(
                1
            ), similarities.max(1).clip(0, 1)
        return struct_array(lang_pred=labels.take(label_indices), score=scores)

    return blockwise_udf(
        nearest_language, "lang_pred string, score double", _BLOCK_BYTES
    )(text)


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Iterable[str] | None = None,
    min_score: float | None = None,
) -> DataFrame:
    """Keep the rows whose ``text`` is in one of ``languages``, with all columns unchanged.

    By default all trained languages are allowed and ``min_score`` is ``profiles.chance_score``.
    Texts with no letters are always dropped. Duplicate rows are kept or dropped together.
    """
    allowed_languages = list(profiles.languages if languages is None else languages)
    min_score = profiles.chance_score if min_score is None else min_score
    prediction = predict_language("text", profiles)
    return docs.filter(
        F.exists(
            F.array(prediction),
            lambda pred: pred.lang_pred.isin(allowed_languages)
            & (pred.score >= min_score),
        )
    )


def trigram_vectors(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Bind each trigram's rotated letter vectors, stored as sign bits so that XOR multiplies them."""
    word_indices = np.arange(dimensions // 64)
    signs = np.zeros((len(trigrams), dimensions // 8), np.uint8)
    for position in range(3):
        code_points = (trigrams >> position * _LETTER_BITS) % (1 << _LETTER_BITS)
        letters, letter_indices = np.unique(code_points, return_inverse=True)
        letter_signs = splitmix64(
            letters[:, None] * len(word_indices) + word_indices
        ).view(np.uint8)
        signs ^= np.roll(letter_signs, position, axis=1)[letter_indices]
    return 1 - 2 * np.unpackbits(signs, axis=1).view(np.int8)


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and code of every trigram, padding each text with a space at each end."""
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    sizes = np.fromiter(map(len, padded), np.int64, len(padded))
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.int64
    )
    normalization_table = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(normalization_table)
    normalization_table[distinct_code_points] = [
        ord(c.lower()[0]) if c.isalpha() else _SPACE
        for c in map(chr, distinct_code_points)
    ]
    symbols = normalization_table[code_points]

    keep_mask = symbols != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[np.cumsum(sizes) - sizes] = True
    symbols = symbols[keep_mask]
    rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[keep_mask]
    is_same_row = rows[:-2] == rows[2:]
    trigrams = (
        symbols[:-2] << 2 * _LETTER_BITS | symbols[1:-1] << _LETTER_BITS | symbols[2:]
    )
    return rows[2:][is_same_row], trigrams[is_same_row]


def _count_trigrams_per_text(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, code and count of each distinct trigram in each text."""
    rows, trigrams = _extract_trigrams(texts)
    encoded = pa.array(trigrams).dictionary_encode()
    pair_keys = encoded.indices.to_numpy().astype(np.int64) * len(texts) + rows
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    return (
        pair_keys % len(texts),
        encoded.dictionary.to_numpy()[pair_keys // len(texts)],
        counts,
    )


def _count_trigrams_per_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            blocks = iter_text_blocks(
                [batch.filter(pc.equal(batch["lang"], lang))], _BLOCK_BYTES
            )
            for trigrams, counts in count_keys(
                _extract_trigrams(block["text"])[1] for block in blocks
            ):
                langs = pa.repeat(lang, len(trigrams))
                yield pa.record_batch(
                    {"lang": langs, "gram": trigrams, "count": counts}
                )


def _bundle_trigram_vectors(
    rows: np.ndarray,
    trigrams: np.ndarray,
    counts: np.ndarray,
    shape: tuple[int, int],
    dtype: type,
) -> np.ndarray:
    """Sum weighted trigram vectors per row, using chunked matrix products to bound memory."""
    order = np.argsort(trigrams)
    rows = rows[order]
    weights = np.ceil(np.sqrt(counts[order]))
    distinct_trigrams, occurrences = np.unique(trigrams, return_counts=True)
    columns = np.repeat(np.arange(len(distinct_trigrams)), occurrences)
    profiles = np.zeros(shape, dtype)
    chunk_size = max(1, _MATRIX_CELLS // max(shape))
    for start in range(0, len(distinct_trigrams), chunk_size):
        vectors = trigram_vectors(
            distinct_trigrams[start : start + chunk_size], shape[1]
        ).astype(dtype)
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        weight_matrix = np.zeros((shape[0], len(vectors)), dtype)
        weight_matrix[rows[chunk], columns[chunk] - start] = weights[chunk]
        profiles += weight_matrix @ vectors
    return profiles


def _l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
