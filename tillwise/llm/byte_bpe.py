"""Byte-level BPE encoding and decoding with a given table of merge ranks.

Texts are pre-tokenized into pieces by a regex, and each distinct piece in a block is encoded once.
Pieces are bucketed by length into padded matrices with one token per cell. In each iteration, every
row merges its leftmost lowest-rank pair and shifts the remaining tokens left, and the two new
adjacent pairs are looked up in a hash table. The ids match tiktoken's output for ordinary text.

No shuffle is needed. Null and empty texts produce no tokens, and long texts are never truncated.
Every input row produces one output row, regardless of its ``doc_id`` and including duplicates.
"""

import base64
import heapq
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from tillwise.llm.arrays import (
    to_ragged_bytes,
    list_array,
    to_little_endian_bytes,
    offsets_of,
    concat_ranges,
    iter_text_blocks,
    to_ragged_values,
)
from tillwise.llm.frames import select_id_and_text

# Matches contractions, words, numbers, punctuation and whitespace, like most byte-level tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matrix width of each length bucket. Merge cost is quadratic in the width, so the rare pieces that
# exceed the largest bucket fall back to a heap, which applies merges in the same order.
BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512)

# Used as row padding and as the rank of pairs that cannot be merged.
_SENTINEL_ID = np.iinfo(np.int32).max

# A code point that no version of Unicode will ever assign.
_NONCHARACTER = 0xFFFF

_HASH_FACTOR = 0x9E3779B97F4A7C15


class BpeVocabulary:
    """The bytes of each token id, and an open-addressing hash table from id pairs to merged ids."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if missing := [value for value in range(256) if bytes([value]) not in ranks]:
            raise ValueError(f"The vocabulary has no token for the bytes {missing}")
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.pattern = pattern
        self.tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )

        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._slot_bits = (4 * len(merges) + 1).bit_length()
        self._pairs = np.full(1 << self._slot_bits, -1, np.int64)
        self._merged = np.full(1 << self._slot_bits, _SENTINEL_ID, np.int32)
        home_slots = self._home_slots(np.array(list(merges), np.int64)).tolist()
        for slot, (pair, rank) in zip(home_slots, merges.items()):
            while self._pairs[slot] >= 0:
                slot = (slot + 1) % len(self._pairs)
            self._pairs[slot], self._merged[slot] = pair, rank

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merged token id, which is also the merge rank, for each pair of tokens."""
        pairs = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home_slots(pairs)
        stored_pairs = self._pairs[slots]
        probing = np.flatnonzero((stored_pairs != pairs) & (stored_pairs >= 0))
        while len(probing):
            slots[probing] = (slots[probing] + 1) % len(self._pairs)
            stored_pairs = self._pairs[slots[probing]]
            probing = probing[(stored_pairs != pairs[probing]) & (stored_pairs >= 0)]
        return self._merged[slots].reshape(left.shape)

    def merged_pair(self, left: int, right: int) -> int:
        """Look up the merged token id for a single pair, avoiding array allocation."""
        pair = left << 32 | right
        slot = pair * _HASH_FACTOR % (1 << 64) >> 64 - self._slot_bits
        while self._pairs.item(slot) not in (pair, -1):
            slot = (slot + 1) % len(self._pairs)
        return self._merged.item(slot)

    def _home_slots(self, pairs: np.ndarray) -> np.ndarray:
        hashed = pairs.view(np.uint64) * np.uint64(_HASH_FACTOR)
        return (hashed >> 64 - self._slot_bits).view(np.int64)


def read_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> BpeVocabulary:
    """Read a file with one Base64 token and its rank per line. Only the driver needs access."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return BpeVocabulary(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


def encode_documents(
    docs: DataFrame,
    vocabulary: BpeVocabulary,
    as_bytes: bool = False,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each row's text and return ``doc_id`` and ``token_ids``; other columns are ignored.

    The ids are an array or, with ``as_bytes``, a binary value of little-endian 32-bit integers.
    ``decode`` adds a ``decoded`` column for validating them without a second Python UDF call.
    Special tokens are not supported: their names are encoded as ordinary text.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            ids = encode_texts(block["text"], vocabulary)
            columns = {
                "doc_id": block["doc_id"],
                "token_ids": to_little_endian_bytes(ids) if as_bytes else ids,
            }
            if decode:
                columns["decoded"] = _decode_token_lists(ids, vocabulary.tokens)
            yield pa.record_batch(columns)

    schema = f"doc_id long, token_ids {'binary' if as_bytes else 'array<int>'}"
    return select_id_and_text(docs).mapInArrow(
        encode_batches, f"{schema}, decoded binary" if decode else schema
    )


def decode_ids(token_ids: Column | str, vocabulary: BpeVocabulary) -> Column:
    """Decode an array of ids to bytes. Null decodes to empty bytes; an unknown id fails the job."""
    tokens = vocabulary.tokens
    return F.arrow_udf(
        lambda id_lists: _decode_token_lists(id_lists, tokens), "binary"
    )(token_ids)


def encode_texts(texts: pa.Array, vocabulary: BpeVocabulary) -> pa.Array:
    """Encode a block of non-null texts into lists of token ids."""
    pieces = pa.array(
        _pretokenize(texts.to_pylist(), vocabulary.pattern), pa.list_(pa.string())
    )
    distinct = pieces.flatten().cast(pa.binary()).dictionary_encode()
    ids, offsets = to_ragged_values(
        _encode_pieces(distinct.dictionary, vocabulary).take(distinct.indices)
    )
    return list_array(ids, offsets[pieces.offsets.to_numpy()])


def _pretokenize(texts: list[str], pattern: str) -> Iterator[list[str]]:
    """Yield each text's pattern matches, following the tokenizer libraries' Unicode version.

    The regex module is faster, but recognises newer letters and digits than those libraries do.
    These are masked so that it does not group them with adjacent words and numbers.
    """
    compiled = regex.compile(pattern)
    mask_table = dict.fromkeys(_find_unassigned_code_points(texts), _NONCHARACTER)
    for text in texts:
        if mask_table and (masked := text.translate(mask_table)) != text:
            yield [text[slice(*match.span())] for match in compiled.finditer(masked)]
        else:
            yield compiled.findall(text)


def _find_unassigned_code_points(texts: list[str]) -> list[int]:
    """Return the code points in ``texts`` that the tokenizers library treats as unassigned."""
    utf32_bytes = "".join(text for text in texts if not text.isascii()).encode(
        "utf-32-le"
    )
    code_points = pc.unique(np.frombuffer(utf32_bytes, np.uint32)).to_pylist()
    remove_assigned = normalizers.Replace(Regex(r"\P{Cn}+"), "").normalize_str
    return list(map(ord, remove_assigned("".join(map(chr, code_points)))))


def _decode_token_lists(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids, offsets = to_ragged_values(id_lists)
    token_bytes = tokens.take(ids)
    if token_bytes.null_count:
        raise ValueError("A token id is not in the vocabulary")
    return pc.binary_join(list_array(token_bytes, offsets), b"")


def _encode_pieces(pieces: pa.Array, vocabulary: BpeVocabulary) -> pa.Array:
    """Encode pieces, starting with one token per byte and writing merged tokens back in place."""
    data, offsets = to_ragged_bytes(pieces)
    ids = vocabulary.byte_ids[data]
    starts = offsets[:-1]
    sizes = np.diff(offsets)

    # A piece already in the vocabulary skips merging, even if no merge sequence would produce it.
    piece_ids = pc.index_in(pieces, vocabulary.tokens).fill_null(-1).to_numpy()
    ids[starts[piece_ids >= 0]], sizes[piece_ids >= 0] = piece_ids[piece_ids >= 0], 1

    buckets = np.where(sizes > 1, np.searchsorted(BUCKET_WIDTHS, sizes), -1)
    for bucket, width in enumerate(BUCKET_WIDTHS):
        rows = np.flatnonzero(buckets == bucket)
        matrix = np.full((len(rows), width + 1), _SENTINEL_ID, np.int32)
        matrix[np.arange(width + 1) < sizes[rows, None]] = ids[
            concat_ranges(starts[rows], sizes[rows])
        ]
        merged = _merge_rows(matrix, vocabulary)
        sizes[rows] = (merged != _SENTINEL_ID).sum(1)
        ids[concat_ranges(starts[rows], sizes[rows])] = merged[merged != _SENTINEL_ID]
    for row in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
        merged = _merge_long_piece(ids[starts[row] : offsets[row + 1]], vocabulary)
        ids[starts[row] : starts[row] + len(merged)], sizes[row] = merged, len(merged)
    return list_array(ids[concat_ranges(starts, sizes)], offsets_of(sizes))


def _merge_rows(ids: np.ndarray, vocabulary: BpeVocabulary) -> np.ndarray:
    """Apply BPE merges to each row until none remain. Each row must end with a padding cell."""
    result, active_rows = np.full_like(ids, _SENTINEL_ID), np.arange(len(ids))
    ranks = vocabulary.merged(ids[:, :-1], ids[:, 1:])
    while len(active_rows):
        merge_pos = ranks.argmin(1)
        min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
        if (done := min_ranks == _SENTINEL_ID).any():
            result[active_rows[done], : ids.shape[1]] = ids[done]
            active_rows, ids, ranks, merge_pos, min_ranks = (
                values[~done]
                for values in (active_rows, ids, ranks, merge_pos, min_ranks)
            )
        rows = np.arange(len(merge_pos))
        prefix_mask = np.arange(ranks.shape[1]) < merge_pos[:, None]
        ids = np.where(prefix_mask, ids[:, :-1], ids[:, 1:])
        ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
        ids[rows, merge_pos] = min_ranks
        for left in (np.maximum(merge_pos - 1, 0), merge_pos):
            ranks[rows, left] = vocabulary.merged(ids[rows, left], ids[rows, left + 1])
    return result


def _merge_long_piece(byte_ids: np.ndarray, vocabulary: BpeVocabulary) -> np.ndarray:
    """Merge one piece in O(n log n), using a heap and a linked list with sentinels at both ends."""
    padded = np.pad(byte_ids, 1, constant_values=_SENTINEL_ID)
    ids = padded.tolist()
    ranks = vocabulary.merged(padded[:-1], padded[1:]).tolist()
    prev_pos = list(range(-1, len(ids)))
    next_pos = list(range(1, len(ids) + 1))
    heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != _SENTINEL_ID)
    while heap:
        rank, pos = heapq.heappop(heap)
        if rank != ranks[pos]:
            continue
        right = next_pos[pos]
        ids[pos], ids[right], ranks[right] = rank, _SENTINEL_ID, _SENTINEL_ID
        next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
        for left in (prev_pos[pos], pos):
            ranks[left] = vocabulary.merged_pair(ids[left], ids[next_pos[left]])
            if ranks[left] != _SENTINEL_ID:
                heapq.heappush(heap, (ranks[left], left))
    return np.int32([token for token in ids if token != _SENTINEL_ID])
