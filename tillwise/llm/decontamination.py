"""Detect and remove benchmark contamination using one FM-index per shard of training text.

Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A window is
``window_size`` consecutive words of a benchmark item; a shorter item forms a single window, unless
it has no words. A document word is a hit if it falls within any occurrence of a window.

Each task indexes its documents shard by shard, runs a backward search for every window, locates
the matches and merges them into spans. Documents are never shuffled, so duplicates and frequent
passages cannot cause skew.

Null and empty texts have no words and no hits. Very long texts are indexed without splitting. A
row's result depends only on its text, so duplicate rows get identical results. Items that share an
``item_id`` are listed once, and items with a null id produce hits but are not listed. An empty
benchmark matches nothing.
"""

from collections.abc import Callable, Iterable, Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    ALPHANUMERIC,
    Words,
    binary_array,
    blockwise_udf,
    to_ragged_bytes,
    list_array,
    offsets_of,
    row_indices,
    concat_ranges,
    row_sums,
    split_words,
    struct_array,
    iter_text_blocks,
)
from tillwise.llm.fm_index import FmIndex
from tillwise.llm.shared_files import open_shared_file
from tillwise.storage import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
MAX_BROADCAST_BYTES = 32 << 20

_SPAN_SCHEMA = "struct<first_word long, end_word long, first_byte long, end_byte long>"
_OVERLAP_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans array<{_SPAN_SCHEMA}>"
)

# Terminates each document in the indexed sequence; word symbols start above this value.
_SEPARATOR = 1

ItemReader = Callable[[], Iterable[pa.RecordBatch]]


def benchmark_overlap(
    text: Column | str,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> Column:
    """Return a struct describing a text's overlap with a benchmark of ``item_id`` and ``text`` rows.

    It contains ``n_words``, ``n_hit``, the matched ``item_ids`` sorted as strings, and the merged
    ``spans`` of hit words. Spans use zero-based, end-exclusive word and UTF-8 byte offsets.
    """
    read_items = _make_item_reader(benchmark, max_broadcast_bytes)

    def search_shard(texts: pa.Array) -> pa.Array:
        return _compute_shard_overlaps(texts, read_items(), window_size)

    return blockwise_udf(search_shard, _OVERLAP_SCHEMA, shard_bytes)(text)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Keep the rows whose ``text`` has no benchmark hits, with all columns unchanged."""
    return docs.filter(benchmark_overlap("text", benchmark, window_size)["n_hit"] == 0)


def remove_benchmark_passages(
    text: Column | str, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> Column:
    """Remove spans of hit words from the text, preserving all other bytes. Null stays null."""
    read_items = _make_item_reader(benchmark, MAX_BROADCAST_BYTES)

    def remove_spans(texts: pa.Array) -> pa.Array:
        data, offsets = to_ragged_bytes(texts)
        spans = _compute_shard_overlaps(texts, read_items(), window_size).field("spans")
        starts, ends = (
            spans.values.field(name).to_numpy() for name in ("first_byte", "end_byte")
        )
        keep_mask = np.ones(len(data), bool)
        keep_mask[
            concat_ranges(
                offsets[row_indices(spans.offsets.to_numpy())] + starts, ends - starts
            )
        ] = False
        cleaned = binary_array(
            data[keep_mask], offsets_of(row_sums(keep_mask, offsets))
        ).cast(pa.string())
        return pc.if_else(texts.is_valid(), cleaned, None)

    return blockwise_udf(remove_spans, "string", SHARD_BYTES)(text)


def _make_item_reader(benchmark: DataFrame, max_broadcast_bytes: int) -> ItemReader:
    """Ship a small benchmark in the task closure, or stream a large one from shared storage."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    size_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws("", "item_id", "text")) + 8)
    ).first()[0]
    if (size_bytes or 0) <= max_broadcast_bytes:
        batches = items.toArrow().combine_chunks().to_batches()
        return lambda: batches
    files = [unquote(uri) for uri in materialize(items).inputFiles()]

    def stream_batches() -> Iterator[pa.RecordBatch]:
        for uri in files:
            with open_shared_file(uri) as file:
                yield from pq.ParquetFile(file).iter_batches(4096, use_threads=False)

    return stream_batches


def _compute_shard_overlaps(
    texts: pa.Array, items: Iterable[pa.RecordBatch], window_size: int
) -> pa.Array:
    """Index one shard and search it for the benchmark items, one block at a time."""
    words = split_words(texts, ALPHANUMERIC)
    index = FmIndex(
        np.insert(words.ids + _SEPARATOR + 1, words.offsets[1:], _SEPARATOR)
    )
    # End position of the longest match starting at each word.
    match_ends = np.zeros(len(words.ids), np.int64)
    item_ids = [set() for _ in range(len(texts))]
    for block in iter_text_blocks(items):
        starts, ends, item_ids_by_row = _find_window_matches(
            index, words, block, window_size
        )
        np.maximum.at(match_ends, starts, ends)
        for row, matched_ids in zip(*item_ids_by_row.to_pydict().values()):
            item_ids[row].update(matched_ids)
    hit_mask = np.maximum.accumulate(match_ends) > np.arange(len(match_ends))
    return struct_array(
        n_words=np.diff(words.offsets),
        n_hit=row_sums(hit_mask, words.offsets),
        item_ids=pa.array(map(sorted, item_ids), pa.list_(pa.string())),
        spans=_merge_hit_spans(hit_mask, words, to_ragged_bytes(texts)[1]),
    )


def _find_window_matches(
    index: FmIndex, words: Words, items: pa.RecordBatch, window_size: int
) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Return the start and end of each window match in the shard, and the matched item ids per row."""
    item_words = split_words(items["text"], ALPHANUMERIC)
    symbol_lookup = pc.add(
        pc.index_in(item_words.vocabulary, words.vocabulary), _SEPARATOR + 1
    )
    symbols = symbol_lookup.fill_null(-1).to_numpy()[item_words.ids]
    lengths = np.diff(item_words.offsets)
    window_counts = np.where(lengths > 0, np.maximum(lengths - window_size + 1, 1), 0)
    item_indices = row_indices(offsets_of(window_counts))
    sizes = np.minimum(lengths, window_size)[item_indices]
    range_starts, counts = index.search(
        symbols, concat_ranges(item_words.offsets[:-1], window_counts), sizes
    )

    # Deduplicate identical windows across items so that each is located only once.
    matches = np.stack([range_starts, counts, sizes])[:, counts > 0]
    item_indices = item_indices[counts > 0]
    (range_starts, counts, sizes), window_to_match = np.unique(
        matches, axis=1, return_inverse=True
    )
    match_ids = row_indices(offsets_of(counts))
    positions = index.locate(concat_ranges(range_starts, counts))
    rows = (
        np.searchsorted(
            words.offsets + np.arange(len(words.offsets)), positions, "right"
        )
        - 1
    )

    doc_matches = _distinct_rows(match=match_ids, row=rows)
    item_matches = _distinct_rows(
        match=window_to_match.ravel(), item_id=items["item_id"].take(item_indices)
    )
    pairs = doc_matches.join(item_matches, "match", use_threads=False)
    item_ids_by_row = pairs.group_by("row", use_threads=False).aggregate(
        [("item_id", "distinct")]
    )
    return positions - rows, positions - rows + sizes[match_ids], item_ids_by_row


def _distinct_rows(**columns: np.ndarray | pa.Array) -> pa.Table:
    return pa.table(columns).group_by(list(columns), use_threads=False).aggregate([])


def _merge_hit_spans(
    hit_mask: np.ndarray, words: Words, text_starts: np.ndarray
) -> pa.Array:
    """Merge consecutive hit words into maximal spans within each text."""
    continues_span = np.zeros(len(hit_mask) + 1, bool)
    continues_span[1:-1] = hit_mask[1:] & hit_mask[:-1]
    continues_span[words.offsets] = False
    first_words = np.flatnonzero(hit_mask & ~continues_span[:-1])
    last_words = np.flatnonzero(hit_mask & ~continues_span[1:])
    offsets = np.searchsorted(first_words, words.offsets)
    rows = row_indices(offsets)
    spans = struct_array(
        first_word=first_words - words.offsets[rows],
        end_word=last_words + 1 - words.offsets[rows],
        first_byte=words.starts[first_words] - text_starts[rows],
        end_byte=words.ends[last_words] - text_starts[rows],
    )
    return list_array(spans, offsets)
