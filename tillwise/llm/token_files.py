"""Write a tokenized corpus as bit-packed binary files, and read it back.

Documents are range-partitioned by ``doc_id``, and each task tokenizes its partition and streams it
to files in the ``bit_packing`` format. Every task attempt uses unique file names, and the Parquet
table ``manifest``, committed by Spark, lists the files from successful attempts. A lost executor
can therefore leave an orphan file, but never a partial or duplicated document.

A null or empty text is stored as just the end token, and long texts are not truncated. Null ids
sort first. Rows with duplicate ids are all stored, ordered by a hash of their text. Other columns
are ignored. An empty table produces an empty manifest.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillwise.llm.arrays import (
    BLOCK_BYTES,
    list_array,
    to_little_endian_bytes,
    offsets_of,
    run_start_mask,
    split_words,
    iter_text_blocks,
    to_ragged_values,
)
from tillwise.llm.bit_packing import TokenFile, bits_for, write_token_file
from tillwise.llm.frames import select_id_and_text
from tillwise.llm.shared_files import create_shared_file, open_shared_file
from tillwise.storage import absolute_path, join_path

FILE_TEXT_BYTES = 256 << 20

_MANIFEST_SCHEMA = "task int, number int, file string, n_documents long, n_ids long"
_IDS_PER_READ = 1 << 20
_WORDS_PER_CALL = 64
_WORD_CACHE_BYTES = 48 << 20


@dataclass(frozen=True)
class TokenizerSpec:
    """A JSON tokenizer definition for the ``tokenizers`` library, with encoding options.

    Set ``by_word`` only if the tokenizer drops ASCII whitespace and never merges across it.
    The token ids are then the same, but each worker can cache words instead of re-encoding them.

    Special token strings in the text are encoded as those tokens unless ``special_as_text`` is set.
    """

    definition: str
    end_id: int
    by_word: bool = False
    special_as_text: bool = False

    @classmethod
    def from_file(cls, path: str, end_id: int, **options: bool) -> "TokenizerSpec":
        """Load a tokenizer JSON file. The file does not need to be accessible to executors."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, **options)


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    spec: TokenizerSpec,
    file_text_bytes: int = FILE_TEXT_BYTES,
) -> None:
    """Write each document's token ids, followed by the end token, in ascending ``doc_id`` order.

    ``output_dir`` must be shared by all executors and must not already contain a manifest. Each
    file holds the token ids for up to roughly ``file_text_bytes`` of text.
    """
    output_dir = absolute_path(docs.sparkSession, output_dir)
    bit_width = bits_for(_CachedEncoder(spec).vocabulary_size())
    block_bytes = min(BLOCK_BYTES, file_text_bytes)
    # Python workers keep their copy of a broadcast between tasks, so the encoder is reused.
    encoder_cache = docs.sparkSession.sparkContext.broadcast([])

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex
        if not encoder_cache.value:
            encoder_cache.value.append(_CachedEncoder(spec))
        blocks = map(
            encoder_cache.value[0].encode, iter_text_blocks(batches, block_bytes)
        )
        for file_index, first_block in enumerate(blocks):
            filename = f"part-{partition_id:06}-{file_index:04}-{attempt_id}.tokens"
            with create_shared_file(f"{output_dir}/{filename}") as file:
                next_blocks = islice(blocks, file_text_bytes // block_bytes - 1)
                n_documents, n_ids = write_token_file(
                    file, chain([first_block], next_blocks), bit_width
                )
            entry = {
                "task": np.int32([partition_id]),
                "number": np.int32([file_index]),
                "file": [filename],
            }
            yield pa.record_batch(
                entry | {"n_documents": [n_documents], "n_ids": [n_ids]}
            )

    sort_keys = ["doc_id", "tie_break"]
    (
        select_id_and_text(docs)
        .withColumn("tie_break", F.xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
        .write.parquet(join_path(output_dir, "manifest"))
    )


def read_token_files(
    spark: SparkSession, input_dir: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``token_ids`` and ``start`` (its global token offset).

    ``token_ids`` is an array, or with ``as_bytes`` a binary value of little-endian 32-bit integers.
    """
    input_dir, ids_type = absolute_path(spark, input_dir), (
        "binary" if as_bytes else "array<int>"
    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_shared_file(f"{input_dir}/{entry['file']}") as file:
                yield from _iter_document_batches(
                    TokenFile(file), entry["start"], as_bytes
                )

    # The manifest has one row per file, so a running total over an unpartitioned window is cheap.
    file_window = Window.orderBy("task", "number")
    return (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(join_path(input_dir, "manifest"))
        .select(
            "file", (F.sum("n_ids").over(file_window) - F.col("n_ids")).alias("start")
        )
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
        .mapInArrow(read_partition, f"doc_id long, start long, token_ids {ids_type}")
    )


def _iter_document_batches(
    token_file: TokenFile, base_offset: int, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    batch_starts = np.flatnonzero(
        run_start_mask(token_file.positions[:-1] // _IDS_PER_READ)
    ).tolist()
    for start, stop in zip(batch_starts, [*batch_starts[1:], len(token_file.doc_ids)]):
        ids = token_file.documents(start, stop)
        yield pa.record_batch(
            {
                "doc_id": token_file.doc_ids[start:stop],
                "start": base_offset + token_file.positions[start:stop],
                "token_ids": to_little_endian_bytes(ids) if as_bytes else ids,
            }
        )


class _CachedEncoder:
    """A tokenizer wrapper with a size-bounded cache of encoded words."""

    def __init__(self, spec: TokenizerSpec):
        self._spec = spec
        self._tokenizer = Tokenizer.from_str(spec.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = spec.special_as_text
        self._forget_words()
        probe = pa.array([" It's  two\twords,\n\nor 10 more. "])
        if spec.by_word and self._by_word(probe) != self._whole(probe):
            raise ValueError("This tokenizer does not encode each word on its own")

    def vocabulary_size(self) -> int:
        return max(self._spec.end_id, *self._tokenizer.get_vocab().values()) + 1

    def encode(self, block: pa.RecordBatch) -> pa.RecordBatch:
        encode = self._by_word if self._spec.by_word else self._whole
        ids, offsets = to_ragged_values(encode(block["text"]))
        terminated_ids = np.insert(ids, offsets[1:], self._spec.end_id)
        token_ids = list_array(terminated_ids, offsets + np.arange(len(offsets)))
        return pa.record_batch({"doc_id": block["doc_id"], "token_ids": token_ids})

    def _whole(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(t, add_special_tokens=False)
            for t in texts.to_pylist()
        )
        return pa.array((encoding.ids for encoding in encodings), pa.list_(pa.int32()))

    def _by_word(self, texts: pa.Array) -> pa.Array:
        if self._words.nbytes + self._word_ids.nbytes > _WORD_CACHE_BYTES:
            self._forget_words()
        words = split_words(texts, lower=False)
        matches = pc.index_in(self._words, words.vocabulary)
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._learn_words(words.vocabulary.take(cache_misses))
        ids, offsets = to_ragged_values(
            self._word_ids.take(cache_indices).take(words.ids)
        )
        return list_array(ids, offsets[words.offsets])

    def _learn_words(self, words: pa.Array) -> None:
        """Encode words in batches and cache them, assigning each token to the word it starts in."""
        texts = words.cast(pa.string())
        word_starts = offsets_of(pc.utf8_length(texts).to_numpy() + 1)
        word_strings = texts.to_numpy(zero_copy_only=False)
        ids = []
        token_starts = []
        for i in range(0, len(words), _WORDS_PER_CALL):
            batch, batch_offset = word_strings[i : i + _WORDS_PER_CALL], int(
                word_starts[i]
            )
            encoding = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            ids += encoding.ids
            token_starts += [batch_offset + start for start, _ in encoding.offsets]
        encoded = list_array(np.int32(ids), np.searchsorted(token_starts, word_starts))
        self._words, self._word_ids = (
            pa.concat_arrays([self._words, words]),
            pa.concat_arrays([self._word_ids, encoded]),
        )

    def _forget_words(self) -> None:
        self._words, self._word_ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )
