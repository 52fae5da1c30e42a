"""Token file format: blocks of fixed-width, bit-packed token ids followed by an index.

All numbers are little-endian, and ids are packed least significant bit first.

| Section | Content |
| --- | --- |
| Blocks | Up to ``IDS_PER_BLOCK`` packed ids each, zero-padded to a multiple of eight ids |
| Block positions | int64 token offset of each block, plus the end offset |
| Block offsets | int64 byte offset of each block, plus the end offset |
| Document positions | int64 token offset of each document, plus the end offset |
| Document ids | int64 per non-null document id; documents with a null id are stored first |
| Footer | int64 each: bits per id, block count, document count, non-null id count; then ``MAGIC`` |
"""

import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from tillwise.llm.arrays import list_array, offsets_of, to_ragged_values

MAGIC = b"TOKPACK1"
IDS_PER_BLOCK = 1 << 16

_FOOTER_FORMAT = "<4q8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)


def bits_for(vocabulary_size: int) -> int:
    """Return the minimum bit width needed to represent every id in a vocabulary."""
    if not 0 < vocabulary_size <= 1 << 31:
        raise ValueError(f"A vocabulary has 1 to 2**31 ids, not {vocabulary_size}")
    return max(1, (vocabulary_size - 1).bit_length())


def pack_ids(ids: np.ndarray, bit_width: int) -> bytes:
    """Bit-pack ids. Eight ids fill ``bit_width`` bytes, so each of the eight lanes needs one shift."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < 1 << bit_width:
        raise ValueError(f"A token id does not fit in {bit_width} bits")
    lanes = np.pad(ids, (0, -len(ids) % 8)).astype(np.uint64).reshape(-1, 8)
    packed = np.zeros((len(lanes), bit_width), np.uint8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bit_width, 8)
        shifted = lanes[:, lane] << shift
        for byte in range((shift + bit_width + 7) // 8):
            packed[:, byte_offset + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()


def unpack_ids(packed: bytes, bit_width: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids of a block, using a strided 64-bit view per lane."""
    padded = packed + bytes(bit_width + 8)
    lanes = np.empty((len(packed) // bit_width, 8), np.int32)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bit_width, 8)
        words = np.ndarray(len(lanes), "<u8", padded, byte_offset, (bit_width,))
        lanes[:, lane] = words >> shift & (1 << bit_width) - 1
    return lanes.ravel()[:count]


def write_token_file(
    file: pa.NativeFile, batches: Iterable[pa.RecordBatch], bit_width: int
) -> tuple[int, int]:
    """Write sorted batches of ``doc_id`` and ``token_ids``; return the document and token counts."""
    block_sizes = []
    block_bytes = []
    doc_sizes = []
    doc_ids = []
    for batch in batches:
        ids, offsets = to_ragged_values(batch["token_ids"])
        for start in range(0, len(ids), IDS_PER_BLOCK):
            block = ids[start : start + IDS_PER_BLOCK]
            block_sizes.append(len(block))
            block_bytes.append(file.write(pack_ids(block, bit_width)))
        doc_sizes += np.diff(offsets).tolist()
        doc_ids += batch["doc_id"].drop_null().to_pylist()
    for section in (*map(offsets_of, (block_sizes, block_bytes, doc_sizes)), doc_ids):
        file.write(np.asarray(section, "<i8").tobytes())
    file.write(
        struct.pack(
            _FOOTER_FORMAT,
            bit_width,
            len(block_sizes),
            len(doc_sizes),
            len(doc_ids),
            MAGIC,
        )
    )
    return len(doc_sizes), sum(block_sizes)


class TokenFile:
    """Random-access reader for an open token file. Blocks are read on demand."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - _FOOTER_BYTES
        footer = (
            file.read_at(_FOOTER_BYTES, footer_offset) if footer_offset >= 0 else b""
        )
        if not footer.endswith(MAGIC):
            raise ValueError("This is not a complete token file")
        self.bits, num_blocks, num_docs, num_doc_ids, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        section_ends = np.cumsum(
            [num_blocks + 1, num_blocks + 1, num_docs + 1, num_doc_ids]
        ).tolist()
        index = np.frombuffer(
            file.read_at(8 * section_ends[-1], footer_offset - 8 * section_ends[-1]),
            "<i8",
        )
        self._block_positions, self._block_offsets, self.positions, ids = np.split(
            index, section_ends[:-1]
        )
        self.doc_ids = pa.concat_arrays(
            [pa.nulls(num_docs - num_doc_ids, pa.int64()), pa.array(ids)]
        )
        self._file = file

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)``, ignoring document boundaries."""
        if not 0 <= start <= stop <= self.positions[-1]:
            raise IndexError(f"The file has no ids from {start} to {stop}")
        first_block = np.searchsorted(self._block_positions, start, "right") - 1
        blocks = map(
            self._block,
            range(first_block, np.searchsorted(self._block_positions, stop)),
        )
        offset = self._block_positions[first_block]
        return np.concatenate([np.zeros(0, np.int32), *blocks])[
            start - offset : stop - offset
        ]

    def documents(self, start: int, stop: int) -> pa.Array:
        """Read one list of token ids for each document index in ``[start, stop)``."""
        positions = self.positions[start : stop + 1]
        return list_array(
            self.ids(positions[0], positions[-1]), positions - positions[0]
        )

    def _block(self, block_index: int) -> np.ndarray:
        start, stop = self._block_offsets[block_index : block_index + 2].tolist()
        count = (
            self._block_positions[block_index + 1] - self._block_positions[block_index]
        )
        return unpack_ids(self._file.read_at(stop - start, start), self.bits, count)
