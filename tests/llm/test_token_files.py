"""Exact round-trip tests for bit packing, token files and the job that writes them."""

from dataclasses import replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import rows
from tillwise.llm.arrays import list_array
from tillwise.llm.bit_packing import (
    IDS_PER_BLOCK,
    TokenFile,
    bits_for,
    pack_ids,
    unpack_ids,
    write_token_file,
)
from tillwise.llm.token_files import TokenizerSpec, read_token_files, write_token_files


@pytest.fixture(scope="module")
def spec(tokenizer_dir):
    return TokenizerSpec.from_file(
        tokenizer_dir / "word_bpe_49k.json", end_id=2, by_word=True
    )


def expected_rows(spec, texts):
    encode = Tokenizer.from_str(spec.definition).encode
    ids = [
        [*encode(text or "", add_special_tokens=False).ids, spec.end_id]
        for text in texts
    ]
    return list(zip(range(len(texts)), accumulate(map(len, ids), initial=0), ids))


@pytest.mark.parametrize("bits", range(1, 32))
def test_ids_are_packed_least_significant_bit_first(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(0, 1 << bits, 20), (1 << bits) - 1
    )
    packed_int = sum(
        int(token_id) << bits * index for index, token_id in enumerate(ids)
    )
    assert pack_ids(ids, bits) == packed_int.to_bytes(3 * bits, "little")
    assert unpack_ids(pack_ids(ids, bits), bits, len(ids)).tolist() == ids.tolist()
    with pytest.raises(ValueError, match="fit"):
        pack_ids(ids + 1, bits)


def test_bit_width_is_minimal_for_vocabulary_size():
    assert list(map(bits_for, (1, 2, 3, 32_000, 32_768, 32_769))) == [
        1,
        1,
        2,
        15,
        15,
        16,
    ]


def test_token_file_supports_random_access():
    ids = np.random.default_rng(0).integers(
        0, 1 << 13, 2 * IDS_PER_BLOCK + 11, np.int32
    )
    token_lists = list_array(ids, np.array([0, 3, 3, len(ids) - 5, len(ids)]))
    batch = pa.record_batch({"doc_id": [None, 4, 6, 9], "token_ids": token_lists})
    sink = pa.BufferOutputStream()
    assert write_token_file(sink, [batch[:1], batch[1:]], 13) == (4, len(ids))
    data = sink.getvalue()
    assert len(data) < len(ids) * 13 / 8 + 250

    file = TokenFile(pa.BufferReader(data))
    assert file.doc_ids == batch["doc_id"] and file.documents(1, 4) == token_lists[1:]
    for start, stop in [
        (0, 0),
        (2, 4),
        (3, 3),
        (IDS_PER_BLOCK, IDS_PER_BLOCK + 9),
        (5, len(ids)),
    ]:
        assert file.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        file.ids(0, len(ids) + 1)
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.BufferReader(data[:-1]))


def test_documents_round_trip_in_id_order_across_files(spark, spec, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(seed, 40)) for seed in range(150)),
    ]
    docs = with_conflicting_columns(documents(spark, texts)).orderBy("text")
    write_token_files(docs, tmp_path / "a b%20", spec, file_text_bytes=1000)
    assert rows(read_token_files(spark, tmp_path / "a b%20")) == expected_rows(
        spec, texts
    )

    files = [
        TokenFile(pa.OSFile(str(path)))
        for path in sorted(tmp_path.glob("a b%20/*.tokens"))
    ]
    assert len(files) > 8 and {file.bits for file in files} == {16}
    assert [doc_id for file in files for doc_id in file.doc_ids.to_pylist()] == [
        *range(len(texts))
    ]


def test_whitespace_preserving_tokenizer_requires_whole_text_encoding(
    spark, tokenizer_dir, tmp_path
):
    path = tokenizer_dir / "byte_bpe_50k.json"
    docs = documents(spark, EDGE_CASE_TEXTS)
    with pytest.raises(ValueError, match="each word"):
        write_token_files(
            docs, tmp_path, TokenizerSpec.from_file(path, 50_256, by_word=True)
        )
    large_end_id_spec = TokenizerSpec.from_file(path, end_id=70_000)
    write_token_files(docs, tmp_path, large_end_id_spec)
    assert rows(read_token_files(spark, tmp_path)) == expected_rows(
        large_end_id_spec, EDGE_CASE_TEXTS
    )


def test_special_tokens_can_be_encoded_as_plain_text(spark, spec, tmp_path):
    docs = documents(spark, ["<|endoftext|>"])
    write_token_files(docs, tmp_path, replace(spec, special_as_text=True))
    assert rows(read_token_files(spark, tmp_path)) == expected_rows(
        spec, ["<| endoftext |>"]
    )


def test_orphan_files_are_ignored_and_output_is_not_overwritten(spark, spec, tmp_path):
    write_token_files(documents(spark, ["a"]), tmp_path, spec)
    # Simulate the partial file left behind when an executor is lost mid-write.
    (tmp_path / "part-000000-0000-lost.tokens").write_bytes(b"partial")
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, ["b"]), tmp_path, spec)
    assert rows(read_token_files(spark, tmp_path)) == expected_rows(spec, ["a"])


def test_handles_null_ids_duplicate_rows_and_empty_input(spark, spec, tmp_path):
    write_token_files(
        documents(spark, ["", None, ""], [5, None, 5]), tmp_path / "odd", spec
    )
    assert rows(read_token_files(spark, tmp_path / "odd")) == [
        (None, 0, [2]),
        (5, 1, [2]),
        (5, 2, [2]),
    ]
    write_token_files(documents(spark, []), tmp_path / "empty", spec)
    assert read_token_files(spark, tmp_path / "empty").isEmpty()
