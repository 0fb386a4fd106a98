"""Test Stream VByte with known values and round trips, and stored token IDs against whole-text tokenization."""

import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakeshape.llm import stream_vbyte
from lakeshape.llm.queries import BYTE_BPE_FILE, stored_token_ids, tokenizer_path
from lakeshape.llm.token_files import read_token_files, write_token_files
from lakeshape.llm.tokenizing import load_encoder
from tests.llm.corpus import as_frame, generate_clean_documents
from tests.support import assert_rows, collect_records

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u200b.,!'<é×ß1😀",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path(BYTE_BPE_FILE))


def test_control_bytes_precede_data_bytes():
    encoded = stream_vbyte.encode([1, 0x100, 0x10000, 0x1000000, 0xFF])
    assert encoded.hex(" ") == "e4 00 01 00 01 00 00 01 00 00 00 01 ff"


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24])
    )
)
def test_uint32_values_round_trip(values):
    assert (
        stream_vbyte.decode(stream_vbyte.encode(values), len(values)).tolist() == values
    )


def test_per_word_encoding_matches_whole_text_tokenization(tokenizer):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(10))) for _ in range(20_000)
    ]
    texts += [f"a{chr(code_point)}b {chr(code_point)}" for code_point in range(0x600)]
    encoder = load_encoder(
        Path(tokenizer_path(BYTE_BPE_FILE)).read_text(encoding="utf-8"), "<u4"
    )
    for text, ids in zip(
        texts, encoder.encode(pa.array(texts), 7).to_pylist(), strict=True
    ):
        assert np.frombuffer(ids, "<u4").tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            7,
        ], text


def test_edge_case_documents_round_trip_through_files_in_order(
    spark, odd_corpus, odd_rows, tokenizer, tmp_path
):
    output_dir = tmp_path / "tokens"
    stored = sorted(
        collect_records(stored_token_ids(spark, odd_corpus, str(output_dir))),
        key=lambda row: row["start"],
    )
    ids = [
        np.array(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for row in odd_rows
    ]
    expected = [
        (row["doc_id"], len(tokens), zlib.crc32(tokens))
        for row, tokens in zip(odd_rows, ids, strict=True)
    ]
    actual = [(row["doc_id"], row["n_tokens"], row["ids_crc32"]) for row in stored]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert [row["doc_id"] for row in stored] == [
        None,
        None,
        *sorted(row["doc_id"] for row in stored[2:]),
    ]
    assert [row["start"] for row in stored] == [
        0,
        *accumulate(row["n_tokens"] for row in stored[:-1]),
    ]

    counts = np.bincount(np.concatenate(ids), minlength=tokenizer.get_vocab_size())
    assert (
        np.diff(counts[np.fromfile(output_dir / "ids_by_rank.u32", "<u4")]) <= 0
    ).all()
    assert (
        sum(file.stat().st_size for file in output_dir.glob("*.svb"))
        < 1.4 * counts.sum()
    )


def test_handles_other_tokenizers_large_ids_and_orphaned_part_files(spark, tmp_path):
    rows = generate_clean_documents(20)
    output_dir = tmp_path / "tokens"
    file = tokenizer_path("word_bpe_49k.json")
    write_token_files(as_frame(spark, rows), str(output_dir), file, end_id=70_000)
    (output_dir / "part-0000000-999999.svb").write_text(
        "made up: what a lost task left behind"
    )
    encodings = Tokenizer.from_file(file).encode_batch(
        [row["text"] for row in rows], add_special_tokens=False
    )
    expected = [
        (n, np.array([*encoding.ids, 70_000], "<u4").tobytes())
        for n, encoding in enumerate(encodings)
    ]
    assert_rows(read_token_files(spark, str(output_dir)).drop("start"), expected)
    with pytest.raises(FileExistsError):
        write_token_files(as_frame(spark, rows), str(output_dir), file)
