"""Stored token IDs match the tokenizer's output on full texts, and the Parquet layout supports selective reads."""

import os
import random
import struct
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, rows_of
from tickflow.llm.queries import token_ids
from tickflow.llm.token_store import Layout, TokenStore
from tickflow.llm.tokenizing import Encoder, encoder_for

FRAGMENTS = [
    *"ab1.,' \n\t\r\x85\xa0 　é×\U0001f642",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
    "the",
]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def store(spark, tmp_path):
    return TokenStore(spark, str(tmp_path))


def test_token_ids_and_offsets_match_reference(spark, corpus, encode):
    texts = sorted(read_rows(corpus, "documents", "doc_id", "text"))
    encoded = [(doc_id, [*encode(text), 0]) for doc_id, text in texts]
    start_offsets = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, ids), start in zip(encoded, start_offsets, strict=False)
    ]
    assert_rows(token_ids(spark, corpus), expected)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text(),
        max_size=8,
    )
)
def test_chunking_preserves_token_ids(encode, texts):
    ids, bounds = encoder_for(tokenizer_file().read_text()).encode(
        [text.encode() for text in texts]
    )
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == [
        encode(text) for text in texts
    ]


def test_other_tokenizer_types_encode_without_chunking():
    tokenizer_json = tokenizer_file("word_bpe_49k.json").read_text()
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    ids, bounds = Encoder(tokenizer_json).encode([text.encode() for text in texts])
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == [
        encoding.ids for encoding in expected
    ]


def test_null_ids_sort_first_and_duplicate_rows_are_adjacent(frame, store, encode):
    rows = [(2, "b"), (None, "c"), (2, "a"), (2, "a"), (1, None)]
    store.write(
        with_conflicting_columns(frame(rows, TEXT_SCHEMA), "ids", "part"),
        str(tokenizer_file()),
        end_id=9,
    )
    a_ids, b_ids, c_ids = ([*encode(text), 9] for text in "abc")
    assert_rows(
        store.read(),
        [
            (None, 0, 2, c_ids),
            (1, 2, 1, [9]),
            (2, 3, 2, a_ids),
            (2, 5, 2, a_ids),
            (2, 7, 2, b_ids),
        ],
    )


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
@pytest.mark.usefixtures("as_if_large")
def test_files_are_sorted_indexed_and_split_into_row_groups(
    frame, store, encode, tmp_path, encoding, stored_as
):
    rng = random.Random(2)
    rows = [(doc_id, generate_text(rng, 100)) for doc_id in rng.sample(range(800), 800)]
    store.write(
        frame(rows, TEXT_SCHEMA),
        str(tokenizer_file()),
        layout=Layout(encoding, 8 << 10, 4 << 10, 8),
    )
    files = [pq.ParquetFile(path) for path in sorted(tmp_path.glob("tokens/part-*"))]
    assert [
        doc_id
        for file in files
        for doc_id in file.read(["doc_id"])["doc_id"].to_pylist()
    ] == list(range(800))
    assert len(files) > 1 and all(file.num_row_groups > 1 for file in files)
    doc_id_metadata, ids_metadata = (
        files[0].metadata.row_group(0).column(i) for i in (0, 4)
    )
    assert doc_id_metadata.has_column_index and ids_metadata.has_offset_index
    assert any(stored_as in name for name in ids_metadata.encodings)

    token_stream = [token for _, text in sorted(rows) for token in [*encode(text), 0]]
    chunks = rows_of(
        store.read_positions(40_000, 41_500).orderBy("start").select("ids")
    )
    assert [token for (chunk,) in chunks for token in chunk] == token_stream[
        40_000:41_500
    ]


def test_metadata_lookup_pushes_down_filter_and_prunes_ids_column(frame, store):
    store.write(frame([(1, "a"), (2, "b")], TEXT_SCHEMA), str(tokenizer_file()))
    plan = (
        store.read()
        .filter("doc_id = 2")
        .drop("ids")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "EqualTo(doc_id,2)" in plan and "ids:" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_duplicate_rows_with_null_ids_are_distributed_across_files(
    spark, store, tmp_path
):
    documents = spark.range(6000, numPartitions=16).selectExpr(
        "IF(id % 3 > 0, id, NULL) AS doc_id", "'a' AS text"
    )
    store.write(documents, str(tokenizer_file()))
    assert (
        max(
            pq.ParquetFile(path).metadata.num_rows
            for path in tmp_path.glob("tokens/part-*")
        )
        < 1500
    )
    doc_ids = [None] * 2000 + [i for i in range(6000) if i % 3]
    assert_rows(
        store.read().select("doc_id", "start"),
        zip(doc_ids, range(0, 12_000, 2), strict=True),
    )
