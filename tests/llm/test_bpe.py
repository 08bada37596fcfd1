import hashlib
import os
import random
import sys
import unicodedata

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hashmark.llm import bpe, jobs
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    collect_in_input_order,
    random_words,
)


def build_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def ranks(spark):
    return jobs.read_vocabulary(spark)


@pytest.fixture(scope="module", params=["byte_bpe_50k", "byte_bpe_multi_50k"])
def check(spark, request):
    vocab = bpe.read_ranks(
        spark, f"{os.environ['TOKENIZER_DIR']}/{request.param}.tiktoken"
    )
    encoder = bpe.Encoder(vocab)
    decoder = bpe.Decoder(vocab)
    reference_encode = build_reference_encoder(vocab)

    def assert_encodes_and_decodes(text):
        ids = encoder.encode(pa.array([text]))
        assert ids.to_pylist() == [reference_encode(text)]
        assert decoder.decode(ids).to_pylist() == [text.encode()]

    return assert_encodes_and_decodes


@settings(max_examples=300, deadline=None, database=None)
@given(st.text() | st.text("aehnst' \n0é=-", max_size=80))
def test_token_ids_match_reference_encoder(check, text):
    check(text)


def test_pretokenization_matches_reference_across_unicode_categories(check):
    excluded_categories = ("Cn", "Co", "Cs")
    chars = [
        char
        for char in map(chr, range(sys.maxunicode))
        if unicodedata.category(char) not in excluded_categories
    ]
    check(
        "".join(
            f"a{char}'s {char}  {char}1" for char in chars[:12_000] + chars[12_000::50]
        )
    )


def test_encodes_long_unbroken_pretokens(check):
    rng = random.Random(7)
    for text in (
        "a" * 50_001,
        " " * 20_000 + "x",
        "=" * 20_003,
        "".join(rng.choices("etaoin", k=50_000)),
    ):
        check(text)


def test_token_unreachable_by_merges_only_matches_whole_pretoken():
    vocab = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256, b"cd": 257}
    assert bpe.Encoder(vocab).encode(pa.array(["abc", "abce"])).to_pylist() == [
        [256],
        [97, 98, 99, 101],
    ]


def test_full_cache_does_not_change_token_ids(ranks, monkeypatch):
    monkeypatch.setattr(bpe, "_MEMO_BYTES", 2000)
    rng = random.Random(8)
    encoder = bpe.Encoder(ranks)
    reference_encode = build_reference_encoder(ranks)
    for text in (" ".join(random_words(rng, 100, vocabulary=300)) for _ in range(20)):
        assert encoder.encode(pa.array([text, ""])).to_pylist() == [
            reference_encode(text),
            [],
        ]


def test_unknown_ids_decode_to_null(ranks):
    id_lists = pa.array(
        [[64], [], None, [64, 99_999], [-1], [None]], pa.list_(pa.int32())
    )
    assert bpe.Decoder(ranks).decode(id_lists).to_pylist() == [
        b"a",
        b"",
        b"",
        None,
        None,
        None,
    ]


def test_edge_case_documents_round_trip(spark, ranks):
    rows = [*EDGE_CASE_DOCUMENTS, (1, "A very long text. <|endoftext|>" * 100_000)]
    encoded = bpe.with_token_ids(documents(spark, rows), ranks)
    result = collect_in_input_order(
        encoded.withColumn("again", bpe.decoded(spark, "token_ids", ranks)),
        "n_tokens",
        "again",
    )
    reference_encode = build_reference_encoder(ranks)
    assert result == [
        (len(reference_encode(text or "")), (text or "").encode()) for _, text in rows
    ]


def test_round_trip_job_hashes_token_ids_and_decoded_bytes(spark, medium_dir, ranks):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    reference_encode = build_reference_encoder(ranks)
    rows = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    encoded = [
        (row["doc_id"], reference_encode(row["text"]), row["text"]) for row in rows
    ]
    expected = [
        (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
        for doc_id, ids, text in encoded
    ]
    assert sorted(jobs.bpe_round_trip(spark, medium_dir).collect()) == sorted(expected)
