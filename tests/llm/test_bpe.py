"""Test pre-tokenization against the split regex, ids against tiktoken, and round-trip decoding."""

import base64
import os
import random
import struct
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from airtally.llm import bpe, reports
from airtally.llm.pretokenise import Pretokenizer
from airtally.llm.texts import separated_bytes
from tests.llm.corpora import (
    documents,
    sort_rows,
    edge_case_rows,
    get_executed_plan,
    collect_sorted,
    with_clashing_columns,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def tiktoken_encoding(name=reports.RANK_FILE):
    lines = map(
        bytes.split,
        (Path(os.environ["TOKENIZER_DIR"]) / name).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def library():
    return tiktoken_encoding()


@pytest.fixture(scope="module")
def tokenizer(spark):
    return reports.default_tokenizer(spark)


def assert_same_ids(tokenizer, reference, texts):
    ids, _ = tokenizer.encode(pa.array(texts), {})
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pretokenizer_matches_regex_on_all_short_strings():
    texts = [
        "".join(text)
        for size in range(6)
        for text in product("'srel7! \n", repeat=size)
    ]
    data, bounds = separated_bytes(pa.array(texts))
    starts = Pretokenizer.build().piece_starts(data, bounds)
    joined = data.tobytes().decode()
    pieces = [joined[start:end] for start, end in pairwise([*starts, len(data)])]
    assert pieces == [
        piece for text in texts for piece in [*regex.findall(PATTERN, text), " "]
    ]


def test_encoding_matches_tiktoken_for_every_character(tokenizer, library):
    characters = [chr(cp) for cp in range(0x32400) if not 0xD800 <= cp < 0xE000]
    assert_same_ids(tokenizer, library, ["".join(f"{c}'s  {c}" for c in characters)])


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text() | st.text("'stdmrevl Aé1٣.\n\t\x1c\x85 　🙂"), min_size=1))
def test_encoding_matches_tiktoken_for_arbitrary_text(tokenizer, library, texts):
    assert_same_ids(tokenizer, library, texts)


def test_encoding_matches_tiktoken_across_merge_length_threshold(tokenizer, library):
    rng = random.Random(7)
    alphabets = ["a", "ab", "etaoinshr", "=-", "01", " ", "\n", "语言é"]
    sizes = [*range(1, 70), 1000, 5001]
    texts = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in sizes
    ]
    assert_same_ids(tokenizer, library, [*texts, "<|endoftext|>"])


def test_encoding_matches_tiktoken_with_multilingual_vocabulary(spark):
    name = "byte_bpe_multi_50k.tiktoken"
    tokenizer = bpe.load_tokenizer(spark, str(Path(os.environ["TOKENIZER_DIR"]) / name))
    assert_same_ids(
        tokenizer, tiktoken_encoding(name), ["Привет, мир! 你好 l'été we'll"]
    )


def test_offsets_match_token_byte_positions(tokenizer, library):
    texts = ["", "Grüße,  naïve 🙂 tokenisers", "it's"]
    ids, offsets = tokenizer.encode(pa.array(texts), {})
    for text, token_ids, token_offsets in zip(
        texts, ids.to_pylist(), offsets.to_pylist()
    ):
        spans = [
            text.encode()[start:end] for start, end in pairwise([*token_offsets, None])
        ]
        assert spans == library.decode_tokens_bytes(token_ids)


def test_edge_case_rows_round_trip_without_shuffle(spark, tokenizer, library):
    encoded = bpe.encode(
        with_clashing_columns(documents(spark, edge_case_rows())), tokenizer
    )
    decoded = bpe.decode_tokens("ids", tokenizer).cast("string")
    actual = encoded.select("doc_id", "n_tokens", "ids", decoded)
    texts = [(doc_id, text or "") for doc_id, text, _ in edge_case_rows()]
    expected = [(doc_id, library.encode_ordinary(text), text) for doc_id, text in texts]
    assert collect_sorted(actual) == sort_rows(
        (doc_id, len(ids), ids, text) for doc_id, ids, text in expected
    )
    assert "Exchange" not in get_executed_plan(actual)
    assert collect_sorted(
        bpe.round_trip(documents(spark, edge_case_rows()), tokenizer)
    ) == sort_rows(
        (doc_id, len(ids), struct.pack(f"<{len(ids)}I", *ids), text.encode())
        for doc_id, ids, text in expected
    )


def test_handles_invalid_utf8_and_null_ids(spark, tokenizer):
    # The text is corrupted on purpose: 0xFF never occurs in UTF-8.
    docs = spark.range(1).select(
        col("id").alias("doc_id"), expr("string(x'61FF') AS text")
    )
    null_ids = lit(None).cast("array<int>")
    decoded = (bpe.decode_tokens(ids, tokenizer) for ids in ("ids", null_ids))
    actual = bpe.encode(docs, tokenizer).select(*decoded)
    assert collect_sorted(actual) == [("a�".encode(), b"")]


def test_empty_input_returns_no_tokens(spark, tokenizer):
    encoded = bpe.encode(documents(spark, []), tokenizer)
    assert encoded.select(bpe.decode_tokens("ids", tokenizer)).collect() == []
