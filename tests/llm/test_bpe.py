import random
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_passthrough_columns_unchanged,
    make_edge_case_documents,
    to_multiset,
    create_documents_df,
    get_executed_plan,
    generate_text,
)
from voyagemart.llm import bpe
from voyagemart.llm.bpe import SPLIT_PATTERN, Tokenizer, decode_ids, encode_texts
from voyagemart.llm.queries import load_multilingual_tokenizer
from voyagemart.llm.rank_queue import RankQueue


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_multilingual_tokenizer(spark)


def encode_with_tiktoken(tokenizer, texts):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


def assert_encodes_like_tiktoken(tokenizer, texts):
    assert tokenizer.encode(
        pa.array(texts, pa.string())
    ).to_pylist() == encode_with_tiktoken(tokenizer, texts)


def test_queue_pops_buckets_in_rank_order():
    ranks = [
        *random.Random(7).choices(range(300_000), k=500),
        0,
        63,
        64,
        4095,
        4096,
        299_999,
        64,
    ]
    queue = RankQueue(300_000)
    for position, rank in enumerate(ranks):
        queue.push(rank, np.array([position]))
    popped = []
    while queue:
        rank, positions = queue.pop()
        popped += [(rank, position) for position in positions]
    assert popped == sorted((rank, position) for position, rank in enumerate(ranks))


def test_mixed_scripts_and_long_pre_tokens_match_tiktoken(tokenizer):
    rng = random.Random(7)
    parts = [
        *"ab'stdé漢字 \n\t\r\x0b\x1c\x85  　1٣½🙂́.-",
        "'ll",
        "  ",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(500)]
    texts += [
        "a" * 5001,
        " " * 3000 + "x",
        "-=" * 2000,
        "".join(rng.choices("etaoinshr", k=20_000)),
    ]
    assert_encodes_like_tiktoken(tokenizer, texts)


def test_letters_and_digits_from_newer_unicode_versions_split_like_tiktoken():
    unassigned_chars = (
        chr(code)
        for code in range(sys.maxunicode + 1)
        if unicodedata.category(chr(code)) == "Cn"
    )
    texts = [
        f"a{char}'s 1{char}"
        for char in regex.findall(r"[\p{L}\p{N}]", "".join(unassigned_chars))
    ]
    # The contraction is a single token only if the preceding character is classified as a letter or digit.
    vocab = [*(bytes([value]) for value in range(256)), b"'s"]
    assert_encodes_like_tiktoken(
        Tokenizer({token_bytes: rank for rank, token_bytes in enumerate(vocab)}), texts
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab ", max_size=60), max_size=4),
)
def test_arbitrary_merge_ranks_match_tiktoken(tokens, texts):
    vocab = [bytes([value]) for value in range(256)] + [
        token.encode() for token in tokens
    ]
    assert_encodes_like_tiktoken(
        Tokenizer({token_bytes: rank for rank, token_bytes in enumerate(vocab)}), texts
    )


def test_block_length_does_not_affect_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "_BLOCK_LENGTH", 1000)
    assert_encodes_like_tiktoken(
        tokenizer, [generate_text(seed) for seed in range(9)] + [""]
    )


def test_edge_case_rows_round_trip(spark, tokenizer):
    decoded_df = decode_ids(
        encode_texts(create_documents_df(spark, make_edge_case_documents()), tokenizer),
        tokenizer,
    )
    assert "Exchange" not in get_executed_plan(decoded_df)
    rows = decoded_df.collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        make_edge_case_documents()
    )
    assert all(row.decoded == (row.text or "").encode() for row in rows)
    # Skip the longest pre-token, which takes tiktoken quadratic time to encode.
    comparable_rows = [row for row in rows if row.doc_id != 9006]
    assert [row.token_ids for row in comparable_rows] == encode_with_tiktoken(
        tokenizer, [row.text for row in comparable_rows]
    )
    assert_passthrough_columns_unchanged(rows, "token_ids")


def test_unknown_ids_decode_to_null(spark, tokenizer):
    lead_byte_id = tokenizer.ranks[b"\xc3"]
    rows = [
        ([lead_byte_id],),
        (None,),
        ([],),
        ([lead_byte_id, None],),
        ([10**6],),
        ([-1],),
    ]
    ids_df = spark.createDataFrame(rows, "ids array<bigint>")
    decoded = decode_ids(ids_df.coalesce(1), tokenizer, ids="ids").collect()
    assert [row.decoded for row in decoded] == [b"\xc3", None, b"", None, None, None]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        decode_ids(
            encode_texts(create_documents_df(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )
