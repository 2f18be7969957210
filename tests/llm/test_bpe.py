"""Test byte-level BPE against tiktoken on unchunked texts and with encode/decode round trips."""

import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from crowdside.llm.bpe import (
    SPLIT_PATTERN,
    decode_tokens,
    encode_and_decode,
    encode_texts,
)
from crowdside.llm.queries import load_default_ranks
from tests.llm.corpora import collect_by_id, documents
from tests.support import assert_same_rows, create_df, get_executed_plan

TEXT_FRAGMENTS = [
    *"  \n\t\r\xa0　\x1c\x85'.!、。12a",
    "'s",
    "'ll",
    "the",
    "été",
    "期貨",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ranks():
    return load_default_ranks()


@pytest.mark.parametrize("chunk_chars", [1, 7, 32_768])
def test_chunking_preserves_token_ids(spark, ranks, chunk_chars):
    rng = random.Random(chunk_chars)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 60))) for _ in range(1000)
    ] + [None]
    reference_encoding = tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    result_df = decode_tokens(
        encode_texts(documents(spark, texts), ranks, chunk_chars), ranks
    )
    assert list(collect_by_id(result_df, "token_ids", "decoded").values()) == [
        (reference_encoding.encode_ordinary(text or ""), (text or "").encode())
        for text in texts
    ]


def test_all_code_points_match_tiktoken_after_long_run_without_boundary(spark, ranks):
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x110000)])
    texts = ["あ" * 70_000 + chr(0x558) + "'s", "".join(f"あ{c}'s" for c in characters)]
    reference_encoding = tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded_table = (
        encode_texts(documents(spark, texts), ranks, 64).drop("text").toArrow()
    )
    for text, ids in zip(
        texts, encoded_table.sort_by("doc_id")["token_ids"], strict=True
    ):
        assert np.array_equal(ids.values, reference_encoding.encode_to_numpy(text))


def test_very_long_runs_without_boundary_round_trip(spark, ranks):
    docs_df = documents(
        spark, [" " * 1_200_000 + "x", "ab" * 600_000, "some words. " * 100_000]
    )
    result_df = decode_tokens(encode_texts(docs_df, ranks), ranks)
    assert (
        result_df.where(F.col("decoded") == F.col("text").cast("binary")).count() == 3
    )


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, ranks):
    token_id_lists = [[ranks[b"\xe6"]], [], None, [None], [-1], [len(ranks) + 1]]
    result_df = decode_tokens(
        create_df(
            spark, "doc_id long, token_ids array<int>", enumerate(token_id_lists)
        ),
        ranks,
    )
    assert list(collect_by_id(result_df, "decoded").values()) == [
        b"\xe6",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_fused_encode_and_decode_matches_separate_steps(spark, ranks):
    docs_df = documents(spark, ["".join(TEXT_FRAGMENTS) * 20, "", None]).withColumn(
        "decoded", F.lit(1)
    )
    fused_df = encode_and_decode(docs_df, ranks, chunk_chars=7)
    assert get_executed_plan(fused_df).count("ArrowEvalPython") == 1
    assert_same_rows(fused_df, decode_tokens(encode_texts(docs_df, ranks), ranks))
