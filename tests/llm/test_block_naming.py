"""Test exact deduplication against a reference that groups by the full normalised text."""

import hashlib
import random
import re

import pytest

from crowdside.llm import block_naming
from crowdside.llm.block_naming import find_exact_duplicates
from tests.llm.corpora import collect_by_id, documents

RESULT_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


def brute_force(texts):
    normalised = [
        re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode() for text in texts
    ]
    return {
        i: (
            normalised.index(t),
            normalised.count(t),
            normalised.index(t) == i,
            hashlib.sha256(t).hexdigest(),
        )
        for i, t in enumerate(normalised)
    }


@pytest.mark.parametrize("buckets", [1, 1 << 24], ids=["every hash collides", "usual"])
def test_matches_brute_force_with_heavily_duplicated_text(spark, monkeypatch, buckets):
    monkeypatch.setattr(block_naming, "_BUCKETS", buckets)
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aaaab é\n\0", k=rng.randint(0, 10))) for _ in range(600)
    ]
    texts += [
        None,
        " ",
        "\t\r",
        "a\xa0b",
        "a \v\fb",
        "A b",
        "aaaa",
        "aaaaaaaa",
    ] + ["copy of a"] * 300
    result_df = find_exact_duplicates(documents(spark, texts), block_bytes=4)
    assert collect_by_id(result_df, *RESULT_COLUMNS) == brute_force(texts)


def test_distinguishes_long_texts_that_differ_only_in_suffix(spark):
    texts = [
        f"{'word ' * 60_000}{suffix}" for suffix in ("a", "b", " \n" * 100_000 + "a")
    ]
    result_df = find_exact_duplicates(documents(spark, texts), block_bytes=1 << 16)
    assert collect_by_id(result_df, *RESULT_COLUMNS) == brute_force(texts)


def test_identities_do_not_depend_on_partitioning(spark, configure):
    docs_df = documents(spark, [f"text {i % 7}" for i in range(20)])
    expected = collect_by_id(find_exact_duplicates(docs_df, block_bytes=4), "identity")
    configure("spark.sql.shuffle.partitions", 3)
    assert (
        collect_by_id(
            find_exact_duplicates(docs_df.repartition(5), block_bytes=4), "identity"
        )
        == expected
    )
