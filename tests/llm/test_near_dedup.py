"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crowdside.llm import near_dedup
from crowdside.llm.minmax_hash import MinMaxHasher
from crowdside.llm.near_dedup import find_near_duplicates
from tests.llm.corpora import (
    collect_by_id,
    documents,
    replace_random_words,
    is_similar,
    random_text,
    words_of,
)


def brute_force(texts, length, threshold_percent):
    shingle_sets = [
        {
            tuple(words[i : i + length])
            for i in range(max(len(words) - length + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    roots = list(range(len(shingle_sets)))
    for doc_id, shingles in enumerate(shingle_sets):
        for other_id in range(doc_id):
            if roots[other_id] != roots[doc_id] and is_similar(
                shingles, shingle_sets[other_id], threshold_percent
            ):
                min_root, max_root = sorted((roots[other_id], roots[doc_id]))
                roots = [min_root if root == max_root else root for root in roots]
    return {i: (len(shingle_sets[i]), root, root == i) for i, root in enumerate(roots)}


def run_near_dedup(spark, texts, *args, **options):
    result = find_near_duplicates(documents(spark, texts), *args, **options)
    return collect_by_id(result, "n_shingles", "component_id", "kept")


@pytest.mark.parametrize("length, percent, block_docs", [(5, 80, 256), (3, 85, 6)])
def test_components_match_brute_force_regardless_of_block_size(
    spark, length, percent, block_docs
):
    rng = random.Random(length)
    original = random_text(rng, words=100)
    passage = random_text(rng, words=60)
    edit_chain = [random_text(rng, words=90)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    texts = [
        *edit_chain,
        *(replace_random_words(rng, original, rng.randint(1, 3)) for _ in range(80)),
        *(f"{passage} {random_text(rng, words=rng.randint(1, 25))}" for _ in range(50)),
        *[
            None,
            None,
            "",
            " \n",
            "one",
            "ONE\t",
            "one two",
            "two one",
            "É",
            "é",
            edit_chain[3].upper(),
        ],
    ]
    rng.shuffle(texts)
    expected = brute_force(texts, length, percent)
    assert 40 < sum(kept for _, _, kept in expected.values()) < 135
    assert (
        run_near_dedup(spark, texts, length, percent / 100, block_docs=block_docs)
        == expected
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_text(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    base_text = make_text("c", 60_000)
    texts = [
        make_text("a", 22),
        make_text("a", 19),
        make_text("b", 22),
        make_text("b", 18),
    ]
    texts += [
        base_text,
        f"{base_text} {make_text('d', 12_000)}",
        f"{base_text} {make_text('e', 9_000)}",
    ]
    actual = run_near_dedup(spark, texts, 3, 0.85)
    assert [component for _, component, _ in actual.values()] == [0, 0, 2, 3, 4, 5, 4]


@pytest.mark.parametrize(
    "own_words, components", [(1, 1), (55, 1500)], ids=["copies", "quotations"]
)
def test_tile_count_is_bounded_for_large_candidate_group(
    spark, monkeypatch, own_words, components
):
    rng = random.Random(0)
    tile_counts = []
    original_links = near_dedup._links
    passage = random_text(rng, words=200)

    def links_spy(tiles, *args):
        tile_counts.append(tiles.count())
        return original_links(tiles, *args)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    texts = [f"{passage} {random_text(rng, words=own_words)} {i}" for i in range(1500)]
    actual = run_near_dedup(spark, texts, block_docs=16)
    assert len({component for _, component, _ in actual.values()}) == components
    within_blocks, across_blocks = tile_counts
    assert within_blocks < 15 * 1500 and across_blocks == 0


def test_heavily_duplicated_row_is_compared_once(spark):
    text = random_text(random.Random(0))
    docs = documents(spark, [text, f"{text} more"])
    duplicates_df = spark.range(100_000).select(
        F.lit(1).cast("long"), F.lit(f"{text} more")
    )
    counts_df = (
        find_near_duplicates(docs.union(duplicates_df))
        .groupBy("doc_id", "component_id")
        .count()
    )
    assert collect_by_id(counts_df, "component_id", "count") == {
        0: (0, 1),
        1: (0, 100_001),
    }


def test_minmax_hash_is_unbiased_jaccard_estimator():
    rng = np.random.default_rng(0)
    hasher = MinMaxHasher(0.8, 1e-7)
    matches = []
    for _ in range(2000):
        items = rng.integers(0, 2**64, 10, np.uint64)
        signatures = np.stack(
            [hasher.signature(items[:9]), hasher.signature(items[1:])]
        )
        matches.append(signatures[0] == signatures[1])
        assert np.equal(*hasher.bands(signatures)).any()
    for half in np.hsplit(np.array(matches), 2):
        assert half.mean() == pytest.approx(0.8, abs=0.005)
    assert np.mean(matches, axis=1).var() < 0.8 * 0.2 / len(matches[0])
