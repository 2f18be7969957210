"""Tests for importance resampling: weights, sampling distribution and selection on unseen text."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from crowdside.llm.corpus import deterministic_uniform
from crowdside.llm.importance import fit_log_ratios, importance_resample
from crowdside.llm.words import hash_to_slots, tokenize_texts
from tests.llm.corpora import collect_by_id, documents, random_text


def make_log_ratios(word, log_ratio):
    ratios = np.zeros(1 << 16)
    ratios[hash_to_slots(next(tokenize_texts(pa.array([word]))).hashes, 16)] = log_ratio
    return ratios


def test_selects_unseen_documents_similar_to_target(spark):
    rng = random.Random(0)
    target_df = documents(spark, [random_text(rng, words=200) for _ in range(200)])
    texts = [random_text(rng).replace(" ", " " if i % 3 else " | ") for i in range(300)]
    raw_df = documents(spark, texts)
    kept_by_id = collect_by_id(
        importance_resample(raw_df, fit_log_ratios(target_df, raw_df), k=200), "kept"
    )
    assert kept_by_id == {i: i % 3 > 0 for i in range(300)}


def test_drops_documents_with_unseen_toxic_variants_or_repeated_words(spark):
    rng = random.Random(0)

    def make_toxic_text():
        """Return a text with three words that share a synthetic toxic stem but differ in suffix."""
        toxic_words = [f"grobian{rng.getrandbits(32):x}" for _ in range(3)]
        return " ".join([random_text(rng, words=100), *toxic_words])

    def make_repetitive_text():
        return " ".join(
            word for word in random_text(rng, words=50).split() for _ in range(2)
        )

    target_df = documents(spark, [random_text(rng, words=100) for _ in range(300)])
    clean_texts = [random_text(rng, words=100) for _ in range(500)]
    raw_df = documents(
        spark,
        clean_texts
        + [
            make_text()
            for make_text in (make_toxic_text, make_repetitive_text)
            for _ in range(40)
        ],
    )
    kept_by_id = collect_by_id(
        importance_resample(raw_df, fit_log_ratios(target_df, raw_df), k=500), "kept"
    )
    assert kept_by_id == {i: i < 500 for i in range(580)}


def test_log_ratios_are_zero_for_same_distribution_or_empty_corpus(spark):
    rng = random.Random(0)
    raw_df = documents(spark, [random_text(rng, words=100) for _ in range(600)])
    assert not fit_log_ratios(raw_df.where("doc_id < 200"), raw_df).any()
    assert not fit_log_ratios(raw_df, raw_df.limit(0)).any()


def test_sampling_probability_is_proportional_to_weight(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = documents(spark, ["heavy", "light"] * 15_000)
    result = importance_resample(
        docs, make_log_ratios("heavy", math.log(3)), 1000, window_words=1
    )
    actual = collect_by_id(result, "draw_rank", "kept")
    assert sorted(actual.values()) == [
        (rank, rank <= 1000) for rank in range(1, 30_001)
    ]
    assert sum(actual[doc_id][1] for doc_id in range(0, 30_000, 2)) == pytest.approx(
        750, abs=45
    )


def test_weight_uses_full_text_and_blank_rows_are_never_sampled(spark):
    docs = documents(spark, ["other " * 300_000 + "GOOD " * 100_000, "good", None, " "])
    result = importance_resample(
        docs, make_log_ratios("good", 1.0), k=9, window_words=100
    )
    assert list(collect_by_id(result, "log_weight", "draw_rank", "kept").values()) == [
        (25.0, 2, True),
        (100.0, 1, True),
        (None, None, False),
        (None, None, False),
    ]


def test_sample_depends_only_on_seed_when_weights_are_equal(spark):
    docs = documents(spark, ["same"] * 50)
    ratios = fit_log_ratios(docs.limit(0), docs)
    assert np.allclose(ratios, 0)
    baseline, repartitioned, reseeded = (
        collect_by_id(importance_resample(df, ratios, 10, seed=seed), "kept")
        for df, seed in ((docs, 0), (docs.repartition(3), 0), (docs, 1))
    )
    assert baseline == repartitioned != reseeded


def test_unthresholded_ratios_match_reference_ngram_counts_and_gumbel_ranking(spark):
    rng = random.Random(0)
    vocabulary = "a bb cat table tables tabletop tabletops zebra".split()

    def make_corpus(word_weights):
        return [
            " ".join(rng.choices(vocabulary, word_weights, k=rng.randint(2, 30)))
            for _ in range(80)
        ]

    def extract_features(text):
        words = text.split()
        stems = [(size, word[:size]) for word in words for size in (4, 6, 8)]
        return [
            *words,
            *stems,
            False,
            *(a == b for a, b in pairwise(words)),
            *pairwise(words),
        ]

    target_texts = make_corpus(range(1, 9))
    raw_texts = make_corpus(range(8, 0, -1))
    target_counts, raw_counts = (
        Counter(sum(map(extract_features, texts), []))
        for texts in (target_texts, raw_texts)
    )

    def compute_log_weight(text):
        scale = target_counts.total() / raw_counts.total()
        ratios = (
            (target_counts[f] + 0.5) / (raw_counts[f] * scale + 0.5)
            for f in extract_features(text)
        )
        return 4 * sum(map(math.log, ratios)) / len(text.split())

    docs = documents(spark, raw_texts)
    log_weights = list(map(compute_log_weight, raw_texts))
    draws = collect_by_id(
        docs.withColumn("draw", deterministic_uniform("importance", 0)), "draw"
    )
    ranked_ids = sorted(
        draws, key=lambda i: math.log(-math.log(draws[i])) - log_weights[i]
    )
    ratios = fit_log_ratios(
        documents(spark, target_texts), docs, min_evidence=0, min_log_ratio=0
    )
    actual = collect_by_id(
        importance_resample(docs, ratios, 20, window_words=4), "log_weight", "draw_rank"
    )
    assert actual == {
        i: (pytest.approx(log_weights[i]), rank) for rank, i in enumerate(ranked_ids, 1)
    }
    assert ratios.max() > 0
