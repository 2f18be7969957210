"""Tests for word and n-gram hashing, and for array aggregation across rows."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from crowdside.llm.totals import aggregate_array
from crowdside.llm.words import hash_ngrams, tokenize_texts
from tests.llm.corpora import words_of

TEXT_FRAGMENTS = [*"aAÉé\0\xa0 \t\n\v\f\r\x1c", "abcdefg", "ABCDEFGH"]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=6
)


def assert_one_to_one(hashes, values):
    assert len(hashes) == len(values)
    assert len(set(hashes)) == len(set(values)) == len(set(zip(hashes, values)))


@given(TEXTS_STRATEGY, st.integers(1, 5))
@settings(deadline=None, database=None, max_examples=300)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, ngram_size):
    expected = [
        tuple(words[start : start + ngram_size])
        for words in filter(None, map(words_of, texts))
        for start in range(max(len(words) - ngram_size + 1, 1))
    ]
    chunks = list(tokenize_texts(pa.array(texts, pa.string())))
    assert_one_to_one(
        [h for chunk in chunks for h in hash_ngrams(chunk, ngram_size)[0]], expected
    )
    assert [n for chunk in chunks for n in np.diff(chunk.line_bounds)] == [
        len(words_of(line)) for text in texts for line in text.split("\n")
    ]


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_stem_hashes_are_equal_iff_word_prefixes_are_equal(texts):
    prefix_lengths = (2, 7, 9)
    chunks = list(tokenize_texts(pa.array(texts, pa.string()), prefix_lengths))
    assert_one_to_one(
        [
            h
            for i in range(len(prefix_lengths))
            for chunk in chunks
            for h in chunk.stems[i]
        ],
        [
            (length, word[:length])
            for length in prefix_lengths
            for text in texts
            for word in words_of(text)
        ],
    )


def test_hash_of_very_long_word_depends_on_every_byte():
    texts = ["a" * 300_000 + middle + "a" * 300_000 for middle in ("bc", "cb", "bc")]
    chunks = list(tokenize_texts(pa.array(texts)))
    assert [chunk.rows for chunk in chunks] == [slice(0, 1), slice(1, 2), slice(2, 3)]
    assert_one_to_one([h for chunk in chunks for h in chunk.hashes], texts)


def test_aggregate_array_sums_across_partitions_and_chunks(spark):
    def update_counts(acc, batch):
        np.add.at(acc, batch["id"].to_numpy() % 70_001, 1)

    counts = aggregate_array(
        spark.range(200_000, numPartitions=5), update_counts, 70_001
    )
    assert np.array_equal(counts, np.bincount(np.arange(200_000) % 70_001))
