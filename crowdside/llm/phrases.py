"""Count occurrences of short phrases in a corpus, matching only letters and ignoring A-Z case."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdside.llm.corpus import Stage, with_batch_columns, map_batches
from crowdside.llm.totals import aggregate_array
from crowdside.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    mask_non_letters,
    hash_ngrams,
    hash_to_slots,
    tokenize_texts,
)

_NGRAM_LENGTHS = (1, 2, 3)
_FILTER_BITS = 22

_LONG_WORD = re.compile(rb" ([^ ]{65,})")
_DIGITS_AS_LETTERS = bytes.maketrans(b"0123456789", b"ghijklmnop")


def plain_words(text: str) -> bytes:
    """Normalise a text for phrase matching, replacing each very long word with its digest."""

    def hash_word(match: re.Match) -> bytes:
        return b" " + xxhash.xxh3_128_hexdigest(match[1]).encode().translate(
            _DIGITS_AS_LETTERS
        )

    return _LONG_WORD.sub(hash_word, b" " + mask_non_letters(text).lower())[1:]


def with_occurrences(
    phrases: DataFrame, phrase_col: str, texts: DataFrame, stage: Stage
) -> DataFrame:
    """Return the ``phrases`` (one to three words) found in ``texts``, with their ``occurrences``.

    There may be too many phrases to broadcast, so a fixed-size Bloom filter is broadcast instead
    and a join removes its false positives.
    """

    def hash_phrases(batch: pa.Array) -> list[np.ndarray]:
        hashes = np.zeros(len(batch), np.uint64)
        for words in _tokenize(batch):
            ngrams = (hash_ngrams(words, length) for length in _NGRAM_LENGTHS)
            first_hashes = [
                ngram_hashes[counts_to_offsets(counts)[:-1]]
                for ngram_hashes, counts in ngrams
            ]
            hashes[words.rows] = np.choose(words.counts - 1, first_hashes)
        return [hashes.view(np.int64)]

    def add_to_filter(slots: np.ndarray, batch: pa.RecordBatch) -> None:
        slots[
            hash_to_slots(batch["phrase"].to_numpy().view(np.uint64), _FILTER_BITS)
        ] = 1

    hashed_phrases = stage(
        with_batch_columns(phrases, F.col(phrase_col), hash_phrases, "phrase long")
    )
    filter_slots = aggregate_array(
        hashed_phrases.select("phrase"), add_to_filter, 1 << _FILTER_BITS, np.int32
    )
    bloom_filter = texts.sparkSession.sparkContext.broadcast(filter_slots > 0)

    def count_ngrams(batch: pa.RecordBatch) -> Iterator[tuple]:
        ngrams = (
            hash_ngrams(words, length)[0]
            for words in _tokenize(batch["text"])
            for length in _NGRAM_LENGTHS
        )
        candidates = [
            hashes[bloom_filter.value[hash_to_slots(hashes, _FILTER_BITS)]]
            for hashes in ngrams
        ]
        yield np.unique(np.concatenate(candidates).view(np.int64), return_counts=True)

    partial_counts = map_batches(
        texts.select("text"), count_ngrams, "phrase long, count long"
    )
    totals = partial_counts.groupBy("phrase").agg(F.sum("count").alias("occurrences"))
    return hashed_phrases.join(totals, "phrase").drop("phrase")


def _tokenize(texts: pa.Array) -> Iterator[TokenizedTexts]:
    return tokenize_texts(
        pa.array(map(plain_words, texts.to_pylist()), pa.large_binary())
    )
