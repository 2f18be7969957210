"""Corpus pipeline: language ID, line dedup, near-duplicate removal, mixing and BPE tokenization.

Each stage consumes the previous stage's output and, except for the last, returns the ``documents``
columns; other columns are dropped. Nulls in ``lang``, ``source`` and ``n_chars`` are allowed,
texts are never truncated, and an empty input produces an empty output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdside.llm.bpe import encode_and_decode
from crowdside.llm.corpus import text_or_empty
from crowdside.llm.language import fit_dictionaries, identify_languages
from crowdside.llm.line_dedup import remove_repeated_lines
from crowdside.llm.mixing import replicate_rows
from crowdside.llm.near_dedup import drop_near_duplicates, flag_near_duplicates
from crowdside.llm.queries import (
    limit_arrow_batch_size,
    load_default_ranks,
    mix_by_labels,
    read_corpus,
)
from crowdside.llm.words import WHITESPACE_CHARS
from crowdside.sources.folder import Folder, TemporaryFolder
from crowdside.sources.inputs import repartition_for_parsing
from crowdside.sources.scratch import scratch_path, scratch_root

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Shingle size in words and Jaccard similarity threshold for near-duplicate detection.
SHINGLE_WORDS, SIMILARITY = 5, 0.8


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language and drop documents that cannot be classified.

    The model is fitted on rows that have a ``lang`` label, so all rows are dropped if none has one.
    Null, empty and letterless texts are always dropped, as are ties between two languages.
    Duplicate rows are kept or dropped together.
    """
    docs = _select_document_columns(spark, docs)
    predictions = identify_languages(docs, fit_dictionaries(docs))
    return (
        predictions.where("NOT rejected")
        .withColumn("lang", F.col("lang_pred"))
        .select(COLUMNS)
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines and drop the leftover fragments of duplicate documents.

    A document that loses lines is dropped if no words remain, or if its original text was a
    near-duplicate of an earlier document by the next stage's criteria, since that stage would not
    match the fragment. Other documents keep their remaining lines, however few. Among identical
    lines, the one with the lowest id is kept, in every duplicate of its row. ``n_chars`` is
    recomputed. Texts that were already null or blank are unchanged.
    """
    docs = _select_document_columns(spark, docs)
    cleaned = flag_near_duplicates(
        remove_repeated_lines(docs), docs, SHINGLE_WORDS, SIMILARITY
    )
    is_duplicate_or_blank = F.col("is_later_copy") | ~F.col("text").rlike(
        f"[^{WHITESPACE_CHARS}]"
    )
    filtered = cleaned.where((F.size("removed_lines") == 0) | ~is_duplicate_or_blank)
    return filtered.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster and drop duplicate rows.

    Documents are linked at 80% Jaccard similarity of their five-word shingles. Texts without words
    and rows without an id never match and are always kept.
    """
    return drop_near_duplicates(
        _select_document_columns(spark, docs), SHINGLE_WORDS, SIMILARITY
    )


def soft_mixing(
    spark: SparkSession, docs: DataFrame, sf_dir: str, budget: float | None = None
) -> DataFrame:
    """Sample documents to match the target proportions, with domains learned from ``sf_dir``.

    Samples as many words as the scarcest language allows, or the fraction ``budget`` of them.
    Without labels, all rows are kept. Sampling rates are capped at 1 so that upsampling does not
    reintroduce duplicates. The rate for a null or empty text comes from the domain priors.
    Duplicate rows are kept or dropped together.
    """
    with_rates = mix_by_labels(
        spark, _select_document_columns(spark, docs), sf_dir, budget, max_rate=1.0
    )
    return replicate_rows(with_rates).select(COLUMNS)


def bpe_round_trip(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text and check that ``token_ids`` decode back to it; null counts as empty."""
    return encode_and_decode(
        _select_document_columns(spark, docs), load_default_ranks()
    ).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == text_or_empty().cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("soft_mixing", soft_mixing),
    ("bpe_round_trip", bpe_round_trip),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, keeping only the final output in the scratch folder."""
    with TemporaryFolder(spark, scratch_root(spark)) as temp_folder:
        docs = _apply_stages(
            STAGES[:-1], read_corpus(spark, sf_dir), sf_dir, temp_folder
        )
        return _apply_stages(
            STAGES[-1:], docs, sf_dir, Folder(spark, scratch_path(spark, "corpus"))
        )


def run_with_checkpoints(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Checkpoint each stage's output in ``folder``, skipping stages that are already complete."""
    return _apply_stages(
        STAGES, read_corpus(spark, sf_dir), sf_dir, Folder(spark, folder)
    )


def _apply_stages(
    stages: list, docs: DataFrame, sf_dir: str, folder: Folder
) -> DataFrame:
    spark = docs.sparkSession
    for name, stage in stages:
        if not folder.exists(name):
            staging_name = f"{name}-{uuid.uuid4().hex}.draft"
            stage(spark, repartition_for_parsing(docs), sf_dir).write.parquet(
                folder / staging_name
            )
            folder.rename(staging_name, name)
        docs = spark.read.parquet(folder / name)
    return docs


def _select_document_columns(spark: SparkSession, docs: DataFrame) -> DataFrame:
    limit_arrow_batch_size(spark)
    return docs.select(COLUMNS)
