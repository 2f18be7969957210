"""Predefined corpus queries, each a function of ``(spark, sf_dir)``.

``sf_dir`` contains ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``labels.parquet``
(doc_id, quality, toxic) for a subset of the documents, ``pages.parquet`` (page_id, url, html) and
``embeddings.parquet`` (vec_id, embedding).
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdside.llm import bpe, importance, language, mixing, secret_scan, whitening
from crowdside.llm.block_naming import find_exact_duplicates
from crowdside.llm.line_dedup import remove_repeated_lines
from crowdside.llm.main_text import extract_main_text
from crowdside.llm.near_dedup import find_near_duplicates
from crowdside.llm.pii import find_pii
from crowdside.llm.pii_seeds import SEED_KINDS
from crowdside.llm.spans import format_spans, filter_spans_by_kind
from crowdside.operators.skew import join_broadcast_or_salted
from crowdside.sources.inputs import repartition_for_parsing
from crowdside.sources.scratch import checkpoint

_log = logging.getLogger(__name__)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Target mixture weights. High-quality text has one domain per language; low-quality text has one.
LOW_QUALITY = "low_quality"
DOMAIN_WEIGHTS = {"en": 3.0, LOW_QUALITY: 0.3}
OTHER_LANGUAGE_WEIGHT = 1.0
_TARGET_ERROR_WARN_THRESHOLD = 0.01

# Fixed-point quantization of embeddings: the scale, the zero point, and the magnitude bound below
# which a quantized value is exactly representable as a double.
_FIXED_STEPS = 1024
_FIXED_ZERO = 100_000
_FIXED_BOUND = 2.0**42

# Batches of whole documents need a size limit in bytes to bound Python worker memory.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB, unless the session already configures a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def read_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all documents, repartitioned across the available cores."""
    limit_arrow_batch_size(spark)
    return repartition_for_parsing(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def load_default_ranks(tokenizer_dir: str | None = None) -> bpe.Ranks:
    """Load the multilingual BPE ranks from ``tokenizer_dir``, by default ``$TOKENIZER_DIR``."""
    return bpe.read_ranks(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))


def read_labelled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the documents that have a row in ``labels``, joined with ``quality`` and ``toxic``."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select(
        "doc_id", "quality", "toxic"
    )
    docs = read_corpus(spark, sf_dir).select("doc_id", "text", "lang")
    return join_broadcast_or_salted(docs, labels, ["doc_id"], labels.count())


def mix_by_labels(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    budget: float | None,
    max_rate: float,
) -> DataFrame:
    """Add sampling rates that target ``DOMAIN_WEIGHTS``, using domains learnt from the labels.

    ``target_error`` measures the deviation from the targets, and a large one is also logged as a
    warning. A shortage of low-quality text never limits the budget.
    """
    domain = F.when(F.col("quality") == 1, F.col("lang")).when(
        F.col("quality") == 0, LOW_QUALITY
    )
    labelled = read_labelled_documents(spark, sf_dir).withColumn("domain", domain)
    classifier = mixing.fit_domain_classifier(labelled)
    weights = {
        name: DOMAIN_WEIGHTS.get(name, OTHER_LANGUAGE_WEIGHT)
        for name in classifier.domains
    }
    mixture = mixing.fit_mixture(
        docs, classifier, weights, budget, max_rate, may_fall_short=[LOW_QUALITY]
    )
    if mixture.error > _TARGET_ERROR_WARN_THRESHOLD:
        _log.warning(
            "the mixture has %s instead of %s", mixture.expected, mixture.targets
        )
    return mixing.assign_rates(docs, mixture).withColumn(
        "target_error", F.lit(mixture.error)
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line, and report which were removed."""
    return remove_repeated_lines(read_corpus(spark, sf_dir)).select(
        "doc_id",
        "text",
        "n_lines",
        F.size("removed_lines").alias("n_removed"),
        "removed_lines",
    )


def quality_resampling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Importance-resample documents toward those labelled high-quality and non-toxic.

    The sampling fraction is their share of the labelled documents, plus one standard error so that
    sampling noise in the labels drops few clean documents. Without labels, all documents are kept.
    """
    docs = read_corpus(spark, sf_dir)
    labelled = read_labelled_documents(spark, sf_dir)
    is_target = (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    indicator = is_target.cast("int")
    upper_bound = F.avg(indicator) + F.sqrt(
        F.try_divide(F.var_pop(indicator), F.count(indicator))
    )
    fraction = labelled.select(F.coalesce(upper_bound, F.lit(1.0))).first()[0]
    log_ratios = importance.fit_log_ratios(labelled.where(is_target), docs)
    resampled = importance.importance_resample(
        docs, log_ratios, round(fraction * docs.count())
    )
    return resampled.select("doc_id", "log_weight", "draw_rank", "kept")


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the first one with the same text, with the duplicate group's size."""
    return find_exact_duplicates(read_corpus(spark, sf_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = keep_id AS kept, sha256(normalised) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalised
    FROM documents)
WINDOW same AS (PARTITION BY normalised)"""


def secret_scans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's credential spans, with counts and a digest of the generic kinds."""
    findings = secret_scan.find_secrets(read_corpus(spark, sf_dir))
    return _build_span_report(
        findings, [rule.kind for rule in secret_scan.GENERIC_RULES]
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and the decoded text."""
    ranks = load_default_ranks()
    encoded = bpe.encode_texts(read_corpus(spark, sf_dir), ranks)
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return bpe.decode_tokens(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def soft_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's sampling rate, capped at four, for a corpus-sized mixture."""
    with_rates = mix_by_labels(
        spark, read_corpus(spark, sf_dir), sf_dir, budget=1.0, max_rate=4.0
    )
    return with_rates.select(
        "doc_id", "source", "n_words", "posteriors", "rate", "copies", "target_error"
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% marked ``held_out`` from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_corpus(spark, sf_dir).withColumn("held_out", held_out)
    dictionaries = language.fit_dictionaries(docs.where(~F.col("held_out")))
    return language.identify_languages(docs, dictionaries).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents by three-word shingle Jaccard similarity >= 0.85 and flag those to keep."""
    clustered = find_near_duplicates(
        read_corpus(spark, sf_dir), shingle_words=3, similarity=0.85
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM words)
    WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place = 0 OR place + 3 <= n),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other_id FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other_id
    FROM reached JOIN links ON links.doc_id = reached.other_id)
SELECT doc_id, n_shingles, min(other_id) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles"""


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the seed kinds."""
    return _build_span_report(find_pii(read_corpus(spark, sf_dir)), SEED_KINDS)


def embedding_whitening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first eight whitened components of each fixed-point embedding, one per row.

    Vectors with a value that cannot be quantized are dropped. ``deviation`` is a vector's exact
    squared distance from the mean, times ``n`` squared; it is null on 64-bit overflow.
    """
    limit_arrow_batch_size(spark)
    embedding = F.col("embedding").cast("array<double>")
    fixed_point = F.transform(
        embedding, lambda x: F.floor(_FIXED_STEPS * x) + _FIXED_ZERO
    )
    quantized = checkpoint(
        spark.read.parquet(f"{sf_dir}/embeddings.parquet")
        .where(F.forall(embedding, lambda x: F.abs(x) < _FIXED_BOUND))
        .select("vec_id", fixed_point.alias("embedding"))
    )
    model = whitening.fit_whitening(quantized, components=8)
    quantized = quantized.where(F.size("embedding") == len(model.mean))
    whitened = whitening.whiten(quantized, model)
    error = whitening.identity_error(whitened, len(model.variances))
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    return (
        whitened.withColumn("deviation", _scaled_deviation(quantized, model.size))
        .select(
            "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(model.size).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, "place").alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )


def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text, without boilerplate."""
    limit_arrow_batch_size(spark)
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select(
        "page_id", "url", "html"
    )
    return extract_main_text(repartition_for_parsing(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def _scaled_deviation(quantized: DataFrame, size: int) -> Column:
    by_dimension = (
        quantized.select(F.posexplode("embedding")).groupBy("pos").agg(F.sum("col"))
    )
    sums = F.from_json(
        F.lit(str([s for _, s in sorted(by_dimension.collect())])), "array<long>"
    )
    n, zero = F.lit(size), F.lit(0).cast("long")
    diffs = F.zip_with(
        "embedding", sums, lambda x, s: F.try_subtract(F.try_multiply(x, n), s)
    )
    return F.aggregate(
        diffs, zero, lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff))
    )


def _build_span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    spans = F.col("spans")
    return findings.select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(spans, [kind])).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans_by_kind(spans, base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )
