"""Resample a corpus to target domain weights when document domains can only be estimated.

A naive Bayes classifier, trained on a labelled table, gives each document a posterior over the
domains, and its words count towards each domain in that proportion. Projected gradient descent
then fits a sampling rate between zero and a maximum for every document, so that the expected word
count of each domain is as close to its target as possible. Each step is one aggregation over all
documents.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdside.functions.binding import literal_map
from crowdside.llm.corpus import (
    with_batch_columns,
    deterministic_uniform,
    temp_column_name,
    text_or_empty,
    workspace,
)
from crowdside.llm.totals import aggregate_array
from crowdside.llm.words import segment_sums, hash_to_slots, tokenize_texts


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes classifier over hashed word features, with one column per domain."""

    domains: Sequence[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    evidence_words: int

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word count and domain posteriors of each text."""
        feature_bits = len(self.log_likelihoods).bit_length() - 1
        word_counts = np.zeros(len(texts), int)
        logits = np.zeros((len(texts), len(self.domains)))
        for words in tokenize_texts(texts):
            word_counts[words.rows] = words.counts
            word_log_likelihoods = np.take(
                self.log_likelihoods, hash_to_slots(words.hashes, feature_bits), axis=0
            )
            logits[words.rows] = segment_sums(word_log_likelihoods, words.counts)
        logits = (
            logits / np.maximum(word_counts / self.evidence_words, 1)[:, None]
            + self.log_priors
        )
        odds = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
        return word_counts, odds / odds.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, stored as gradient steps that can be replayed for any document.

    ``targets`` and ``expected`` are word counts per domain. They differ if a target is unreachable
    at ``max_rate``, or if gradient descent hit the step limit before it ``converged``.
    """

    classifier: DomainClassifier
    first_rate: float
    max_rate: float
    steps: Sequence[np.ndarray]
    targets: Mapping[str, float]
    expected: Mapping[str, float]
    converged: bool

    @property
    def error(self) -> float:
        """The largest absolute error of any domain, as a fraction of the total target words."""
        errors = (
            abs(self.expected[domain] - target)
            for domain, target in self.targets.items()
        )
        return max(errors, default=0.0) / (sum(self.targets.values()) or 1.0)


def fit_domain_classifier(
    labelled_df: DataFrame,
    feature_bits: int = 16,
    evidence_words: int = 32,
    max_domains: int = 128,
) -> DomainClassifier:
    """Train a classifier to predict ``domain`` from ``text``, using all words of all labelled rows.

    Words are not independent, so a long text would make naive Bayes overconfident. The evidence of
    a whole text is therefore scaled down to that of ``evidence_words`` words. Raises ``ValueError``
    if there are more than ``max_domains`` distinct labels.
    """
    label = F.col("domain").cast("string").alias("domain")
    train_df = labelled_df.select(label, text_or_empty().alias("text")).dropna(
        subset="domain"
    )
    doc_counts = dict(sorted(train_df.groupBy("domain").count().take(max_domains + 1)))
    if len(doc_counts) > max_domains:
        raise ValueError(f"domain has more than {max_domains} different values")

    def accumulate_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for words in tokenize_texts(batch["text"]):
            domains = np.repeat(batch["domain"][words.rows].to_numpy(), words.counts)
            slots = hash_to_slots(words.hashes, feature_bits)
            np.add.at(counts.ravel(), slots * len(doc_counts) + domains, 1)

    domain_to_index = literal_map(
        {domain: index for index, domain in enumerate(doc_counts)}, "int"
    )
    indexed_df = train_df.withColumn("domain", domain_to_index[F.col("domain")])
    counts = aggregate_array(
        indexed_df, accumulate_counts, (1 << feature_bits, len(doc_counts))
    )
    background_probs = (counts.sum(axis=1, keepdims=True) + 1) / (
        counts.sum() + len(counts)
    )
    likelihoods = (counts + len(counts) * background_probs) / (
        counts.sum(axis=0) + len(counts)
    )
    priors = np.array(list(doc_counts.values()), float)
    return DomainClassifier(
        list(doc_counts), np.log(priors), np.log(likelihoods), evidence_words
    )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    budget: float | None = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_steps: int | None = None,
    may_fall_short: Collection[str] = (),
) -> Mixture:
    """Fit sampling rates that split ``budget`` times the corpus word count by domain ``weights``.

    If ``budget`` is None, use the largest budget at which the scarcest domain can still meet its
    target. Domains in ``may_fall_short`` and those that no text clearly belongs to do not limit it.

    A domain without a weight has a target of zero, and weights of unknown domains are ignored. If
    no weight remains, or there are no words, every rate is ``budget``, capped at ``max_rate``.
    Gradient descent stops when a step changes no domain by more than ``tolerance`` times the mean
    target, or after ``max_steps`` if given.
    """
    initial_rate = max_rate if budget is None else min(budget, max_rate)
    if min([initial_rate, *weights.values()]) < 0:
        raise ValueError("budget, max_rate and weights must not be negative")
    domains, steps = classifier.domains, []
    proportions = np.array([weights.get(domain, 0.0) for domain in domains], float)
    if not proportions.any():
        return Mixture(classifier, initial_rate, max_rate, steps, {}, {}, True)
    proportions /= proportions.sum()

    def accumulate_gram(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        word_counts, posteriors = _read_memberships(batch)
        acc += posteriors.T @ (posteriors * word_counts[:, None])

    def accumulate_expected(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        word_counts, posteriors = _read_memberships(batch)
        acc += (
            word_counts * _compute_rates(posteriors, initial_rate, max_rate, steps)
        ) @ posteriors

    def classify(texts: pa.Array) -> list:
        word_counts, posteriors = classifier.predict(texts)
        return [word_counts, list(posteriors)]

    classified_df = with_batch_columns(
        docs, text_or_empty(), classify, "n_words long, posteriors array<double>"
    )
    with workspace(docs.sparkSession) as stage:
        memberships = stage(
            classified_df.select("n_words", "posteriors").hint("rebalance")
        )
        gram = aggregate_array(memberships, accumulate_gram, (len(domains),) * 2, float)
        available = gram.sum(axis=0)
        if budget is None:
            is_separable = 2 * gram.diagonal() > available
            is_limiting = (
                (proportions > 0)
                & is_separable
                & [name not in may_fall_short for name in domains]
            )
            total_words = max_rate * min(
                available[is_limiting] / proportions[is_limiting],
                default=available.sum(),
            )
        else:
            total_words = budget * available.sum()
        targets = proportions * total_words

        # Weighting the squared errors by the inverse Gram matrix makes a step size of one safe.
        # The ridge term damps updates for domains that are indistinguishable or undersupplied.
        ridge = 0.01 * available + np.maximum(targets - max_rate * available, 0)
        preconditioner = np.linalg.pinv(gram + np.diag(ridge), hermitian=True)
        expected, converged = initial_rate * available, False
        while not converged and len(steps) != max_steps:
            steps.append(preconditioner @ (expected - targets))
            previous, expected = expected, aggregate_array(
                memberships, accumulate_expected, len(domains), float
            )
            converged = bool(
                np.abs(expected - previous).max() <= tolerance * targets.mean()
            )

    words_by_domain = (
        dict(zip(domains, words.tolist())) for words in (targets, expected)
    )
    return Mixture(
        classifier, initial_rate, max_rate, steps, *words_by_domain, converged
    )


def assign_rates(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add ``n_words``, ``posteriors`` by domain, ``rate`` and ``copies``.

    ``copies`` is the stochastically rounded rate, so it equals the rate in expectation. The random
    draw depends only on ``doc_id`` and ``seed``; rows with a null id share one draw. Duplicate rows
    each count and get the same result. A null or empty text has zero words, and its posteriors
    equal the priors.
    """
    classifier = mixture.classifier

    def predict_rates(texts: pa.Array) -> list:
        word_counts, posteriors = classifier.predict(texts)
        rates = _compute_rates(
            posteriors, mixture.first_rate, mixture.max_rate, mixture.steps
        )
        return [
            word_counts,
            [list(zip(classifier.domains, row)) for row in posteriors.tolist()],
            rates,
        ]

    schema = "n_words long, posteriors map<string, double>, rate double"
    rated_df = with_batch_columns(docs, text_or_empty(), predict_rates, schema)
    return rated_df.withColumn(
        "copies", F.floor(F.col("rate") + deterministic_uniform("mixing", seed))
    )


def replicate_rows(rated_df: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row ``copies`` times."""
    temp_col = temp_column_name()
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return rated_df.withColumn(temp_col, repeats).drop(temp_col)


def _read_memberships(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    posteriors = batch["posteriors"].flatten().to_numpy().reshape(len(batch), -1)
    return batch["n_words"].to_numpy(), posteriors


def _compute_rates(
    posteriors: np.ndarray,
    initial_rate: float,
    max_rate: float,
    steps: Sequence[np.ndarray],
) -> np.ndarray:
    """Replay the gradient steps, which is cheaper than storing all rates after each step."""
    rates = np.full(len(posteriors), float(initial_rate))
    for step in steps:
        rates = np.clip(rates - posteriors @ step, 0, max_rate)
    return rates
