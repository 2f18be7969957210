"""Tests for soft-membership domain mixing: posteriors on unseen text and sampled word totals."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from crowdside.llm import mixing
from tests.llm.corpora import SYLLABLES, documents, random_text
from tests.support import create_df, collect_rows, collect_sorted_values

LANGS = ["ka"] * 1400 + ["be"] * 400 + ["zh"] * 200


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(0)
    rows = [(lang, random_text(rng, lang)) for lang in list(SYLLABLES) * 100] + [
        (None, "x"),
        ("ka", None),
    ]
    labelled_df = create_df(spark, "domain string, text string", rows)
    return mixing.fit_domain_classifier(labelled_df, feature_bits=12, evidence_words=4)


@pytest.fixture(scope="module")
def docs(spark):
    """One document per entry in ``LANGS``, followed by 200 that mix two languages equally."""
    rng = random.Random(1)
    texts = [random_text(rng, lang, rng.randint(30, 60)) for lang in LANGS]
    return documents(
        spark,
        texts
        + [f"{random_text(rng, 'ka')} {random_text(rng, 'be')}" for _ in range(200)],
    )


def count_words_by_domain(rows, weight_column):
    return {
        lang: sum(
            row[weight_column] * row["n_words"] * dict(row["posteriors"])[lang]
            for row in rows
        )
        for lang in SYLLABLES
    }


def test_expected_and_sampled_word_counts_match_targets(docs, classifier):
    mixture = mixing.fit_mixture(
        docs, classifier, {"ka": 2, "be": 1, "zh": 1, "unknown": 9}, 0.8
    )
    rates_df = mixing.assign_rates(docs, mixture)
    rows = collect_rows(rates_df.orderBy("doc_id"))
    total_words = sum(len(row["text"].split()) for row in rows)
    targets = {
        "ka": 0.4 * total_words,
        "be": 0.2 * total_words,
        "zh": 0.2 * total_words,
    }

    assert mixture.converged and mixture.targets == pytest.approx(targets)
    assert count_words_by_domain(rows, "rate") == pytest.approx(mixture.expected)
    assert count_words_by_domain(rows, "rate") == pytest.approx(targets, rel=0.002)
    assert count_words_by_domain(rows, "copies") == pytest.approx(targets, rel=0.08)
    assert collect_sorted_values(mixing.replicate_rows(rates_df), "doc_id") == [
        row["doc_id"] for row in rows for _ in range(row["copies"])
    ]

    predictions = [max(row["posteriors"], key=lambda entry: entry[1]) for row in rows]
    assert (
        np.mean([lang == predicted for lang, (predicted, _) in zip(LANGS, predictions)])
        > 0.99
    )
    assert np.mean([posterior for _, posterior in predictions[len(LANGS) :]]) < 0.7


def test_rates_stay_within_bounds_when_target_is_infeasible(docs, classifier):
    mixture = mixing.fit_mixture(docs, classifier, {"zh": 1}, max_rate=2.0, max_steps=3)
    rates = [
        row["rate"]
        for row in collect_rows(mixing.assign_rates(docs, mixture).orderBy("doc_id"))
    ]
    assert (min(rates), max(rates)) == (0, 2)
    assert {rate for rate, lang in zip(rates, LANGS) if lang == "zh"} == {2}
    assert mixture.expected["zh"] < 0.5 * mixture.targets["zh"]


@pytest.mark.parametrize(
    "evidence_words, leaked", [(32, 0.0), (4, 0.1)], ids=["sharp", "soft"]
)
def test_missing_domain_leaves_other_domains_on_target(
    docs, classifier, evidence_words, leaked
):
    """Soft posteriors attribute a small share of every document to the missing domain."""
    classifier = replace(classifier, evidence_words=evidence_words)
    weights = dict.fromkeys(SYLLABLES, 1)
    mixture = mixing.fit_mixture(docs.where("doc_id < 1800"), classifier, weights)
    fraction_of_target = {
        lang: mixture.expected[lang] / mixture.targets[lang] for lang in SYLLABLES
    }
    assert fraction_of_target == pytest.approx(
        {"ka": 1, "be": 1, "zh": leaked}, abs=0.05
    )


def test_reports_non_convergence_when_max_steps_is_reached(docs, classifier):
    assert not mixing.fit_mixture(docs, classifier, {"be": 1}, max_steps=1).converged


def test_every_rate_equals_budget_without_labels(spark):
    docs = documents(spark, ["some words", None, ""])
    classifier = mixing.fit_domain_classifier(
        create_df(spark, "domain string, text string", [])
    )
    rates_df = mixing.assign_rates(
        docs, mixing.fit_mixture(docs, classifier, {"ka": 1}, budget=2.0)
    )
    assert collect_sorted_values(rates_df, "n_words", "posteriors", "copies") == [
        (0, [], 2),
        (0, [], 2),
        (2, [], 2),
    ]


def test_inferred_budget_is_maximum_allowed_by_smallest_domain(docs, classifier):
    classifier, weights = replace(classifier, evidence_words=32), dict.fromkeys(
        SYLLABLES, 1
    )
    monolingual_df = docs.where(f"doc_id < {len(LANGS)}")
    word_counts = Counter()
    for lang, (_, text) in zip(
        LANGS, collect_sorted_values(monolingual_df, "doc_id", "text")
    ):
        word_counts[lang] += len(text.split())

    def fit_without_upsampling(df, **options):
        return mixing.fit_mixture(df, classifier, weights, None, 1.0, **options)

    balanced = fit_without_upsampling(monolingual_df)
    lenient = fit_without_upsampling(monolingual_df, may_fall_short=["zh"])
    assert balanced.expected == pytest.approx(
        dict.fromkeys(word_counts, word_counts["zh"]), rel=0.01
    )
    assert lenient.expected == pytest.approx(
        {**word_counts, "ka": word_counts["be"]}, rel=0.01
    )
    assert balanced.error < 0.01 < lenient.error
    assert fit_without_upsampling(monolingual_df.where("doc_id < 1400")).expected[
        "ka"
    ] == pytest.approx(word_counts["ka"], 0.01)


def test_posteriors_and_totals_match_reference_naive_bayes_and_dense_fit(spark):
    rng = random.Random(2)
    n_slots = 1 << 16
    domains = ["x", "y", "z"]
    word_weights = {
        domain: [rng.random() ** 3 for _ in "abcdefgh"] for domain in domains
    }
    rows = [
        (
            domain,
            " ".join(
                rng.choices("abcdefgh", word_weights[domain], k=rng.randint(5, 9000))
            ),
        )
        for domain in rng.choices(domains, [5, 3, 2], k=60)
    ]
    domain_counts = {
        d: Counter(" ".join(text for label, text in rows if label == d).split())
        for d in domains
    }
    corpus_counts = sum(domain_counts.values(), Counter())

    def compute_posteriors(word_counts):
        def compute_logit(domain):
            word_priors = (
                (corpus_counts[word] + 1) / (corpus_counts.total() + n_slots)
                for word in word_counts
            )
            smoothed_counts = (
                domain_counts[domain][word] + n_slots * prior
                for word, prior in zip(word_counts, word_priors)
            )
            log_probs = np.log(
                np.array(list(smoothed_counts))
                / (domain_counts[domain].total() + n_slots)
            )
            scaled_log_likelihood = (
                log_probs
                @ list(word_counts.values())
                / max(word_counts.total() / 32, 1)
            )
            return scaled_log_likelihood + np.log(
                sum(label == domain for label, _ in rows)
            )

        odds = np.exp(list(map(compute_logit, domains)))
        return odds / odds.sum()

    bags_of_words = [Counter(text.split()) for _, text in rows]
    expected = np.array(list(map(compute_posteriors, bags_of_words)))
    matrix = expected.T * [bag.total() for bag in bags_of_words]
    targets = np.full(3, matrix.sum() / 3)
    rates = np.ones(len(rows))
    step_size = 1 / np.linalg.norm(matrix, 2) ** 2
    for _ in range(20_000):
        rates = np.clip(rates - step_size * (matrix @ rates - targets) @ matrix, 0, 4)

    docs = documents(spark, [text for _, text in rows])
    classifier = mixing.fit_domain_classifier(
        create_df(spark, "domain string, text string", rows)
    )
    mixture = mixing.fit_mixture(docs, classifier, dict.fromkeys(domains, 1))
    actual = collect_rows(mixing.assign_rates(docs, mixture).orderBy("doc_id"))
    assert np.array(
        [[p for _, p in row["posteriors"]] for row in actual]
    ) == pytest.approx(expected)
    assert matrix @ [row["rate"] for row in actual] == pytest.approx(
        matrix @ rates, rel=0.002
    )
