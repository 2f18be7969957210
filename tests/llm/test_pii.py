"""Tests for PII detection. All addresses, numbers and handles are synthetic."""

import random
import re
from types import SimpleNamespace

import pytest

from crowdside.llm import pii_seeds
from crowdside.llm.phrases import plain_words
from crowdside.llm.pii import _make_pattern_extractor, find_pii
from crowdside.llm.pii_seeds import SEED_KINDS, find_candidate_spans, find_seed_spans
from crowdside.llm.spans import redact
from tests.llm.corpora import as_tuples, collect_by_id, documents, random_text
from tests.support import create_df, collect_sorted_values

TEXT_FRAGMENTS = [
    *"@@...-- _+(a0é٣",
    "b.c",
    "@x.org",
    "1.2",
    ".255",
    ".256",
    "+1 (",
    "555",
    "4242 4242",
    "0000",
]


def brute_force(text):
    def extract_digits(value):
        return [int(c) for c in value if c.isdigit()]

    def is_card_number(value):
        reversed_digits = extract_digits(value)[::-1]
        luhn_sum = sum(reversed_digits[::2]) + sum(
            2 * d - 9 * (d > 4) for d in reversed_digits[1::2]
        )
        return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda ip: max(map(int, ip.split("."))) < 256,
        ),
        (r"[0-9]([\x20-]?[0-9])+", is_card_number),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda phone: 9 <= len(extract_digits(phone)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(SEED_KINDS, rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def run_identifier_discovery(spark, texts, **options):
    rows_by_id = collect_by_id(
        find_pii(documents(spark, texts), **options), "text", "spans"
    )
    return {
        text[start:end]
        for text, spans in rows_by_id.values()
        for kind, start, end in as_tuples(spans)
        if kind == "identifier"
    }


def test_seed_spans_match_reference_regexes():
    rng, seen_kinds = random.Random(0), set()
    for _ in range(20_000):
        text = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 25)))
        assert find_seed_spans(text) == brute_force(text), text
        seen_kinds |= {kind for kind, _, _ in find_seed_spans(text)}
    assert seen_kinds == set(SEED_KINDS)


def test_bootstrap_learns_new_patterns_from_discovered_values(spark):
    handles = {f"@user_{i}" for i in range(8)}
    texts = [
        *(f"You can reach me at person{i}@example.org" for i in range(40)),
        *(f"Please REACH ME AT: {handle}" for handle in handles),
        *(f"my handle is {handle}" for handle in [*handles, "@newcomer"]),
        *(f"the order number {100_000 + i} was shipped" for i in range(40)),
        *(f"the order number 10.0.0.{i} was shipped" for i in range(5)),
        "reach me at home",
    ]
    assert run_identifier_discovery(spark, texts, iterations=1) == handles
    assert run_identifier_discovery(spark, texts) == handles | {"@newcomer"}


@pytest.mark.parametrize(
    "text, expected",
    [
        ("a well-known word and/or ____", []),
        ("jdoe_42, j_doe, @jd, j.doe or 7", ["jdoe_42", "j_doe", "@jd", "j.doe", "7"]),
        ("(555 010 0000)", ["555 010 0000"]),
        ("(555) 010-0000", ["(555) 010-0000", "010-0000"]),
        ("+1 (0)55 / 01 (23)", ["+1 (0)55 / 01 (23)"]),
        ("555\n010. 0000", ["555", "010", "0000"]),
        ("12 10.0.0.1 34", ["12", "34"]),
        ("jdoe[AT]example(dot)org, not word(s)", ["jdoe[AT]example(dot)org"]),
    ],
)
def test_candidates_exclude_plain_words_and_seeds(text, expected):
    assert [
        text[start:end]
        for start, end in find_candidate_spans(text, find_seed_spans(text))
    ] == expected


def test_detects_full_span_of_multi_token_and_short_values(spark):
    distinctive_values = ["555 010 0000", "(555) 010-0000", "jdoe_42", "j_doe", "jd7"]
    expected = {
        **{f"reach me at person{i}@example.org": [] for i in range(60)},
        **{
            f"reach me at {value}": [value]
            for value in [*distinctive_values, "4711", "j.doe"]
        },
        **{f"{value} again": [value] for value in distinctive_values},
        **{f"reach me at u_{letter}": [f"u_{letter}"] for letter in "abcdefgh"},
        **{f"my handle is u_{letter}": [f"u_{letter}"] for letter in "abcdefghi"},
        "reach me at 010-0199 7 days a week": ["010-0199 7"],
        "010-0199 2 times": ["010-0199"],
        "reach me at home": [],
        "4711 crates of item_9 weigh 120 000 kg": [],
    }
    actual = collect_by_id(find_pii(documents(spark, list(expected))), "text", "spans")
    assert {
        text: [
            text[start:end]
            for kind, start, end in as_tuples(spans)
            if kind == "identifier"
        ]
        for text, spans in actual.values()
    } == expected


def test_duplicate_seeds_do_not_increase_pattern_support(spark):
    assert (
        run_identifier_discovery(
            spark, ["write to one@example.org"] * 300 + ["write to AB-123456"]
        )
        == set()
    )


def test_frequent_word_is_rejected_as_pattern_despite_seed_support(spark):
    texts = [*(f"The person{i}@example.org" for i in range(20)), "the AB-123456"]
    assert run_identifier_discovery(spark, texts) == {"AB-123456"}
    assert (
        run_identifier_discovery(spark, [*texts, "(the) cat saw THE dog. " * 1000])
        == set()
    )


def test_spans_use_code_point_offsets_in_very_long_texts(spark):
    filler = "a" * 400_000 + " " + "7" * 400_000 + " 𝒵"
    texts = [f"{filler} +1 (555) 010-0000 or a@example.org", "version 4.0", None, ""]
    result = find_pii(documents(spark, texts))
    assert list(map(as_tuples, collect_by_id(result, "spans").values())) == [
        [("email", 800_025, 800_038), ("phone", 800_004, 800_021)],
        *[[]] * 3,
    ]
    assert collect_by_id(redact(result), "text")[0] == f"{filler} [PHONE] or [EMAIL]"


def reference_bootstrap(occurrences, seeds):
    """Return the non-seed values discovered by bootstrapping over (context, value) pairs."""
    values_by_context, scores = {}, dict.fromkeys(seeds, 1.0)
    for context, value in occurrences:
        values_by_context.setdefault(context, set()).add(value)
    while True:
        error_probs = {}
        for values in values_by_context.values():
            confidence = sum(scores.get(value, 0) for value in values) / (
                len(values) + 1
            )
            if confidence >= 0.7 and len(values & scores.keys()) >= 3:
                error_probs |= {
                    value: error_probs.get(value, 1) * (1 - confidence)
                    for value in values
                }
        if error_probs.keys() <= scores.keys():
            return scores.keys() - seeds
        scores = {
            value: 1 - error_prob for value, error_prob in error_probs.items()
        } | dict.fromkeys(seeds, 1.0)


def test_chain_of_six_contexts_matches_reference_bootstrap(spark):
    """Each context reaches the confidence threshold only once the previous one's handles are found."""
    seeds = [f"person{i}@example.org" for i in range(30)]
    handles = [[f"@u{hop}_{i}" for i in range(10)] for hop in range(6)]
    previous_values = [[f"first{i}@example.org" for i in range(10)], *handles]
    occurrences = [
        (context, value)
        for context, new_handles, known_values in zip(
            ["ka", "ki", "ku", "ke", "ko", "ky"], handles, previous_values
        )
        for value in [*seeds, *new_handles, *known_values]
    ]
    occurrences += [
        ("order", value) for value in [*handles[0], *(f"no_{i}" for i in range(30))]
    ]
    actual = run_identifier_discovery(
        spark, [f"{context} {'=' * 200} {value}" for context, value in occurrences]
    )
    assert (
        actual
        == reference_bootstrap(occurrences, {*seeds, *previous_values[0]})
        == set(sum(handles, []))
    )


def test_context_uses_nearest_words_on_line_regardless_of_distance_or_length():
    rng = random.Random(0)
    fragments = [*" \n.7Aaé𝒵[", "Word", "9" * 150, "x" * 70]
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=rng.randint(1, 25)))
        start = rng.randrange(len(text))
        if text[start] != "\n":
            left = plain_words(text[:start].rpartition("\n")[2]).decode().split()
            right = plain_words(text[start + 1 :].partition("\n")[0]).decode().split()
            assert _make_pattern_extractor(text)(start, start + 1) == [
                *(" ".join([*left[-n:], "_"]) for n in (1, 2, 3) if n <= len(left)),
                *(" ".join(["_", *right[:n]]) for n in (2, 3) if n <= len(right)),
            ]


def test_recall_and_precision_on_held_out_identifier_formats(spark, record_property):
    rng = random.Random(0)
    pii_contexts = [
        "reach me at {} if",
        "my contact is {} and",
        "send it to {} today",
        "ping {} now",
    ]
    neutral_contexts = ["the part {} fits", "see section {} for", "it costs {} in all"]

    def make_values(count, *templates):
        return [
            rng.choice(templates).format(rng.randrange(10**4, 10**7))
            for _ in range(count)
        ]

    def make_text(value, contexts, noise_contexts):
        """Embed the value in random text, using a context of the opposite class 5% of the time."""
        context = rng.choice(noise_contexts if rng.random() < 0.05 else contexts)
        return f"{random_text(rng, words=8)} {context.format(value)} {random_text(rng, words=8)}"

    seeds = make_values(1600, "u{}@example.org", "+1 555 {}0")
    held_out = make_values(200, "@handle{}", "user_{}", "KX-{}", "u{}[at]example")
    negatives = make_values(600, "P-{}", "{}.50", "rev_{}")
    texts = [
        make_text(value, pii_contexts, neutral_contexts) for value in seeds + held_out
    ]
    detected = run_identifier_discovery(
        spark,
        texts
        + [make_text(value, neutral_contexts, pii_contexts) for value in negatives],
    )
    true_positives = len(detected.intersection(held_out))
    recall = true_positives / len(set(held_out))
    precision = true_positives / len(detected)
    record_property("recall and precision", (recall, precision))
    assert recall >= 0.9 and precision >= 0.8


def test_plain_words_are_not_tokenised(monkeypatch):
    pattern, seen_tokens = pii_seeds._TOKEN, []

    def finditer_spy(*args):
        for token in pattern.finditer(*args):
            seen_tokens.append(token[0])
            yield token

    monkeypatch.setattr(pii_seeds, "_TOKEN", SimpleNamespace(finditer=finditer_spy))
    words = "Déjà vu, well-known and/or plain. " * 100
    assert len(list(find_candidate_spans(f"{words}jdoe_42 {words}", []))) == 1
    assert seen_tokens == ["jdoe_42"]


def test_skipping_plain_words_preserves_all_candidates(monkeypatch):
    rng = random.Random(0)
    fragments = [
        *TEXT_FRAGMENTS,
        *"  \n\t\xa0/)]²½字７𝟗𠀀😀",
        "word",
        "[at]",
        "(DOT)",
        "{At}",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(20_000)
    ]

    def collect_candidates():
        return [
            list(find_candidate_spans(text, find_seed_spans(text))) for text in texts
        ]

    actual = collect_candidates()
    monkeypatch.setattr(pii_seeds, "_tokens_near_signs", pii_seeds._TOKEN.finditer)
    assert actual == collect_candidates()


def test_finds_seeds_per_row_with_null_texts_null_ids_and_duplicate_ids(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a@example.org"),
        (3, "10.0.0.1"),
        (None, "10.0.0.2"),
        (4, "٣"),
    ]
    result = find_pii(create_df(spark, "doc_id long, text string", rows))
    assert collect_sorted_values(
        result.select("doc_id", "spans.kind"), "doc_id", "kind"
    ) == [
        (None, ["ip"]),
        (1, []),
        (2, []),
        (3, ["email"]),
        (3, ["ip"]),
        (4, []),
    ]
