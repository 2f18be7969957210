"""Test fingerprint comparison against set differences of paragraph hashes."""

import random
import re

import xxhash

from crowdside.llm.fingerprints import (
    compare_fingerprints,
    compare_versions,
    fingerprint_texts,
)
from tests.llm.corpora import collect_by_id, documents
from tests.support import create_df

SPARK_SEED = 42


def digests(text):
    paragraphs = {line.strip() for line in (text or "").encode().split(b"\n")} - {b""}
    return {
        int.from_bytes(xxhash.xxh64_digest(p, SPARK_SEED), "big", signed=True)
        for p in paragraphs
    }


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def compared(spark, pairs, **options):
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    return compare_versions(
        create_df(spark, "doc_id long, text string, new string", rows), "new", **options
    )


def test_peeling_recovers_exact_paragraph_diff(spark):
    rng = random.Random(0)
    pairs = [
        [
            make_paragraphs(rng.choices(range(size), k=rng.randint(0, size)))
            for _ in "ab"
        ]
        for size in [1, 3, 10, 40, 150] * 30
    ]
    pairs += [(None, ""), (" \n\r\n", "a"), ("a\na\nb", "b \r\n\na")]
    for width in (1, 8):
        changes = collect_by_id(
            compared(spark, pairs, width=width), "new_change"
        ).values()
        for (old, new), change in zip(
            ([*map(digests, pair)] for pair in pairs), changes, strict=True
        ):
            assert (change["removed"], change["added"]) == (
                sorted(old - new),
                sorted(new - old),
            )
            assert change["likeness"] == (
                len(old & new) / len(old | new) if old | new else 1
            )


def test_cell_count_scales_with_diff_size_not_text_length(spark):
    long_text = make_paragraphs(range(20_000))
    result_df = compared(
        spark,
        [
            (long_text, f"{long_text} changed"),
            (long_text, make_paragraphs(range(2_000, 22_000))),
        ],
    )
    small_diff, large_diff = collect_by_id(result_df, "new_change").values()
    assert (
        len(small_diff["removed"]),
        len(small_diff["added"]),
        small_diff["cells"],
    ) == (1, 1, 24)
    assert (
        len(large_diff["removed"]),
        len(large_diff["added"]),
        large_diff["cells"],
    ) == (2000, 2000, 6144)


def test_fingerprint_depends_only_on_paragraph_set(spark):
    texts = ["a\nb", "b\n\na\na", "a\nB", None, " "]
    original, equivalent, different, *blanks = collect_by_id(
        fingerprint_texts(documents(spark, texts)), "fingerprint"
    ).values()
    assert original == equivalent != different
    assert blanks == ["0" * len(original)] * 2


def test_plan_has_no_python_udf_or_shuffle(spark):
    plan = compared(spark, [("a", "b")])._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|InArrow|Exchange", plan)


def test_compares_stored_fingerprints_without_source_texts(spark):
    old_text = make_paragraphs(range(50))
    pairs = [
        (old_text, make_paragraphs(range(2, 53))),
        (old_text, old_text),
        (None, "a"),
        (old_text, ""),
    ]
    fingerprints_df = compared(spark, pairs).select(
        "doc_id", "fingerprint", "new_fingerprint"
    )
    invalid_rows = [(4, None, "0" * 96), (5, "0" * 96, "0" * 768), (6, "", "")]
    fingerprints_df = fingerprints_df.union(
        create_df(spark, "doc_id long, one string, other string", invalid_rows)
    )
    changes = collect_by_id(
        compare_fingerprints(fingerprints_df, "fingerprint", "new_fingerprint"),
        "change",
    )
    digest_pairs = ([*map(digests, pair)] for pair in pairs[:3])
    expected = [
        {"removed": sorted(old - new), "added": sorted(new - old)}
        for old, new in digest_pairs
    ]
    assert list(changes.values()) == expected + [None] * 4


def test_compare_versions_overwrites_conflicting_columns_and_handles_empty_input(spark):
    schema = "text string, new string, new_change string, new_fingerprint int"
    input_dfs = (create_df(spark, schema, rows) for rows in ([("a", "a", "x", 1)], []))
    result_df, empty_df = (compare_versions(df, "new") for df in input_dfs)
    assert (
        result_df.first()["new_change"]["likeness"] == 1 and len(result_df.columns) == 5
    )
    assert (empty_df.dtypes, empty_df.collect()) == (result_df.dtypes, [])
