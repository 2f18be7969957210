"""Tests for the built-in corpus queries, run against the supplied tables."""

import hashlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from crowdside.cli import collect_queries
from crowdside.llm import queries
from tests.llm import test_pii, test_secret_scan
from tests.llm.corpora import collect_by_id
from tests.support import assert_same_rows, load, collect_rows


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(supplied):
    return {row["doc_id"]: row for row in load(supplied, "documents")}


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_dedup, queries.EXACT_DUPLICATES_SQL),
        (queries.near_dedup, queries.NEAR_DUPLICATES_SQL),
    ],
    ids=["exact_dedup", "near_dedup"],
)
def test_query_matches_reference_sql(spark, supplied, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{supplied}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql).to_arrow_table()
    result = query(spark, supplied)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected.to_pylist())


@pytest.mark.parametrize(
    "query, brute_force, kinds",
    [
        (
            queries.secret_scans,
            test_secret_scan.brute_force,
            ["assign", "access", "hex"],
        ),
        (queries.personal_data, test_pii.brute_force, ["email", "ip", "card", "phone"]),
    ],
    ids=["secret_scans", "personal_data"],
)
def test_span_counts_and_digests_match_brute_force_for_base_kinds(
    spark, supplied, docs, query, brute_force, kinds
):
    def build_expected_report(text):
        spans = brute_force(text)
        counts = Counter(kind for kind, _, _ in spans)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        return (*(counts[kind] for kind in kinds), sha256(serialized_spans))

    actual = collect_by_id(
        query(spark, supplied), *(f"n_{kind}" for kind in kinds), "base_sha256"
    )
    assert actual == {
        doc_id: build_expected_report(row["text"]) for doc_id, row in docs.items()
    }


def test_line_dedup_leaves_no_duplicate_lines(spark, supplied, docs):
    texts = collect_by_id(queries.line_dedup(spark, supplied), "text")
    lines = [
        line for text in texts.values() for line in text.split("\n") if line.strip()
    ]
    assert texts.keys() == docs.keys() and len(lines) == len(set(lines)) > 5 * len(docs)


def test_every_text_round_trips(spark, supplied, docs):
    decoded_hashes = collect_by_id(
        queries.bpe_round_trip(spark, supplied), "decoded_sha256"
    )
    assert decoded_hashes == {
        doc_id: sha256(row["text"]) for doc_id, row in docs.items()
    }


def test_language_id_is_accurate_on_held_out_documents(spark, supplied, docs):
    predicted = collect_by_id(
        queries.language_id(spark, supplied).where("held_out"), "lang_pred"
    )
    assert sum(
        docs[doc_id]["lang"] == lang for doc_id, lang in predicted.items()
    ) > 0.98 * len(predicted)


def test_resampling_keeps_clean_documents_and_drops_low_quality_and_toxic_ones(
    spark, supplied
):
    kept_by_id = collect_by_id(queries.quality_resampling(spark, supplied), "kept")
    labels = load(supplied, "labels")
    clean_kept_flags = [
        kept_by_id[row["doc_id"]]
        for row in labels
        if row["quality"] and not row["toxic"]
    ]
    assert sum(clean_kept_flags) > 0.95 * len(clean_kept_flags)
    assert not any(kept_by_id[row["doc_id"]] for row in labels if not row["quality"])
    toxic_kept_flags = [kept_by_id[row["doc_id"]] for row in labels if row["toxic"]]
    assert sum(toxic_kept_flags) < 0.15 * len(toxic_kept_flags)


def test_mixture_matches_target_weights(spark, supplied):
    word_counts = Counter()
    for row in collect_rows(queries.soft_mixing(spark, supplied)):
        word_counts.update(
            {name: row["rate"] * row["n_words"] * p for name, p in row["posteriors"]}
        )
    relative_weights = {
        name: count / word_counts["de"] for name, count in word_counts.items()
    }
    assert relative_weights == pytest.approx(
        {"en": 3, "de": 1, "fr": 1, "es": 1, "low_quality": 0.3}, 0.01
    )


@pytest.mark.parametrize("name", ["quality_resampling", "soft_mixing", "language_id"])
def test_model_training_queries_handle_empty_tables(spark, supplied, tmp_path, name):
    for table in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{supplied}/{table}")[:0], tmp_path / table)
    assert collect_queries(queries)[name](spark, str(tmp_path)).collect() == []


def test_arrow_batch_size_is_limited_unless_already_configured(spark, configure):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    for expected in ("4m", "1m"):
        queries.limit_arrow_batch_size(spark)
        assert spark.conf.get(conf_key) == expected
        configure(conf_key, "1m")
