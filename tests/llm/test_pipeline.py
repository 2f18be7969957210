"""Tests for the corpus pipeline, per stage and end to end."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crowdside.operators.skew import BROADCAST_ROWS_CONF
from tests.llm.corpora import collect_by_id, replace_random_words, random_text
from tests.support import (
    assert_same_rows,
    create_df,
    get_node_input_columns,
    load,
    collect_rows,
    collect_sorted_values,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts, langs=None):
    langs = langs or ["ka"] * len(texts)
    return create_df(
        spark,
        SCHEMA,
        [(i, text, langs[i], "web", len(text or "")) for i, text in enumerate(texts)],
    )


def test_language_id_relabels_documents_and_drops_rejected_ones(spark, supplied):
    rng, langs = random.Random(0), ["ka", "be"] * 20
    texts = [random_text(rng, lang) for lang in [*langs, "be"]] + [
        "12 34",
        None,
        "καλημέρα",
    ]
    result = corpus_pipeline.language_id(
        spark, table(spark, texts, langs + [None] * 4), supplied
    )
    assert collect_by_id(result, "lang") == dict(enumerate([*langs, "be"]))


def test_line_dedup_rewrites_texts_and_drops_emptied_documents(spark, supplied):
    docs = table(spark, ["a b c d\ne", "a b c d x\nnew", "e\n\nE", ""])
    assert collect_by_id(
        corpus_pipeline.line_dedup(spark, docs, supplied), "text", "n_chars"
    ) == {
        0: ("a b c d\ne", 9),
        1: ("new", 3),
        3: ("", 0),
    }


def test_near_dedup_keeps_one_row_per_cluster(spark, supplied):
    rng = random.Random(0)
    text = random_text(rng, words=100)
    docs = table(
        spark,
        [
            text,
            replace_random_words(rng, text, 1),
            replace_random_words(rng, text, 20),
            None,
            None,
        ],
    )
    deduped_df = corpus_pipeline.near_dedup(spark, docs.union(docs), supplied)
    assert collect_sorted_values(deduped_df, "doc_id") == [0, 2, 3, 4]


@pytest.mark.parametrize("broadcast_rows, shuffles", [(1000, 0), (0, 1)])
def test_near_dedup_shuffles_text_at_most_once(
    spark, supplied, configure, broadcast_rows, shuffles
):
    configure(BROADCAST_ROWS_CONF, broadcast_rows)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    deduped_df = corpus_pipeline.near_dedup(
        spark, table(spark, ["a b", "A  b", "c", None]), supplied
    )
    assert (
        sum(
            "text" in columns
            for columns in get_node_input_columns(deduped_df, "Exchange")
        )
        == shuffles
    )
    assert collect_sorted_values(deduped_df, "doc_id", "text") == [
        (0, "a b"),
        (2, "c"),
        (3, None),
    ]


def test_near_dedup_avoids_partition_skew_on_null_ids(spark, supplied):
    rows = [(None, "same text", "ka", "web", 9)] * 400 + [
        (1, "same text", "ka", "web", 9)
    ]
    deduped_df = corpus_pipeline.near_dedup(
        spark, create_df(spark, SCHEMA, rows).repartition(4), supplied
    )
    partition_sizes = collect_sorted_values(
        deduped_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == len(rows) and max(partition_sizes) < len(rows) / 3


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, supplied, name, stage
):
    long_row = (1, random_text(random.Random(0), words=60_000), "ka", None, None)
    rows = [
        long_row,
        long_row,
        (None,) * 5,
        (2, "", None, "web", 0),
        (None, "kaki kuro", None, None, 9),
    ]
    extra_columns = {
        column: F.lit("extra")
        for column in ("kept", "rejected", "copy", "copies", "token_ids")
    }
    result, empty_result = (
        stage(
            spark,
            create_df(spark, SCHEMA, input_rows).withColumns(extra_columns),
            supplied,
        )
        for input_rows in (rows, [])
    )
    assert (empty_result.dtypes, empty_result.collect()) == (result.dtypes, [])
    if name == "bpe_round_trip":
        assert collect_sorted_values(result, "round_trips") == [True] * len(rows)
    else:
        assert result.dtypes == create_df(spark, SCHEMA, []).dtypes
        actual, (_, _, null_row, empty_row, short_row) = (
            collect_sorted_values(result, "doc_id", "text"),
            rows,
        )
        sampled_rows = [
            row
            for row in (null_row, short_row, long_row, long_row, empty_row)
            if row[:2] in actual
        ]
        expected = {
            "language_id": [short_row, long_row, long_row],
            "line_dedup": [null_row, short_row, long_row, long_row, empty_row],
            "near_dedup": [null_row, short_row, long_row, empty_row],
            "soft_mixing": sampled_rows,
        }
        assert actual == [row[:2] for row in expected[name]] != []


def test_line_dedup_drops_mostly_duplicate_documents_but_keeps_short_ones(
    spark, supplied
):
    rng = random.Random(0)
    lines = "\n".join(random_text(rng) for _ in range(5))
    docs = table(
        spark, [f"{lines}\nrights reserved", f"{lines}\nps", "hi\nrights reserved"]
    )
    assert collect_sorted_values(
        corpus_pipeline.line_dedup(spark, docs, supplied), "doc_id"
    ) == [0, 2]


@pytest.mark.parametrize("broadcast_rows", [1000, 0], ids=["broadcast", "joined"])
def test_line_dedup_distinguishes_quotations_from_near_duplicates(
    spark, supplied, configure, broadcast_rows
):
    configure(BROADCAST_ROWS_CONF, broadcast_rows)
    rng = random.Random(0)
    first_line, *other_lines = (random_text(rng, words=60) for _ in range(8))
    comment = random_text(rng, words=12)
    reflowed = " ".join(other_lines)
    texts = [
        [first_line, *other_lines],
        [*other_lines[:3], comment],
        [first_line, reflowed],
    ]
    docs = table(spark, ["\n".join(lines) for lines in texts])
    deduped_df = corpus_pipeline.line_dedup(spark, docs, supplied)
    assert collect_by_id(deduped_df, "text") == {0: "\n".join(texts[0]), 1: comment}


def test_soft_mixing_keeps_all_rows_when_there_are_no_labels(spark, supplied, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{supplied}/{name}")[:0], tmp_path / name)
    docs = table(spark, ["kaki kuro", None, ""] * 10)
    assert_same_rows(corpus_pipeline.soft_mixing(spark, docs, str(tmp_path)), docs)


def test_checkpointed_run_resumes_after_completed_stages(
    spark, supplied, tmp_path, monkeypatch
):
    def filter_stage(spark, docs, sf_dir):
        return docs.where("doc_id < 3")

    def failing_stage(spark, docs, sf_dir):
        raise InterruptedError

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", filter_stage), ("second", failing_stage)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_with_checkpoints(spark, supplied, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", failing_stage), ("second", filter_stage)]
    )
    assert (
        corpus_pipeline.run_with_checkpoints(spark, supplied, str(tmp_path)).count()
        == 3
    )


def test_full_pipeline_tokenizes_a_rebalanced_subset_of_the_corpus(spark, supplied):
    docs = load(supplied, "documents")
    rows = collect_rows(corpus_pipeline.run(spark, supplied))

    def lang_share(records, lang):
        return sum(row["lang"] == lang for row in records) / len(records)

    def retention_rate(lang):
        return lang_share(rows, lang) * len(rows) / (lang_share(docs, lang) * len(docs))

    # The rarest language loses only its duplicates, and English is downsampled to match it.
    assert len({row["doc_id"] for row in rows}) == len(rows)
    assert retention_rate("es") > 0.8 and 0.35 < retention_rate("en") < 0.55
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in rows
    )
    assert lang_share(rows, "en") < lang_share(docs, "en") and lang_share(
        rows, "es"
    ) > lang_share(docs, "es")
