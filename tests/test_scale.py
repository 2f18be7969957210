"""Tests for cluster behaviour: hot keys, physical plans, shared scratch space and empty input."""

import re
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crowdside.cli import get_builtin_queries
from crowdside.models.restatements import label_first_versions
from crowdside.operators import merge, skew
from crowdside.operators.lookups import lookup_raw_page
from crowdside.operators.timeline import apply_over_timelines
from crowdside.schemas import INPUT_SCHEMAS
from crowdside.sources.inputs import read_table
from crowdside.sources.scratch import scratch_root
from tests.support import (
    assert_same_rows,
    get_node_input_columns,
    get_executed_plan,
    collect_rows,
    collect_sorted_values,
)

QUERIES = get_builtin_queries()


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 30,000 rows, a third of which have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 997 + 1)
    return spark.range(30_000).withColumn("key", key)


@pytest.fixture(scope="module")
def no_rows(awkward, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_SCHEMAS:
        pq.write_table(
            pq.read_table(f"{awkward}/{name}.parquet")[:0],
            empty_dir / f"{name}.parquet",
        )
    return str(empty_dir)


@pytest.mark.parametrize(
    "name",
    [
        "answer_report_requests",
        "page_layout_drift",
        "position_version_history",
        "predict_restatements",
        "publication_delay",
        "ratio_restatements",
        "robust_ratio_sensitivity",
        "score_suspect_updates",
        "unchanged_downloads",
    ],
)
def test_slicing_and_salting_preserve_results(spark, awkward, configure, name):
    expected = collect_rows(QUERIES[name](spark, awkward))
    configure(skew.HOT_KEY_ROWS_CONF, 8)
    configure(skew.BROADCAST_ROWS_CONF, 0)
    configure("spark.sql.shuffle.partitions", 64)
    result_df = QUERIES[name](spark, awkward)
    assert re.search(r"\b(slice|salt)#", get_executed_plan(result_df))
    assert_same_rows(result_df, expected)


def test_sampling_detects_only_the_hot_key(lopsided, configure):
    assert skew.find_hot_keys(lopsided, ["key"]) is None
    for threshold in (2000, 5):
        configure(skew.HOT_KEY_ROWS_CONF, threshold)
        assert collect_sorted_values(skew.find_hot_keys(lopsided, ["key"]), "key") == [
            0
        ]


def test_hot_key_is_split_into_balanced_slices(lopsided, configure):
    configure(skew.HOT_KEY_ROWS_CONF, 2000)
    max_group_sizes = []

    def add_lag_and_running_count(df, timeline):
        group_sizes_df = df.groupBy(*{"key", "slice"} & set(df.columns)).count()
        max_group_sizes.append(group_sizes_df.agg(F.max("count")).first()[0])
        return timeline.running_sum(
            timeline.previous(df, "before", F.struct("id")), place=F.lit(1)
        )

    hot_key_df = apply_over_timelines(
        lopsided, ["key"], ["id"], add_lag_and_running_count
    ).where("key = 0")
    assert max(max_group_sizes) < 2500
    assert collect_sorted_values(
        hot_key_df.select("place", "before.id"), "place", "id"
    ) == [(n + 1, 3 * (n - 1) if n else None) for n in range(10_000)]


@pytest.mark.parametrize("n_keys", [10_000, 30_000])
def test_partition_size_stays_bounded_as_duplicate_keys_grow(spark, configure, n_keys):
    configure(skew.TASK_ROWS_CONF, 2000)
    configure("spark.sql.shuffle.partitions", 2)
    df = spark.range(n_keys).selectExpr("id AS key", "id AS payload_id")
    duplicates_df = merge.find_duplicate_keys(df, df, ["key"])
    by_partition = duplicates_df.withColumn("task", F.spark_partition_id()).groupBy(
        "task"
    )
    partition_sizes = collect_sorted_values(
        by_partition.agg(F.sum("n_rows").alias("held")), "held"
    )
    assert sum(partition_sizes) == 2 * n_keys and max(partition_sizes) < 2500
    _, pre_shuffle_plan = get_executed_plan(duplicates_df).split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan


def test_hot_duplicate_keys_are_repartitioned_and_counted_exactly(spark, configure):
    configure(skew.TASK_ROWS_CONF, 1000)
    configure(skew.HOT_KEY_ROWS_CONF, 1000)
    configure("spark.sql.shuffle.partitions", 2)
    stored_df = spark.range(3).selectExpr("id AS key", "id AS payload_id")
    hot_key_df = spark.range(6000).selectExpr("0L AS key", "id % 4000 AS payload_id")
    null_key_df = spark.range(6000).selectExpr("null AS key", "7L AS payload_id")
    other_keys_df = spark.sql(
        "VALUES (1L, 9L), (3L, null), (3L, null), (4L, 9L) AS t(key, payload_id)"
    )
    duplicates_df = merge.find_duplicate_keys(
        stored_df, hot_key_df.union(null_key_df).union(other_keys_df), ["key"]
    )
    assert re.search(
        r"hashpartitioning\(key#\w+, payload_id#.*origin#",
        get_executed_plan(duplicates_df),
    )
    assert collect_sorted_values(
        duplicates_df, "key", "n_rows", "n_payloads", "is_stored"
    ) == [
        (None, 6000, 1, False),
        (0, 6001, 4000, True),
        (1, 2, 2, True),
        (3, 2, 0, False),
    ]


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input_and_avoids_cross_joins(spark, no_rows, name):
    result_df = QUERIES[name](spark, no_rows)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_executed_plan(result_df)
    )
    n_requested_markets = 2 if name == "lookup_market" else 0
    assert len(result_df.collect()) == n_requested_markets


@pytest.mark.parametrize(
    "name",
    [
        "answer_report_requests",
        "daily_report",
        "latest_ratios",
        "monthly_retail_summary",
        "position_version_history",
        "positions_as_of",
        "ratio_restatements",
        "ratio_trailing_rank",
        "retail_daily_change",
        "retail_level_shifts",
        "retail_rolling_zscore",
        "retail_streaks",
        "smooth_retail_net",
    ],
)
def test_query_shuffles_once(spark, supplied, name):
    assert get_executed_plan(QUERIES[name](spark, supplied)).count("Exchange") == 1


def test_top_k_limit_is_applied_before_shuffle(spark, supplied):
    top_k_dfs = [
        QUERIES[name](spark, supplied)
        for name in ("latest_positions", "top_retail_movers")
    ]
    for df in (
        *top_k_dfs,
        label_first_versions(read_table(spark, supplied, "position_updates")),
    ):
        assert re.search("WindowGroupLimit.*Partial", get_executed_plan(df))


def test_document_bodies_are_not_shuffled_when_scan_has_enough_partitions(
    spark, supplied, configure
):
    configure("spark.sql.files.maxPartitionBytes", 200)
    for name in ("parse_position_pages", "ingest_health_daily", "unchanged_downloads"):
        shuffle_inputs = get_node_input_columns(
            QUERIES[name](spark, supplied), "Exchange"
        )
        assert shuffle_inputs and not any(
            "body#" in columns for columns in shuffle_inputs
        )


@pytest.mark.parametrize("name", ["position_version_history", "parse_position_pages"])
def test_result_is_unchanged_after_shuffle_file_loss(spark, awkward, configure, name):
    configure(skew.HOT_KEY_ROWS_CONF, 8)
    jvm_sc = spark.sparkContext._jsc.sc()
    first_shuffle_id = jvm_sc.newShuffleId()
    result_df = QUERIES[name](spark, awkward)
    expected = collect_rows(result_df)
    for shuffle_id in range(first_shuffle_id, jvm_sc.newShuffleId()):
        if jvm_sc.env().mapOutputTracker().containsShuffle(shuffle_id):
            jvm_sc.env().mapOutputTracker().unregisterAllMapAndMergeOutput(shuffle_id)
    assert_same_rows(result_df, expected)


def test_filters_and_projections_are_pushed_down(spark, supplied, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_executed_plan(QUERIES["retail_ratio_lead_lag"](spark, supplied))
    assert "EqualTo(product,mtx)" in plan
    assert not re.search("fetched_at|payload_id|put_volume", plan)


def test_latest_rows_use_hash_aggregate_without_sort(spark, supplied, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    report_plan, latest_plan = (
        get_executed_plan(QUERIES[name](spark, supplied))
        for name in ("daily_report", "latest_per_product")
    )
    assert (
        "In(product, [imtx,mtx])" in report_plan
        and "struct<market_id:bigint>" in report_plan
    )
    assert all(
        "HashAggregate" in plan and "Sort" not in plan
        for plan in (report_plan, latest_plan)
    )


def test_raw_page_lookup_does_not_sort_or_shuffle_html(spark, supplied, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    archive_df = read_table(spark, supplied, "raw_pages")
    pages_df = lookup_raw_page(archive_df)
    assert re.search(
        r"PushedFilters: .*(In|EqualTo)\(report_date.*html_content",
        get_executed_plan(pages_df),
    )
    assert not any(
        "html_content" in columns
        for columns in get_node_input_columns(pages_df, "(?:Exchange|Sort)")
    )
    assert (
        get_executed_plan(lookup_raw_page(archive_df, market_id=1)).count(
            "EqualTo(market_id,1)"
        )
        == 2
    )


def test_scratch_root_uses_session_checkpoint_dir(spark):
    assert scratch_root(spark) == spark.conf.get("spark.checkpoint.dir")


def test_scratch_root_raises_on_cluster_without_checkpoint_dir():
    mock_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(conf={}, sparkContext=mock_sc))
