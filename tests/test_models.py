"""Test models and estimators against brute-force references or by accuracy on held-out rows."""

import random
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from crowdside.models import (
    comovement,
    forecast,
    level_shifts,
    regimes,
    restatements,
    similar_markets,
    suspects,
)
from crowdside.operators.components import connected_components
from crowdside.queries import chat, models, series
from crowdside.queries.common import RETAIL_SERIES_SQL, TEXT_MESSAGES_SQL
from crowdside.sources.inputs import read_table
from tests.brute_force import (
    NET_COLUMNS,
    group,
    to_market_date,
    select_columns,
    version,
)
from tests.support import (
    assert_same_rows,
    create_df,
    load,
    collect_rows,
    run_sql,
    utc,
    collect_sorted_values,
)

KEY_COLUMNS = ("market_id", "product", "report_date")
FETCHED_AT = utc("2024-01-01T08:00")
PAIRED_SQL = f"""
SELECT * FROM ({RETAIL_SERIES_SQL}) JOIN ratios USING (market_id, report_date)
WHERE isfinite(pc_oi_ratio) ORDER BY report_date"""


def query_retail_rows(tables):
    return run_sql(tables, f"{RETAIL_SERIES_SQL} ORDER BY report_date").to_pylist()


def make_positions_df(spark, retail_nets):
    """Build a positions DataFrame from daily retail net values keyed by (market ID, product)."""
    rows = [
        (
            market_id,
            product,
            date(2023, 1, 1) + timedelta(day),
            -int(net),
            0,
            0,
            FETCHED_AT,
            1,
        )
        for (market_id, product), nets in retail_nets.items()
        for day, net in enumerate(nets)
    ]
    return create_df(spark, "positions", rows)


def test_level_shifts_match_exhaustive_search(spark, tables):
    def compute_sse(rows):
        values = [row["retail_net"] for row in rows]
        return sum(v * v for v in values) - Fraction(sum(values) ** 2, len(values))

    def split_segments(rows, min_gain):
        candidates = [
            (compute_sse(rows[:index]) + compute_sse(rows[index:]), index)
            for index in range(20, len(rows) - 19)
        ]
        if candidates and compute_sse(rows) - min(candidates)[0] > min_gain:
            index = min(candidates)[1]
            return split_segments(rows[:index], min_gain) + split_segments(
                rows[index:], min_gain
            )
        return [rows]

    expected = [
        select_columns(segment[0], "market_id", "product")
        | {
            "start_date": segment[0]["report_date"],
            "end_date": segment[-1]["report_date"],
        }
        | {
            "n_days": len(segment),
            "mean_retail_net": np.mean([row["retail_net"] for row in segment]),
        }
        for rows in group(query_retail_rows(tables), "market_id", "product").values()
        for segment in split_segments(rows, compute_sse(rows) / 10)
    ]
    assert_same_rows(models.retail_level_shifts(spark, tables), expected)


def test_sensitivity_matches_huber_regression_by_bisection(spark, tables):
    daily_pdf = run_sql(tables, PAIRED_SQL).to_pandas()
    daily_pdf[["x", "d"]] = daily_pdf.groupby(["market_id", "product"])[
        ["pc_oi_ratio", "retail_net"]
    ].diff()
    daily_pdf["y"] = daily_pdf.d / daily_pdf.d.abs().groupby(
        [daily_pdf.market_id, daily_pdf["product"]]
    ).transform("mean")
    expected = []
    for product, points in daily_pdf.dropna(subset="y").groupby("product"):
        x = points.x.values
        y = points.y.values
        low = -1e6
        high = 1e6
        for _ in range(200):
            slope = (low + high) / 2
            too_low = x @ np.clip(y - slope * x, -1.345, 1.345) > 0
            low, high = (slope, high) if too_low else (low, slope)
        abs_residual = np.abs(y - slope * x)
        loss = np.where(
            abs_residual <= 1.345,
            abs_residual * abs_residual / 2,
            1.345 * (abs_residual - 0.6725),
        ).mean()
        if len(x) >= 30 and x.any():
            expected.append(
                {
                    "product": product,
                    "n_points": len(x),
                    "slope": slope,
                    "mean_loss": loss,
                }
            )
    assert expected
    assert_same_rows(models.robust_ratio_sensitivity(spark, tables), expected)


def test_forecast_covers_all_holdout_rows_with_positive_trailing_stddev(spark, tables):
    expected = run_sql(
        tables,
        f"""SELECT * EXCLUDE (trailing_mean, z_score) FROM ({series.RETAIL_ZSCORES_SQL})
        JOIN (SELECT market_id, product, report_date,
                retail_net - retail_change AS previous_retail_net
            FROM ({series.RETAIL_CHANGES_SQL})) USING (market_id, product, report_date)
        WHERE report_date >= '2023-11-01' AND trailing_stddev > 0""",
    )
    result = collect_rows(models.forecast_retail_net(spark, tables))
    assert np.isfinite([row.pop("predicted_retail_net") for row in result]).all()
    assert_same_rows(result, expected.to_pylist())


def test_forecast_beats_naive_baseline_on_holdout(spark, supplied):
    result = models.forecast_retail_net(spark, supplied).toArrow().to_pandas()

    def compute_scaled_mae(predicted):
        return ((predicted - result.retail_net).abs() / result.trailing_stddev).mean()

    assert compute_scaled_mae(result.predicted_retail_net) < 0.92 * compute_scaled_mae(
        result.previous_retail_net
    )


def test_forecast_does_not_leak_same_day_or_future_data(spark, supplied):
    forecast_date = date(2023, 11, 15)
    cutoff = date(2023, 11, 1)
    positions_df, ratios_df = (
        read_table(spark, supplied, name) for name in ("positions", "ratios")
    )

    def predict_with_shift(shift):
        perturbation = F.when(
            F.col("report_date") >= F.lit(forecast_date), shift
        ).otherwise(0)
        result_df = forecast.forecast_retail_net(
            positions_df.withColumn("prop_net", F.col("prop_net") + perturbation),
            ratios_df.withColumn("pc_oi_ratio", F.col("pc_oi_ratio") + perturbation),
            cutoff,
        )
        return result_df.where(F.col("report_date") <= F.lit(forecast_date)).drop(
            "retail_net"
        )

    assert_same_rows(predict_with_shift(5000), predict_with_shift(0))


def get_first_versions(tables):
    for rows in group(
        sorted(load(tables, "position_updates"), key=version), *KEY_COLUMNS
    ).values():
        first_week_rows = [
            row
            for row in rows
            if row["fetched_at"] - rows[0]["fetched_at"] <= timedelta(hours=168)
        ]
        restated = any(
            select_columns(row, *NET_COLUMNS) != select_columns(rows[0], *NET_COLUMNS)
            for row in first_week_rows
        )
        yield select_columns(rows[0], *KEY_COLUMNS) | {
            "first_fetched_at": rows[0]["fetched_at"],
            "restated": restated,
        }


def test_restatement_labels_match_brute_force(spark, tables):
    result = collect_rows(models.predict_restatements(spark, tables))
    assert all(0 <= row.pop("probability") <= 1 for row in result)
    expected = [
        row
        for row in get_first_versions(tables)
        if row["first_fetched_at"] >= utc("2024-04-01")
    ]
    assert_same_rows(result, expected)


def test_restatement_model_beats_base_rate(spark, supplied):
    training_rows = [
        row
        for row in get_first_versions(supplied)
        if row["first_fetched_at"] < utc("2024-04-01")
    ]
    base_rate = np.mean([row["restated"] for row in training_rows])
    result = models.predict_restatements(spark, supplied).toArrow().to_pandas()
    brier_score = ((result.probability - result.restated) ** 2).mean()
    assert brier_score < 0.95 * ((base_rate - result.restated) ** 2).mean()


def test_restatement_model_does_not_train_on_data_after_cutoff(spark, supplied):
    updates_df = read_table(spark, supplied, "position_updates")
    cutoff = utc("2024-04-01")
    truncate_at = F.lit(utc("2024-04-01T08:00"))
    full_df = restatements.predict_restatements(updates_df, cutoff).where(
        F.col("first_fetched_at") < truncate_at
    )
    truncated_df = restatements.predict_restatements(
        updates_df.where(F.col("fetched_at") < truncate_at), cutoff
    )
    assert not truncated_df.isEmpty()
    assert_same_rows(full_df.drop("restated"), truncated_df.drop("restated"))


def test_regimes_standardize_per_market_and_assign_identical_points_to_same_cluster(
    spark, tables
):
    z_score_columns = {
        "z_prop": "prop_net",
        "z_itf": "itf_net",
        "z_foreign": "foreign_net",
        "z_ratio": "pc_oi_ratio",
    }
    select_list = ", ".join(
        f"coalesce(({c} - avg({c}) OVER m) / nullif(stddev_pop({c}) OVER m, 0), 0) AS {z}"
        for z, c in z_score_columns.items()
    )
    sql = f"""SELECT market_id, report_date, {select_list} FROM ({PAIRED_SQL})
        WHERE product = 'mtx' WINDOW m AS (PARTITION BY market_id)"""
    result = collect_rows(models.positioning_regimes(spark, tables))
    assert len(group(result, *z_score_columns)) == len(
        group(result, *z_score_columns, "regime")
    )
    assert {row.pop("regime") for row in result} == {0, 1, 2, 3}
    assert_same_rows(result, run_sql(tables, sql).to_pylist())


def test_regime_clusters_are_compact(spark, supplied):
    result = models.positioning_regimes(spark, supplied).toArrow().to_pandas()
    points = result.filter(like="z_")
    centroids = points.groupby(result.regime).mean().values
    distances = ((points.values[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), result.regime]
    assert (
        assigned_distances.sum() < 0.52 * ((points - points.mean()).values ** 2).sum()
    )
    assert (distances.argmin(axis=1) == result.regime).mean() > 0.98


def test_regime_clustering_raises_if_not_converged(spark, supplied):
    input_dfs = [read_table(spark, supplied, name) for name in ("positions", "ratios")]
    with pytest.raises(RuntimeError, match="not converged"):
        regimes.cluster_positioning_regimes(*input_dfs, max_passes=2)


def test_level_shifts_are_exact_beyond_double_precision_and_break_ties_by_first_split(
    spark,
):
    nets = {
        (1, "huge"): [2**60] * 27 + [2**60 + 1] * 33,
        (1, "tied"): [0] * 20 + [5] + [10] * 20,
    }
    segments_df = level_shifts.retail_level_shifts(make_positions_df(spark, nets))
    lengths = [
        (product, n)
        for product, _, n in collect_sorted_values(
            segments_df, "product", "start_date", "n_days"
        )
    ]
    assert lengths == [("huge", 27), ("huge", 33), ("tied", 20), ("tied", 21)]


def validate_and_compute_recall(neighbours, changes):
    """Validate the result's ranks and similarities and return its recall against the exact top 5."""
    changes = changes[changes.abs().sum(axis=1) > 0]
    unit_vectors = changes.div(np.linalg.norm(changes, axis=1), axis=0)
    cosine_matrix = unit_vectors @ unit_vectors.T
    neighbours_by_market = group(
        sorted(neighbours, key=lambda row: row["neighbour_rank"]), "market_id"
    )
    assert sorted(market_id for (market_id,) in neighbours_by_market) == sorted(
        cosine_matrix.index
    )
    hits = []
    for (market_id,), rows in neighbours_by_market.items():
        similarities = cosine_matrix[market_id].drop(market_id)
        assert [row["neighbour_rank"] for row in rows] == list(
            range(1, min(5, len(similarities)) + 1)
        )
        sort_keys = [(-row["similarity"], row["neighbour_id"]) for row in rows]
        assert sort_keys == sorted(set(sort_keys))
        expected = similarities[[row["neighbour_id"] for row in rows]].values
        assert [row["similarity"] for row in rows] == pytest.approx(expected, abs=1e-9)
        hits += list(expected >= similarities.nlargest(5).min() - 1e-9)
    return np.mean(hits)


def test_similar_markets_have_high_recall(spark, tables):
    positions_pdf = pd.DataFrame(load(tables, "positions")).query("product == 'mtx'")
    positions_pdf["net"] = -(
        positions_pdf.prop_net + positions_pdf.itf_net + positions_pdf.foreign_net
    )
    nets = positions_pdf.pivot(index="market_id", columns="report_date", values="net")
    changes = nets.diff(axis=1).fillna(0)
    assert (
        validate_and_compute_recall(
            collect_rows(models.approx_similar_markets(spark, tables)), changes
        )
        >= 0.9
    )


@pytest.mark.parametrize("families", [0, 12], ids=["no structure", "families"])
def test_multi_cell_index_maintains_recall_with_one_third_duplicate_vectors(
    spark, families
):
    rng = np.random.default_rng(families)
    steps = rng.integers(-20, 21, (600, 25))
    if families:
        steps += rng.integers(-60, 61, (families, 25))[np.arange(600) % families]
    steps[400:] = steps[400]
    positions_df = make_positions_df(
        spark, {(m, "mtx"): nets for m, nets in enumerate(steps.cumsum(axis=1))}
    )
    neighbours = collect_rows(
        similar_markets.approx_similar_markets(positions_df, cell_size=24)
    )
    assert (
        validate_and_compute_recall(
            neighbours, pd.DataFrame(steps[:, 1:].astype(float))
        )
        >= 0.85
    )


def test_comovement_groups_are_independent_of_block_size(spark):
    """Only adjacent products are strongly correlated, so the groups form long chains."""
    rng = np.random.default_rng(0)
    shocks = rng.integers(-50, 51, (60, 200))
    nets = {
        (1, f"p{i:02d}"): shocks[i : i + 4].sum(axis=0).cumsum()
        for i in range(45)
        if i % 20
    }
    nets |= {(1, "flat"): [7] * 200, (1, "ramp"): range(200), (1, "short"): [1, 5]}
    nets |= {(2, "a"): nets[1, "p01"], (2, "b"): nets[1, "p02"]}
    positions_df = make_positions_df(spark, nets)
    expected = collect_rows(comovement.group_comoving_products(positions_df))
    assert set(collect_sorted_values(expected, "group_product", "group_size")) == {
        ("p01", 19),
        ("p21", 19),
        ("p41", 4),
        ("flat", 1),
        ("ramp", 1),
        ("short", 1),
        ("a", 2),
    }
    assert_same_rows(
        comovement.group_comoving_products(positions_df, block_size=6), expected
    )


def test_connected_components_on_shuffled_chains_and_star_graph(spark):
    nodes = random.Random(0).sample(range(1000), 300)
    chains = [nodes[:120], nodes[120:200]]
    star = nodes[200:]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])]
    edges += [(star[0], leaf) for leaf in star[1:]]
    edges_df = create_df(
        spark, "node int, root int", [(max(edge), min(edge)) for edge in edges]
    )
    expected = [
        (n, min(component))
        for component in (*chains, star)
        for n in component
        if n != min(component)
    ]
    assert collect_sorted_values(
        connected_components(edges_df), "node", "root"
    ) == sorted(expected)


def test_suspect_scoring_flags_injected_errors_without_false_positives(spark):
    """The errors injected into the pending updates are synthetic."""
    rng = np.random.default_rng(1)
    corruptions = {
        "silent_zero": lambda a, b, c: (0, 0, 0),
        "lost_sign": lambda a, b, c: (a, b, -c),
        "slipped_digit": lambda a, b, c: (a * 10, b, c),
        "missing_net": lambda a, b, c: (a, None, c),
        "implausible": lambda a, b, c: (a, b, c * 4),
    }
    stored, updates, expected_labels = [], [], {}
    for market_id in range(10):
        scale = 10 ** (market_id % 3)
        random_walk = (rng.normal(0, 10, (120, 3)).cumsum(axis=0) + [900, 0, -1500]) * [
            scale,
            0,
            scale,
        ]
        for day, nets in enumerate(random_walk.astype(int).tolist()):
            key = ("mtx", date(2023, 1, 1) + timedelta(day))
            if day < 60 and market_id:
                stored.append((market_id, *key, *nets, FETCHED_AT, -1))
            for copy_index in range(rng.integers(1, 4) if day > 50 else 0):
                error_type = (
                    rng.choice(list(corruptions))
                    if day % 7 == 0 and copy_index == 0
                    else None
                )
                expected_labels[len(updates)] = error_type
                updates.append(
                    (
                        len(updates),
                        market_id,
                        FETCHED_AT,
                        *key,
                        *(corruptions[error_type](*nets) if error_type else nets),
                    )
                )
    scored_df = suspects.score_suspect_updates(
        create_df(spark, "positions", stored),
        create_df(spark, "position_updates", updates + updates[:50]),
    )
    assert collect_sorted_values(scored_df, "payload_id", "suspicion") == sorted(
        expected_labels.items()
    )


def test_suspect_scoring_returns_each_distinct_update_once(spark, tables):
    scored_df = models.score_suspect_updates(spark, tables)
    expected = run_sql(tables, "SELECT DISTINCT * FROM position_updates")
    assert_same_rows(scored_df.select(expected.column_names), expected.to_pylist())


def test_approx_quantiles_are_within_rank_error_bound(spark, tables):
    rows = [
        row | {"month_start": row["report_date"].replace(day=1)}
        for row in query_retail_rows(tables)
    ]
    monthly_groups = group(rows, "product", "month_start")
    result = collect_rows(series.approx_retail_quantiles(spark, tables))
    assert len(result) == len(monthly_groups)
    for row in result:
        values = sorted(
            record["retail_net"]
            for record in monthly_groups[row["product"], row["month_start"]]
        )
        assert (row["n_rows"], row["min_net"], row["max_net"]) == (
            len(values),
            values[0],
            values[-1],
        )
        for percentile in (5, 25, 50, 75, 95):
            ranks = [
                i
                for i, value in enumerate(values, 1)
                if value == row[f"p{percentile:02d}"]
            ]
            rank_error = min(abs(i - percentile / 100 * len(values)) for i in ranks)
            assert rank_error <= 0.001 * len(values) + 1


def test_audience_estimates_are_within_tolerance(spark, tables):
    sql = f"FROM ({TEXT_MESSAGES_SQL}) WHERE is_request AND user_id IS NOT NULL"
    day_user_pairs = {
        (to_market_date(row["sent_at"]), row["user_id"])
        for row in run_sql(tables, sql).to_pylist()
    }
    result = collect_rows(chat.approx_report_audience(spark, tables))
    assert collect_sorted_values(result, "request_day") == sorted(
        {day for day, _ in day_user_pairs}
    )
    for row in result:
        for window_days in (1, 7, 30):
            users = {
                user
                for day, user in day_user_pairs
                if 0 <= (row["request_day"] - day).days < window_days
            }
            assert row[f"users_{window_days}d"] == pytest.approx(len(users), rel=0.03)
