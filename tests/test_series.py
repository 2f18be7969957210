"""Time series edge cases missing from the sample tables: long series, ties and int64 limits."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from crowdside.models.level_shifts import retail_level_shifts
from crowdside.models.regimes import cluster_positioning_regimes
from crowdside.models.sensitivity import robust_ratio_sensitivity
from crowdside.operators import series
from tests.support import create_df, utc, collect_sorted_values

FETCHED_AT = utc("2024-01-01T08:00")
INT64_MAX = 2**63 - 1


def day(offset):
    return date(1990, 1, 1) + timedelta(offset)


def make_positions_df(spark, dealer_nets):
    rows = [
        (1, "mtx", day(n), int(net), 0, 0, FETCHED_AT, n)
        for n, net in enumerate(dealer_nets)
    ]
    return create_df(spark, "positions", rows)


def make_ratios_df(spark, values):
    rows = [
        (1, day(n), 1, 1, 1.0, 1, 1, float(v), FETCHED_AT, n)
        for n, v in enumerate(values)
    ]
    return create_df(spark, "ratios", rows)


@pytest.mark.parametrize("span", [2, 20])
def test_smoothing_matches_pandas_ewm_across_many_blocks(spark, span):
    nets = np.random.default_rng(0).integers(-(10**6), 10**6, 8000)
    nets[100] = 10**18
    smoothed_df = series.smooth_retail_net(make_positions_df(spark, nets), span)
    expected = pd.Series(-nets).ewm(span=span, adjust=False).mean()
    actual = [
        value
        for _, value in collect_sorted_values(
            smoothed_df, "report_date", "smoothed_net"
        )
    ]
    assert actual == pytest.approx(list(expected), rel=1e-11, abs=1e-7)


def test_daily_change_returns_null_on_int64_overflow(spark):
    changes_df = series.retail_daily_change(
        make_positions_df(spark, [INT64_MAX, -INT64_MAX, 0])
    )
    assert collect_sorted_values(changes_df, "report_date", "retail_change") == [
        (day(1), None),
        (day(2), -INT64_MAX),
    ]


def test_level_shift_breaks_ties_by_earliest_change_point(spark):
    shifts_df = retail_level_shifts(
        make_positions_df(spark, [0] * 20 + [1] * 10 + [0] * 20)
    )
    assert collect_sorted_values(shifts_df, "start_date", "n_days") == [
        (day(0), 20),
        (day(20), 30),
    ]


def test_sensitivity_fit_is_exact_for_perfectly_linear_data(spark):
    steps = np.array([1, -1] * 20)
    fit_df = robust_ratio_sensitivity(
        make_positions_df(spark, (300 * steps).cumsum()),
        make_ratios_df(spark, (4 * steps).cumsum()),
    )
    assert collect_sorted_values(fit_df, "n_points", "slope", "mean_loss") == [
        pytest.approx((39, -0.25, 0))
    ]


def test_identical_days_form_one_regime(spark):
    regimes_df = cluster_positioning_regimes(
        make_positions_df(spark, [5] * 3), make_ratios_df(spark, [0.1] * 3)
    )
    assert set(collect_sorted_values(regimes_df, "z_prop", "z_ratio", "regime")) == {
        (0, 0, 0)
    }
