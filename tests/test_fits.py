"""Test regressions and estimates that have no SQL definition against NumPy references."""

import math

import numpy as np
import pytest

from gridtide.operators.bootstrap import bootstrap_band
from gridtide.operators.regression import fit_linear_models
from gridtide.operators.robust import fit_huber_lines
from gridtide.plans.energy.price_drivers import price_driver_regression
from gridtide.plans.prices.levels import QUANTILES, approx_price_quantiles
from gridtide.plans.studies.flow_fits import (
    bootstrap_exchange_band,
    robust_flow_price_fit,
)
from tests.support import assert_same_rows, run_sql_definition, to_pandas, table

START_KEY = ["area_id", "start_ts"]


def get_flow_price_pairs(data_dir, dataset):
    prices = run_sql_definition(data_dir, "timed_day_ahead_prices")[
        [*START_KEY, "germany"]
    ]
    flows = run_sql_definition(data_dir, f"timed_{dataset}")[[*START_KEY, "net_export"]]
    areas = prices.merge(flows, on=START_KEY).dropna().groupby("area_id")
    return {
        area: (rows["net_export"].to_numpy(), rows["germany"].to_numpy())
        for area, rows in areas
        if rows["net_export"].nunique() >= 30
    }


def assert_minimises_huber_loss(fit, x, y):
    """Assert that the gradient is zero, which implies a minimum since the Huber loss is convex."""
    slope, intercept = np.polyfit(x, y, 1)
    delta = 2 * np.median(np.abs(y - intercept - slope * x))
    assert [fit.n, fit.ols_slope, fit.ols_intercept] == pytest.approx(
        [len(x), slope, intercept]
    )
    assert fit.delta == pytest.approx(delta)
    influence = np.clip(y - fit.intercept - fit.slope * x, -delta, delta) / delta
    assert [
        influence.mean(),
        (influence * (x - x.mean())).mean() / x.std(),
    ] == pytest.approx([0, 0], abs=1e-8)


def assert_matches_classic_bootstrap(band, x, y):
    grid = np.linspace(x.min(), x.max(), 100)
    resample_indices = np.random.default_rng(2).integers(len(x), size=(10_000, len(x)))
    predictions = [
        np.polyval(np.polyfit(x[idx], y[idx], 1), grid) for idx in resample_indices
    ]
    low, high = np.percentile(predictions, [2.5, 97.5], axis=0)
    assert set(band["n"]) == {len(x)}
    np.testing.assert_allclose(band["x"], grid)
    np.testing.assert_allclose(band["fitted"], np.polyval(np.polyfit(x, y, 1), grid))
    abs_error = np.maximum(abs(band["band_low"] - low), abs(band["band_high"] - high))
    assert (abs_error <= 0.15 * (high - low)).mean() >= 0.95


def test_robust_fit_on_edge_case_areas(spark, odd_data, group_limit):
    group_limit(200)
    pairs = get_flow_price_pairs(odd_data, "physical_flows")
    fits = robust_flow_price_fit(spark, odd_data).collect()
    assert {fit.area_id for fit in fits} == set(pairs) == {1, 3}
    for fit in fits:
        assert_minimises_huber_loss(fit, *pairs[fit.area_id])


def test_robust_fit_converges_on_pathological_data(spark):
    rng = np.random.default_rng(1)
    x = np.arange(40.0)
    samples = [(rng.standard_cauchy(40), rng.standard_cauchy(40)) for _ in range(60)]
    samples += [
        (x + 1e6, np.where(x % 2, 100.0, -100.0) + x),
        (x**6, rng.normal(0, 1, 40) * x**3),
    ]
    exact_line = [(-1, value, 2 * value + 1) for value in x]
    rows = [(key, *pair) for key, sample in enumerate(samples) for pair in zip(*sample)]
    pairs = table(spark, "key INT, x DOUBLE, y DOUBLE", *exact_line, *rows)
    pairs = pairs.selectExpr("*", "1 AS copies")
    exact_fit, *fits = fit_huber_lines(pairs, ["key"]).orderBy("key").collect()
    assert (exact_fit.slope, exact_fit.intercept) == (
        exact_fit.ols_slope,
        exact_fit.ols_intercept,
    )
    for fit, sample in zip(fits, samples, strict=True):
        assert_minimises_huber_loss(fit, *sample)


def test_bootstrap_band_matches_classic_bootstrap(spark, odd_data):
    bands = to_pandas(bootstrap_exchange_band(spark, odd_data)).sort_values("point_no")
    pairs = get_flow_price_pairs(odd_data, "scheduled_exchanges")
    assert set(bands["area_id"]) == set(pairs)
    for area, (x, y) in pairs.items():
        assert_matches_classic_bootstrap(bands[bands["area_id"] == area], x, y)


def test_frequency_weights_are_equivalent_to_repeated_rows(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=40)
    y = rng.standard_t(2, 40)
    weights = [500, 200] + [1, 3] * 19
    pairs = table(spark, "x DOUBLE, y DOUBLE, copies LONG", *zip(x, y, weights))
    pairs = pairs.selectExpr("*", "int(x > 100) AS key")
    x = np.repeat(x, weights)
    y = np.repeat(y, weights)
    assert_minimises_huber_loss(fit_huber_lines(pairs, ["key"]).first(), x, y)
    band = to_pandas(bootstrap_band(pairs, ["key"], []).orderBy("point_no"))
    assert_matches_classic_bootstrap(band, x, y)


def test_band_width_scales_with_inverse_sqrt_of_frequency_weight(spark):
    def get_scaled_widths(weight):
        pairs = spark.range(50).selectExpr(
            "1 AS key", "double(id) AS x", "sin(id) AS y", f"{weight}L AS copies"
        )
        band = to_pandas(bootstrap_band(pairs, ["key"], []).orderBy("point_no"))
        return (band["band_high"] - band["band_low"]) * weight**0.5

    np.testing.assert_allclose(
        get_scaled_widths(10**12), get_scaled_widths(40), rtol=0.15
    )


def test_bootstrap_draws_do_not_depend_on_partitioning(spark):
    pairs = spark.range(50).selectExpr(
        "1 AS key", "id", "double(id) AS x", "sin(id) AS y", "1 AS copies"
    )
    first, second = (
        bootstrap_band(pairs.repartition(n), ["key"], ["id"]) for n in (1, 5)
    )
    assert_same_rows(first, second)


def test_price_regression_matches_least_squares(spark, odd_data):
    predictors = ["grid_load", "wind_onshore", "photovoltaics", "net_export"]
    joined = run_sql_definition(odd_data, "latest_day_ahead_prices")[
        [*START_KEY, "germany"]
    ]
    for dataset in ("actual_consumption", "actual_generation", "physical_flows"):
        joined = joined.merge(
            run_sql_definition(odd_data, f"latest_{dataset}").filter(
                START_KEY + predictors
            )
        )
    areas = dict(list(joined.dropna().groupby("area_id")))
    fits = {
        fit.area_id: fit for fit in price_driver_regression(spark, odd_data).collect()
    }
    assert {area: fit.n for area, fit in fits.items()} == {
        a: len(rows) for a, rows in areas.items()
    }
    assert set(fits[2][2:]) == {None}
    for area in (1, 3):
        y = areas[area]["germany"].to_numpy()
        design_matrix = np.column_stack([np.ones(len(y)), areas[area][predictors]])
        coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, y)
        assert list(fits[area][2:]) == pytest.approx(
            [*coefficients, 1 - rss / len(y) / y.var()]
        )


def test_regression_is_null_for_few_rows_or_collinear_predictors(spark):
    df = spark.range(129).selectExpr(
        "least(id DIV 50, 2) AS key",
        "sin(id) AS a",
        "if(key = 0, 2 * a + cos(id) / 1e5, cos(id)) AS b",
        "3 + a - 2 * b AS y",
    )
    fits = fit_linear_models(df, ["key"], "y", ["a", "b"])
    collinear_fit, valid_fit, small_sample_fit = fits.orderBy("key").collect()
    assert list(valid_fit[2:]) == pytest.approx([3, 1, -2, 1])
    assert set(collinear_fit[2:]) == set(small_sample_fit[2:]) == {None}


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_approximate_quantiles_are_within_rank_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    prices = (
        run_sql_definition(data_dir, "zone_prices")
        .dropna(subset="price")
        .groupby(["market_id", "zone"])
    )
    estimates = approx_price_quantiles(spark, data_dir).collect()
    assert len(estimates) == prices.ngroups
    for row in estimates:
        sorted_prices = np.sort(prices.get_group((row.market_id, row.zone))["price"])
        assert (row.n, row.min_price, row.max_price) == (
            len(sorted_prices),
            sorted_prices[0],
            sorted_prices[-1],
        )
        for name, quantile in QUANTILES.items():
            ranks = [
                math.floor((quantile - 0.001) * row.n),
                math.ceil((quantile + 0.001) * row.n) + 1,
            ]
            low, high = sorted_prices[np.clip(ranks, 1, row.n) - 1]
            assert low <= row[name] <= high
