"""Test that quantile sketches and bootstrap estimates stay within their error bounds."""

from datetime import datetime, timedelta
from math import ceil, floor

import numpy as np
import pytest

from gridpanel.analysis import queries, trends
from gridpanel.models.bootstrap import bootstrap_bands
from gridpanel.models.queries import trend_band_bootstrap
from gridpanel.plain_sql import find_definitions, standalone_sql
from gridpanel.session import create_local_dataframe
from gridpanel.sources.raw import double_fields
from tests.support import assert_same_rows, run_sql


@pytest.fixture(params=["sample_source", "odd_source"])
def source(request):
    return request.getfixturevalue(request.param)


def run_sql_definition(source: str, name: str):
    return run_sql(source, standalone_sql(name, find_definitions())).to_pandas()


def test_approx_offer_quartiles_are_within_rank_error_bound(spark, source):
    measures = ["economic_max", "economic_min", "emergency_max", "wavg_price"]
    offers_pdf = (
        run_sql_definition(source, "checked_offers")
        .melt("unit_type", measures, "measure")
        .dropna()
    )
    profile = (
        queries.offer_describe_approx(spark, source)
        .toPandas()
        .set_index(["unit_type", "measure"])
    )
    groups = offers_pdf.groupby(["unit_type", "measure"])["value"]
    assert len(profile) == len(groups)
    for key, values in groups:
        actual, values, n = profile.loc[key], np.sort(values), len(values)
        assert list(actual[["n", "mean", "min", "max"]]) == pytest.approx(
            [n, values.mean(), values[0], values[-1]]
        )
        for name, quantile in {"q25": 0.25, "q50": 0.5, "q75": 0.75}.items():
            low, high = values.take(
                [floor((quantile - 0.001) * n) - 1, ceil((quantile + 0.001) * n)],
                mode="clip",
            )
            assert low - 1e-9 <= actual[name] <= high + 1e-9


def test_approx_duration_curve_decreases_from_max_to_min_price(spark, source):
    prices_pdf = (
        run_sql_definition(source, "price_cells")
        .query("lmp_type == 'LMP'")
        .dropna(subset="price")
    )
    curves = (
        queries.duration_curve_approx(spark, source).toPandas().sort_values("percent")
    )
    for iso, prices in prices_pdf.groupby("iso")["price"]:
        curve, prices, n = (
            curves[curves["iso"] == iso],
            np.sort(prices)[::-1],
            len(prices),
        )
        assert list(curve["percent"]) == list(range(101))
        assert set(curve["n"]) == {n}
        assert list(curve["price"].iloc[[0, -1]]) == [prices[0], prices[-1]]
        assert curve["price"].is_monotonic_decreasing
        for fraction, price in zip(curve["percent"] / 100, curve["price"]):
            high, low = prices.take(
                [floor((fraction - 0.001) * n) - 1, ceil((fraction + 0.001) * n)],
                mode="clip",
            )
            assert low <= price <= high


@pytest.fixture(scope="module")
def hours(spark):
    """Build hourly prices whose error variance increases with ``wind``.

    ``coal`` has four non-null values; the remaining predictors are constant or all null.
    """
    rng, n = np.random.default_rng(0), 150
    wind = rng.uniform(1000, 2000, n)
    price = 5 - 0.01 * wind + rng.normal(0, (wind - 990) / 200)
    coal = [1.0, 1.0, 2.0, 5.0, *[None] * (n - 4)]
    rows = [
        (
            "A",
            datetime(2016, 1, 1) + timedelta(hours=i // 2),
            wind[i],
            coal[i],
            3.0,
            None,
            None,
            None,
            price[i],
        )
        for i in range(n)
    ]
    features = trends.get_trend_features(["wind_wavg_price"])
    schema = f"iso string, timestamp timestamp_ntz, {double_fields(features)}"
    return create_local_dataframe(spark, rows, schema)


def test_bootstrap_band_matches_classical_resampling(hours):
    bands = bootstrap_bands(hours).toPandas().sort_values("grid_index")
    assert set(bands["feature"]) == {"wind", "coal", "wind_wavg_price"}
    assert (bands["band_low"] <= bands["band_high"]).all()
    perfect_fit_band = bands[bands["feature"] == "wind_wavg_price"]
    assert list(perfect_fit_band["band_high"]) == pytest.approx(
        list(perfect_fit_band["band_low"])
    )

    band = bands[bands["feature"] == "wind"]
    pairs = hours.toPandas()[["wind", "wind_wavg_price"]].to_numpy()
    resamples = np.random.default_rng(1).choice(pairs, (10_000, len(pairs)))
    fits = np.array(
        [np.polyval(np.polyfit(*resample.T, 1), band["x"]) for resample in resamples]
    )
    assert band["band_low"].between(*np.percentile(fits, [0.5, 6], axis=0)).all()
    assert band["band_high"].between(*np.percentile(fits, [94, 99.5], axis=0)).all()


def test_bootstrap_band_is_independent_of_partitioning(hours):
    assert_same_rows(
        bootstrap_bands(hours.repartition(5, "wind")), bootstrap_bands(hours)
    )
    assert bootstrap_bands(hours.limit(0)).isEmpty()


def test_bootstrap_band_grid_and_fit_match_confidence_band(spark, odd_source):
    shared_columns = ["feature", "grid_index", "x", "fit"]
    expected = run_sql(
        odd_source, standalone_sql("trend_band", find_definitions())
    ).select(shared_columns)
    assert_same_rows(
        trend_band_bootstrap(spark, odd_source).select(*shared_columns), expected
    )
