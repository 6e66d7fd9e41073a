"""Test volatility against a reference implementation, and fitted models on synthetic data with known parameters."""

import math
import statistics
from itertools import pairwise

import numpy as np
import pytest
from ratemill.models.forecast import (
    RateForecaster,
    compute_forecast_errors,
    build_forecast_examples,
)
from ratemill.models.volatility import clipped_volatility
from ratemill.schemas import OBSERVATIONS
from tests.builders import ago, make_df, observation, values
from tests.comparing import connect_duckdb

pytestmark = pytest.mark.usefixtures("spark")

WEEKDAYS = [ago(age) for age in range(420, -1, -1) if ago(age).weekday() < 5]


def make_observations(rates: dict[str, list]) -> list[dict]:
    return [
        observation(code, day, None if rate is None else f"{rate:.6f}")
        for code, series in rates.items()
        for day, rate in zip(WEEKDAYS, series)
    ]


def rates_from_log_returns(log_returns: np.ndarray) -> list[float]:
    return list(100 * np.exp(np.cumsum(log_returns)))


def reference_sigma_clip(rates: list[float]) -> tuple:
    inliers = returns = [
        math.log(current / previous) for previous, current in pairwise(rates)
    ]
    iterations = 0
    while True:
        mean, stddev = statistics.mean(inliers), statistics.stdev(inliers)
        next_inliers = [
            log_return
            for log_return in inliers
            if abs(log_return - mean) <= 3.5 * stddev
        ]
        if len(next_inliers) == len(inliers):
            return (
                len(returns),
                len(returns) - len(inliers),
                iterations,
                statistics.stdev(returns),
                stddev,
            )
        inliers, iterations = next_inliers, iterations + 1


def test_clipped_volatility_matches_reference_implementation():
    rng = np.random.default_rng(5)
    rates = {
        "WILD": rates_from_log_returns(0.004 * rng.standard_t(2, 300)),
        "PEG": [2.0] * 40,
        "JUST": rates_from_log_returns(rng.normal(0, 0.01, 21)),
    }
    rates["WILD"][50:53] = [None, 0, -3]
    rates["WILD"][100] *= 10
    rows = make_observations(rates | {"SHORT": [1.0, 2.0] * 10})
    results = values(clipped_volatility(make_df(OBSERVATIONS, rows)))
    assert [row[0] for row in results] == sorted(rates)
    assert results[-1][3] > 2
    for code, *metrics in results:
        positive_rates = [
            float(r["obs_value"])
            for r in rows
            if r["currency"] == code and (r["obs_value"] or 0) > 0
        ]
        assert metrics == pytest.approx(reference_sigma_clip(positive_rates))


def generate_autocorrelated_rates() -> dict[str, list]:
    """Generate rates with AR(1) log returns (coefficient 0.6) and two outliers in C0."""
    log_returns = np.random.default_rng(1).normal(0, 0.005, (6, 300))
    for day in range(1, 300):
        log_returns[:, day] += 0.6 * log_returns[:, day - 1]
    rates = {
        f"C{index}": rates_from_log_returns(row)
        for index, row in enumerate(log_returns)
    }
    for day in (60, 250):
        rates["C0"][day] *= 10
    return rates


def test_forecaster_learns_momentum_and_beats_naive_baseline_on_holdout():
    examples_df = build_forecast_examples(
        make_df(OBSERVATIONS, make_observations(generate_autocorrelated_rates()))
    )
    model = RateForecaster.fit(examples_df, WEEKDAYS[200])
    forecasts_df = model.predict(
        examples_df.filter(examples_df.time_period > WEEKDAYS[200])
    )
    errors = compute_forecast_errors(forecasts_df).first()
    assert model.weights["momentum"] == pytest.approx(0.6, abs=0.1)
    assert errors.model_error < 0.9 * errors.last_rate_error
    after_spike = forecasts_df.filter(
        (forecasts_df.currency == "C0") & (forecasts_df.time_period == WEEKDAYS[251])
    ).first()
    assert after_spike.predicted_rate == pytest.approx(
        float(after_spike.actual_rate), rel=0.05
    )


def test_forecast_does_not_leak_same_day_or_future_data():
    def predict_rates(rates: dict[str, list]) -> list[float]:
        examples_df = build_forecast_examples(
            make_df(OBSERVATIONS, make_observations(rates))
        )
        forecasts_df = RateForecaster.fit(examples_df, WEEKDAYS[200]).predict(
            examples_df
        )
        return values(
            forecasts_df.filter(forecasts_df.time_period == WEEKDAYS[201]),
            "predicted_rate",
        )

    reversed_holdout = {
        code: [*rates[:201], *rates[:200:-1]]
        for code, rates in generate_autocorrelated_rates().items()
    }
    assert predict_rates(reversed_holdout) == pytest.approx(
        predict_rates(generate_autocorrelated_rates())
    )
