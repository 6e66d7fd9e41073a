"""Forecast each currency's next rate with one linear model shared by all currencies.

The model predicts the log return from the previous rate using three features:

* `rebound`: the log return back to the recent median if the previous rate was a spike, otherwise 0;
* `momentum`: the most recent log return;
* `drift`: the mean log return over the lookback window.

The model has no intercept, so a constant rate is forecast to stay constant.
"""

from dataclasses import dataclass
from datetime import date
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.functions.validity import RateRule
from ratemill.operators.timelines import Timeline

FEATURES = ("rebound", "momentum", "drift")
LOOKBACK_RATES = 20

# Absolute log returns above this threshold are treated as bad data rather than market moves.
SPIKE_THRESHOLD = 0.15
# Floor on daily volatility, so pegged currencies don't dominate the sample weights.
MIN_VOLATILITY = 0.001
# Ridge penalty, equivalent to this many pseudo-observations of no change.
PRIOR_EXAMPLES = 50


def build_forecast_examples(observations: DataFrame) -> DataFrame:
    """Build an example for each positive rate with a full lookback window, using only earlier rates for features."""
    positive_obs = observations.filter(RateRule.POSITIVE.holds)
    rates = positive_obs.selectExpr(
        "currency", "time_period", "obs_value as actual_rate"
    )
    history = Timeline(rates, ["currency"], "time_period").with_values_before(
        "recent",
        F.expr("struct(actual_rate as rate, ln(actual_rate) as level)"),
        LOOKBACK_RATES,
    )
    raw_returns = [
        f"(recent[{lag}].level - recent[{lag + 1}].level)"
        for lag in range(LOOKBACK_RATES - 1)
    ]
    returns = [f"if(abs{r} > {SPIKE_THRESHOLD}D, 0, {r})" for r in raw_returns]
    return history.filter(F.size("recent") == LOOKBACK_RATES).selectExpr(
        *rates.columns,
        "recent[0].rate as previous_rate",
        "ln(actual_rate) - recent[0].level as change",
        "sort_array(slice(recent, 1, 5).level)[2] - recent[0].level as to_level",
        f"if(abs(to_level) > {SPIKE_THRESHOLD}D, to_level, 0) as rebound",
        f"{returns[0]} as momentum",
        f"({' + '.join(returns)}) / {len(returns)} as drift",
        f"greatest(({' + '.join(f'abs({r})' for r in returns)}) / {len(returns)}, {MIN_VOLATILITY}D) as usual_move",
    )


@dataclass(frozen=True)
class RateForecaster:
    """A fitted linear model with one weight per feature."""

    weights: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame, cutoff_date: date) -> "RateForecaster":
        """Fit a ridge regression on examples through `cutoff_date`, each scaled by its currency's recent volatility.

        A single aggregation builds the normal equations, so only 12 values are collected to the driver. Examples
        whose target is a spike are unpredictable and excluded from training.
        """
        train_df = examples.filter(F.col("time_period") <= cutoff_date).filter(
            f"abs(change - rebound) <= {SPIKE_THRESHOLD}"
        )
        column_pairs = product(FEATURES, (*FEATURES, "change"))
        sum_exprs = [
            f"zeroifnull(sum({a} * {b} / pow(usual_move, 2)))" for a, b in column_pairs
        ]
        sums = np.array(train_df.selectExpr(*sum_exprs).first()).reshape(
            len(FEATURES), -1
        )
        weights = np.linalg.solve(
            sums[:, :-1] + PRIOR_EXAMPLES * np.eye(len(FEATURES)), sums[:, -1]
        )
        return cls(dict(zip(FEATURES, weights.tolist())))

    def predict(self, examples: DataFrame) -> DataFrame:
        log_return: Column = sum(
            F.col(feature) * weight for feature, weight in self.weights.items()
        )
        predicted_rate = (F.col("previous_rate") * F.exp(log_return)).alias(
            "predicted_rate"
        )
        return examples.select(
            "currency", "time_period", "actual_rate", "previous_rate", predicted_rate
        )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the approximate median relative errors of the model and the previous-rate baseline."""
    return forecasts.selectExpr(
        "count(*) as forecasts",
        "percentile_approx(abs(predicted_rate / actual_rate - 1), 0.5) as model_error",
        "percentile_approx(abs(double(previous_rate) / actual_rate - 1), 0.5) as last_rate_error",
    )
