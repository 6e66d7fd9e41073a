"""Latest rates, tariffs and current rates for currencies in the business layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.context import FIRST_RATE_DATE, Run
from ratemill.functions.dates import timestamp_literal
from ratemill.functions.decimals import inverse_rate
from ratemill.operators.selection import get_tracked_currencies
from ratemill.operators.tariffs import (
    STANDARD_POLICY,
    TARIFF_COLUMNS,
    TariffPolicy,
    get_latest_points,
    compute_latest_tariffs,
    select_stable_rates,
)
from ratemill.schemas import BUSINESS_SCALE

CURRENT_RATE_COLUMNS = ["spot_rate", "tariff_rate", "inverse_rate"]


def _select_positive_rates(history: DataFrame) -> DataFrame:
    return history.filter("rate > 0").selectExpr(
        "currency_id", "valid_from as at", "rate"
    )


def currency_last_rate(currencies: DataFrame, history: DataFrame) -> DataFrame:
    """Return the latest positive rate for each tracked currency that has one."""
    latest_rates = get_latest_points(_select_positive_rates(history), ["currency_id"])
    return select_last_rates(
        get_tracked_currencies(currencies).join(latest_rates, "currency_id")
    )


def select_last_rates(latest_rates: DataFrame) -> DataFrame:
    """Select the last-rate columns from per-currency tariffs or latest points."""
    last_rate_exprs = [
        "asof_date as last_rate_date",
        "last_known_rate as last_rate_value",
    ]
    return latest_rates.selectExpr("currency_id", "currency", *last_rate_exprs)


def compute_sync_watermark(currencies: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row with the `watermark`: the earliest last-rate date across tracked currencies."""
    return currency_last_rate(currencies, history).selectExpr(
        f"coalesce(date(min(last_rate_date)), date'{FIRST_RATE_DATE}') as watermark"
    )


def currency_tariff_rates(
    currencies: DataFrame, history: DataFrame, policy: TariffPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute each tracked currency's tariff and underlying stable rates as of its latest positive rate."""
    tariffs = compute_latest_tariffs(
        _select_positive_rates(history), ["currency_id"], policy
    )
    return tariffs.join(get_tracked_currencies(currencies), "currency_id").select(
        "currency_id",
        "currency",
        "asof_date",
        *TARIFF_COLUMNS,
        "last_known_rate",
        *policy.stable_columns,
    )


def currency_stable_rates(
    currencies: DataFrame, history: DataFrame, policy: TariffPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute each tracked currency's mean rates over trailing windows ending at its latest positive rate."""
    return select_stable_rates(currency_tariff_rates(currencies, history, policy))


def refreshed_currencies(
    currencies: DataFrame, tariffs: DataFrame, run: Run
) -> DataFrame:
    """Return `currencies` with spot, tariff and inverse rates updated from `tariffs`.

    Run metadata is set only on rows whose rates change. Rows are not updated if the new spot rate is too small
    to invert.
    """
    new_rates = tariffs.select(
        "currency_id",
        F.col("last_known_rate").alias("new_spot_rate"),
        F.col("tariff_rate").alias("new_tariff_rate"),
        inverse_rate("last_known_rate", BUSINESS_SCALE).alias("new_inverse_rate"),
    )
    is_unchanged = " and ".join(
        f"{name} <=> new_{name}" for name in CURRENT_RATE_COLUMNS
    )
    should_update = F.expr(f"new_inverse_rate is not null and not ({is_unchanged})")
    updates: dict[str, Column] = {
        name: F.col(f"new_{name}") for name in CURRENT_RATE_COLUMNS
    }
    updates |= {
        "modified_by": F.lit(run.user),
        "updated_at": timestamp_literal(run.now),
        "run_id": F.lit(run.run_id),
    }
    return currencies.join(new_rates, "currency_id", "left").select(
        *(
            (
                F.when(should_update, updates[name]).otherwise(F.col(name)).alias(name)
                if name in updates
                else name
            )
            for name in currencies.columns
        )
    )
