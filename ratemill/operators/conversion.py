"""Currency conversion: cross rates, forward-filled daily rates and sales in foreign currency."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.context import FIRST_RATE_DATE, Period
from ratemill.functions.dates import timestamp_to_date
from ratemill.functions.validity import RateRule
from ratemill.operators.as_of import lookup_as_of
from ratemill.operators.relational import union_all
from ratemill.operators.selection import get_tracked_currencies, with_currency_ids
from ratemill.operators.timelines import Timeline


def compute_cross_rates(
    observations: DataFrame, base_currency: str, max_age_days: int = 7
) -> DataFrame:
    """Rebase other currencies' positive rates to `base_currency`, using its latest rate within `max_age_days`."""
    rates = observations.filter(RateRule.POSITIVE.holds)
    daily_base_rates = (
        rates.filter(F.col("currency") == base_currency)
        .selectExpr(
            "time_period as base_date",
            "obs_value",
            f"explode(sequence(time_period, time_period + {max_age_days})) as time_period",
        )
        .groupBy("time_period")
        .agg(
            F.max("base_date").alias("base_date"),
            F.max_by("obs_value", "base_date").alias("base_rate"),
        )
    )
    # Safe to broadcast: at most one row per calendar day, regardless of table size.
    return (
        rates.filter(F.col("currency") != base_currency)
        .join(F.broadcast(daily_base_rates), "time_period", "left")
        .selectExpr(
            "currency",
            "time_period",
            "base_date",
            "base_rate",
            "double(obs_value) / double(base_rate) as cross_rate",
        )
    )


def _get_daily_closes(history: DataFrame) -> DataFrame:
    """Return the last positive rate per currency and `day`."""
    return (
        history.filter("rate > 0")
        .groupBy("currency_id", timestamp_to_date("valid_from").alias("day"))
        .agg(
            *(
                F.max_by(name, "valid_from").alias(name)
                for name in ("rate", "history_id")
            )
        )
    )


def forward_fill_rates(
    currencies: DataFrame, history: DataFrame, end: date, start: date = FIRST_RATE_DATE
) -> DataFrame:
    """Return a rate per tracked currency and calendar day, forward-filling gaps with the last known rate."""
    daily_closes = _get_daily_closes(
        history.filter(Period(end=end).has_moment("valid_from"))
    )
    return (
        Timeline(
            daily_closes.join(get_tracked_currencies(currencies), "currency_id"),
            ["currency_id"],
            "day",
        )
        .with_next("next_day", "day")
        .selectExpr(
            "*",
            f"greatest(day, date'{start}') as since",
            f"coalesce(next_day - 1, date'{end}') as until",
        )
        .filter("since <= until")
        .withColumn("rate_date", F.explode(F.sequence("since", "until")))
        .selectExpr(
            "currency_id",
            "rate_date",
            "rate",
            "history_id",
            "datediff(rate_date, day) as age_days",
        )
    )


def convert_sales(
    sales: DataFrame,
    amount_column: str,
    currencies: DataFrame,
    history: DataFrame,
    snapshots: DataFrame,
) -> DataFrame:
    """Convert euro sales to their `currency_id` at the spot rate and stored tariff as of their `sale_date`.

    Rates are looked up once per currency and day rather than once per sale.
    """
    join_keys = ["currency_id", "sale_date"]
    quotes = union_all(
        [
            _get_daily_closes(history).selectExpr(
                "currency_id", "day as sale_date", "rate as spot_rate"
            ),
            with_currency_ids(snapshots, currencies).selectExpr(
                "currency_id", "asof_date as sale_date", "tariff_rate"
            ),
        ]
    )
    return sales.join(
        lookup_as_of(sales, quotes, ["currency_id"], "sale_date"), join_keys, "left"
    ).selectExpr(
        *sales.columns,
        "spot_rate",
        "tariff_rate",
        f"{amount_column} * spot_rate as spot_amount",
        f"{amount_column} * tariff_rate as tariff_amount",
    )
