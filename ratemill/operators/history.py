"""Transform source observations into business history rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.context import ALL_DATES, Period, Run
from ratemill.functions.dates import end_of_day, start_of_day, timestamp_literal
from ratemill.functions.decimals import fits_business_rate, inverse_rate
from ratemill.functions.validity import RateRule, is_tracked
from ratemill.operators.blocks import BlockedWindow
from ratemill.operators.ids import assign_ids, get_max_id, number_rows
from ratemill.operators.selection import with_currency_ids
from ratemill.schemas import BUSINESS_RATE, SOURCE_SCALE

HISTORY_KEY = ["currency_id", "valid_from"]
RATE_FIELDS = ["valid_to", "rate", "inverse_rate"]
SOURCE_FIELDS = ["currency", "time_period", "obs_value"]
_STORED_FIELDS = ["stored_history_id", "stored_rate", "stored_created_at"]

RATES_DIFFER = " or ".join(
    f"{name} is distinct from stored_{name}" for name in RATE_FIELDS
)
ACTION_COUNTS = [
    "count_if(action = 'INSERTED') as rows_inserted",
    "count_if(action = 'UPDATED') as rows_updated",
]


def get_source_date_range(observations: DataFrame) -> DataFrame:
    """Return one row with the min and max observation dates, the effective bounds of an open-ended period."""
    return observations.selectExpr(
        "min(time_period) as source_min_date", "max(time_period) as source_max_date"
    )


def get_known_currency_rates(
    observations: DataFrame, currencies: DataFrame, period: Period = ALL_DATES
) -> DataFrame:
    """Return the source rates in `period` for the given currencies, with their `currency_id`."""
    rates = observations.filter(period.has_day("time_period") & RateRule.PRESENT.holds)
    return with_currency_ids(rates.select(*SOURCE_FIELDS), currencies)


def to_history_rows(rates: DataFrame) -> DataFrame:
    """Drop overflowing source rates, then add a one-day validity interval, the business `rate` and its inverse."""
    in_range_rates = rates.filter(fits_business_rate("obs_value"))
    return _with_rate_fields(
        in_range_rates.withColumn("valid_from", start_of_day("time_period"))
    )


def _with_rate_fields(rates: DataFrame) -> DataFrame:
    return rates.withColumns(
        {
            "valid_to": end_of_day("time_period"),
            "rate": F.col("obs_value").try_cast(BUSINESS_RATE),
            "inverse_rate": inverse_rate("obs_value", SOURCE_SCALE),
        }
    )


def find_overflowing_rates(rates: DataFrame) -> DataFrame:
    """Return the source rates whose value or inverse would overflow in the business layer."""
    return rates.filter(f"not {fits_business_rate('obs_value')}")


def prepare_daily_rates(
    observations: DataFrame, currencies: DataFrame, period: Period, user: str
) -> DataFrame:
    """Convert the source rates in `period` to history rows for all known currencies, including untracked ones."""
    return to_history_rows(
        get_known_currency_rates(observations, currencies, period)
    ).select(
        *HISTORY_KEY,
        *RATE_FIELDS,
        F.lit(user).alias("modified_by"),
        F.col("currency").alias("source_currency"),
        F.col("time_period").alias("source_time_period"),
    )


def compute_history_upserts(
    history: DataFrame,
    incoming: DataFrame,
    run: Run,
    max_id: int,
    update_if: str = RATES_DIFFER,
) -> DataFrame:
    """Return the rows to upsert from `incoming`, each with its `action`: INSERTED or UPDATED.

    `update_if` is a SQL predicate selecting the matched rows to update; it refers to history columns with a `stored_`
    prefix. Updated rows keep their id and creation time. New rows get ids above `max_id`.
    """
    joined = incoming.join(_with_stored_prefix(history), HISTORY_KEY, "left")
    return with_run_metadata(
        joined.filter(f"stored_history_id is null or {update_if}"),
        incoming.columns,
        run,
        max_id,
    )


def diff_history(
    observations: DataFrame, currencies: DataFrame, history: DataFrame, period: Period
) -> DataFrame:
    """Diff source rates against history for known currencies in `period`, using one join for both audit and merge.

    `is_anomaly` flags rows that fail the audit. `action` is the merge outcome: INSERTED, UPDATED, REJECTED (rate
    overflows) or KEPT (no change needed). KEPT rows are returned only if they are anomalies.
    """
    currency_lookup = currencies.select(
        "currency", "currency_id", is_tracked().alias("is_tracked")
    )
    rates = observations.filter(period.has_day("time_period") & RateRule.PRESENT.holds)
    rates = rates.select(
        *SOURCE_FIELDS, start_of_day("time_period").alias("valid_from")
    )
    stored = _with_stored_prefix(history.filter(period.has_moment("valid_from")))
    is_anomaly = """case when obs_value is null then true
                         when stored_history_id is null then is_tracked
                         else not is_tracked or (obs_value <> stored_rate) is true end"""
    action = f"""case when obs_value is null then 'KEPT'
                      when not {fits_business_rate("obs_value")} then 'REJECTED'
                      when stored_history_id is null then 'INSERTED'
                      when {RATES_DIFFER} then 'UPDATED'
                      else 'KEPT' end"""
    return (
        _with_rate_fields(
            rates.join(currency_lookup, "currency")
            .drop("currency")
            .join(stored, HISTORY_KEY, "full")
        )
        .withColumns({"is_anomaly": F.expr(is_anomaly), "action": F.expr(action)})
        .filter("is_anomaly or action <> 'KEPT'")
        .join(currencies.select("currency_id", "currency"), "currency_id")
        .select(
            *HISTORY_KEY,
            *SOURCE_FIELDS,
            *RATE_FIELDS,
            *_STORED_FIELDS,
            "is_anomaly",
            "action",
        )
    )


def _with_stored_prefix(history: DataFrame) -> DataFrame:
    return history.withColumnsRenamed(
        {name: f"stored_{name}" for name in history.columns if name not in HISTORY_KEY}
    )


def with_run_metadata(
    changes: DataFrame, columns: Sequence[str], run: Run, max_id: int
) -> DataFrame:
    """Select `columns` and add the history id and run audit columns. Rows without a `stored_history_id` are inserts."""
    is_new = F.col("stored_history_id").isNull()
    return assign_ids(changes, "new_id", HISTORY_KEY, max_id).select(
        *columns,
        F.coalesce("stored_history_id", "new_id").alias("history_id"),
        F.lit(run.user).alias("modified_by"),
        F.when(is_new, timestamp_literal(run.now))
        .otherwise(F.col("stored_created_at"))
        .alias("created_at"),
        timestamp_literal(run.now).alias("updated_at"),
        F.lit(run.run_id).alias("run_id"),
        F.when(is_new, "INSERTED").otherwise("UPDATED").alias("action"),
    )


def with_run_action(history: DataFrame, run: Run) -> DataFrame:
    """Set each stored history row's `action` to its outcome in `run`: INSERTED, UPDATED or KEPT."""
    return history.withColumn(
        "action",
        F.when(F.col("run_id") == run.run_id, F.col("action")).otherwise("KEPT"),
    )


def assign_consecutive_ids(
    observations: DataFrame, currencies: DataFrame, history: DataFrame
) -> DataFrame:
    """Assign consecutive ids, in key order, to source rows missing from the history."""
    source_keys = get_known_currency_rates(observations, currencies).select(
        "currency_id", start_of_day("time_period").alias("valid_from")
    )
    missing_keys = source_keys.join(history, HISTORY_KEY, "left_anti")
    return number_rows(
        missing_keys, "history_id", HISTORY_KEY, after=get_max_id(history, "history_id")
    )


def find_invalid_intervals(history: DataFrame) -> DataFrame:
    """Return rows whose validity interval ends before it starts (INVERTED) or overlaps an earlier one (OVERLAP)."""
    columns = ["history_id", "currency_id", "valid_from", "valid_to"]
    window = BlockedWindow.by_size(
        history.select(*columns), ["currency_id"], ["valid_from"]
    )
    return (
        window.with_max_before("reach", F.col("valid_to"))
        .filter("valid_to < valid_from or valid_from <= reach")
        .selectExpr(
            *columns,
            "if(valid_to < valid_from, 'INVERTED', 'OVERLAP') as fault",
            "if(valid_to < valid_from, null, reach) as covered_until",
        )
    )
