"""Seed new series and currencies from setup requests. Existing rows are never modified."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.context import Run
from ratemill.functions.dates import timestamp_literal
from ratemill.functions.series_keys import DAILY_SPOT_KEY_TEMPLATE
from ratemill.functions.validity import is_tracked
from ratemill.operators.constraints import (
    max_length_rule,
    first_violated_rule,
    required,
)
from ratemill.operators.ids import number_rows
from ratemill.operators.relational import union_all
from ratemill.schemas import BASE_CURRENCY, CURRENCIES, RATE_SERIES, SETUP_REQUESTS

DEFAULT_COMMENT = "Default configuration"
DEFAULT_DECIMALS = 2

# Seed data for a new installation: series as (code, is_active), currencies as (code, name, subunit).
DEFAULT_SERIES = (("CNY", True), ("GBP", False), ("USD", True))
DEFAULT_CURRENCIES = (
    ("EUR", "EURO", "Centime(s)"),
    ("USD", "DOLLAR US", "Cent(s)"),
    ("CNY", "YUAN RENMINBI", "Fen"),
)


def default_series_requests(spark: SparkSession) -> DataFrame:
    requests = [
        {
            "request_id": request_id,
            "currency": code,
            "series_key": DAILY_SPOT_KEY_TEMPLATE % code,
            "is_active": is_active,
        }
        for request_id, (code, is_active) in enumerate(DEFAULT_SERIES, start=1)
    ]
    return spark.createDataFrame(requests, SETUP_REQUESTS.columns)


def default_currency_requests(spark: SparkSession) -> DataFrame:
    """Build the default currency requests. Only the base currency has initial rates; others get theirs on first publish."""
    par_rates = dict.fromkeys(["spot_rate", "tariff_rate", "inverse_rate"], Decimal(1))
    requests = [
        {
            "request_id": request_id,
            "currency": code,
            "name": name,
            "subunit_name": subunit,
        }
        | (par_rates if code == BASE_CURRENCY else {})
        for request_id, (code, name, subunit) in enumerate(DEFAULT_CURRENCIES, start=1)
    ]
    return spark.createDataFrame(requests, SETUP_REQUESTS.columns)


def validate_series_requests(
    requests: DataFrame, series: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Deduplicate series requests and add a rejection `reason`, which is null for accepted requests."""
    lookup = catalog.selectExpr("currency", "true as in_catalog")
    lookup = lookup.join(
        series.selectExpr("currency", "series_key as configured_key"),
        "currency",
        "left",
    )
    enriched = requests.distinct().join(lookup, "currency", "left")
    reason = F.coalesce(
        first_violated_rule(
            [
                required("series_key"),
                max_length_rule("series_key", RATE_SERIES.widths["series_key"]),
            ]
        ),
        F.expr(
            """case when in_catalog is null then 'NOT_IN_CATALOG'
                    when configured_key = series_key then 'EXISTS'
                    when configured_key <> series_key then 'EXISTS_UNDER_OTHER_KEY' end"""
        ),
    )
    return _reject_conflicting_requests(enriched, reason).select(
        *requests.columns, "reason"
    )


def validate_currency_requests(requests: DataFrame, currencies: DataFrame) -> DataFrame:
    """Deduplicate currency requests and add a rejection `reason`, which is null for accepted requests."""
    enriched = requests.distinct().join(
        currencies.selectExpr("currency", "true as is_known"), "currency", "left"
    )
    length_rules = [
        max_length_rule(name, CURRENCIES.widths[name])
        for name in ("currency", "name", "subunit_name")
    ]
    reason = F.coalesce(
        first_violated_rule([required("currency"), *length_rules]),
        F.when(F.col("is_known"), "EXISTS"),
    )
    return _reject_conflicting_requests(enriched, reason).select(
        *requests.columns, "reason"
    )


def _reject_conflicting_requests(requests: DataFrame, reason: Column) -> DataFrame:
    validated = requests.withColumn("reason", reason)
    accepted = (
        validated.filter("reason is null")
        .groupBy("currency")
        .agg(F.min("request_id").alias("request_id"))
    )
    return validated.join(
        accepted.selectExpr("request_id", "true as wins"), "request_id", "left"
    ).withColumn(
        "reason", F.expr("coalesce(reason, if(wins is null, 'RIVAL_REQUEST', null))")
    )


def build_series_rows(
    validated_requests: DataFrame, run: Run, max_id: int
) -> DataFrame:
    """Build series rows from accepted requests, applying defaults and assigning consecutive ids after `max_id`."""
    return number_rows(
        validated_requests.filter("reason is null"),
        "rate_series_id",
        ["request_id"],
        max_id,
    ).withColumns(
        {
            "is_active": F.expr("coalesce(is_active, true)"),
            "date_create": timestamp_literal(run.now),
            "created_by": F.lit(run.user),
            "comment": F.lit(DEFAULT_COMMENT),
        }
    )


def build_currency_rows(
    validated_requests: DataFrame, run: Run, max_id: int
) -> DataFrame:
    """Build currency rows from accepted requests, applying defaults and assigning consecutive ids after `max_id`."""
    return number_rows(
        validated_requests.filter("reason is null"),
        "currency_id",
        ["request_id"],
        max_id,
    ).withColumns(
        {
            "decimals": F.lit(DEFAULT_DECIMALS),
            "is_active": F.expr("coalesce(is_active, true)"),
            "is_reference": F.col("currency") == BASE_CURRENCY,
            "modified_by": F.lit(run.user),
            "created_at": timestamp_literal(run.now),
            "updated_at": timestamp_literal(run.now),
        }
    )


def currency_coverage(
    codes: DataFrame,
    catalog: DataFrame,
    series: DataFrame,
    observations: DataFrame,
    currencies: DataFrame,
) -> DataFrame:
    """Report which tables contain each currency. `needs_attention` means it has an active series or is tracked, not both."""
    occurrences = union_all(
        [
            codes.selectExpr("currency_code as currency", "true as in_codelist"),
            catalog.selectExpr("currency", "true as in_catalog"),
            series.selectExpr(
                "currency", "true as is_configured", "is_active as is_followed"
            ),
            observations.selectExpr("currency", "true as has_observations"),
            currencies.select(
                "currency",
                F.lit(True).alias("is_known"),
                is_tracked().alias("is_tracked"),
            ),
        ]
    )
    flags = [
        "in_codelist",
        "in_catalog",
        "is_configured",
        "has_observations",
        "is_known",
        "is_followed",
        "is_tracked",
    ]
    return (
        occurrences.filter("currency is not null")
        .groupBy("currency")
        .agg(*(F.expr(f"bool_or({flag} <=> true) as {flag}") for flag in flags))
        .withColumn("needs_attention", F.expr("is_followed <> is_tracked"))
    )
