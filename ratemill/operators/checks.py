"""Standard data quality reports for incoming data and stored tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.operators.constraints import (
    DomainRule,
    max_length_rule,
    find_rule_violations,
    business_range_rule,
    currency_code,
    find_orphan_keys,
    find_duplicate_keys,
    required,
)
from ratemill.operators.relational import union_all
from ratemill.schemas import (
    COLUMN_WIDTHS,
    CURRENCIES,
    OBSERVATIONS,
    RATE_SERIES,
    SETUP_REQUESTS,
)


def _union_with_label(
    label_column: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    return union_all(
        df.select(F.lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )


def build_duplicate_key_report(
    feed: DataFrame, catalog_lines: DataFrame, requests: DataFrame, history: DataFrame
) -> DataFrame:
    """Report duplicate keys per `rule`. `scope_id` is the file id or currency id."""
    keys_by_rule = {
        "feed": feed.selectExpr(
            "file_id as scope_id", "currency", "time_period as rate_date"
        ),
        "catalog": catalog_lines.filter("reason is distinct from 'MALFORMED'").select(
            "currency"
        ),
        "requests": requests.select("currency"),
        "history_day": history.selectExpr(
            "currency_id as scope_id", "date(valid_from) as rate_date"
        ),
    }
    return _union_with_label(
        "rule",
        {
            rule: find_duplicate_keys(df, df.columns)
            for rule, df in keys_by_rule.items()
        },
    )


def build_orphan_report(
    feed: DataFrame,
    catalog: DataFrame,
    series: DataFrame,
    snapshots: DataFrame,
    observations: DataFrame,
    currencies: DataFrame,
    history: DataFrame,
) -> DataFrame:
    """Report currency codes or ids with no parent row, per `rule`."""
    orphans_by_rule = {
        "series_to_catalog": find_orphan_keys(series, catalog, "currency"),
        "observations_to_series": find_orphan_keys(observations, series, "currency"),
        "snapshots_to_series": find_orphan_keys(snapshots, series, "currency"),
        "feed_to_series": find_orphan_keys(feed, series, "currency"),
        "history_to_currencies": find_orphan_keys(history, currencies, "currency_id"),
    }
    return _union_with_label("rule", orphans_by_rule).select(
        "rule", "currency", "currency_id", "orphan_rows"
    )


def build_domain_report(
    requests: DataFrame,
    series: DataFrame,
    currencies: DataFrame,
    observations: DataFrame,
) -> DataFrame:
    """Report domain rule violations per table, row and column. Duplicate requests count once."""

    def validate(df: DataFrame, *table_rules: DomainRule) -> DataFrame:
        length_rules = (
            max_length_rule(name, COLUMN_WIDTHS[name])
            for name in df.columns
            if name in COLUMN_WIDTHS
        )
        return find_rule_violations(
            df, df.columns[0], [*table_rules, currency_code("currency"), *length_rules]
        )

    violations_by_table = {
        SETUP_REQUESTS.name: validate(
            requests, *map(required, SETUP_REQUESTS.required)
        ).distinct(),
        RATE_SERIES.name: validate(series),
        CURRENCIES.name: validate(currencies),
        OBSERVATIONS.name: validate(observations, business_range_rule("obs_value")),
    }
    return _union_with_label("table_name", violations_by_table)
