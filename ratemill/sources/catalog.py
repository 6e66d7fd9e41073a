"""Parse and validate the source's catalog of available series, one per currency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.functions.csv_text import parse_csv_record, is_malformed
from ratemill.operators.constraints import get_domain_rules, first_violated_rule
from ratemill.operators.relational import with_columns_no_pushdown, first_per_group
from ratemill.schemas import CATALOG_FIELDS, SERIES_CATALOG

LINE_ORDER = ["catalog_id", "line_no"]


def validate_catalog_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the four stored fields from each data line and set `reason` on malformed or invalid lines."""
    record = parse_csv_record("line", [field.column for field in CATALOG_FIELDS])
    parsed_df = with_columns_no_pushdown(lines_df.filter("line_no > 1"), record=record)
    parsed_df = parsed_df.selectExpr(
        "*", *(f"record.{name} as {name}" for name in SERIES_CATALOG.names)
    )
    reason = F.when(is_malformed("record"), "MALFORMED").otherwise(
        first_violated_rule(get_domain_rules(SERIES_CATALOG))
    )
    return parsed_df.withColumn("reason", reason).drop("record")


def get_catalog_entries(validated_df: DataFrame) -> DataFrame:
    """Deduplicate by currency, keeping the first valid line."""
    valid_df = validated_df.filter("reason is null").select(
        *LINE_ORDER, *SERIES_CATALOG.names
    )
    return first_per_group(valid_df, ["currency"], LINE_ORDER)


def get_rejected_catalog_lines(
    validated_df: DataFrame, entries_df: DataFrame
) -> DataFrame:
    """Return the invalid and duplicate data lines with their rejection reasons."""
    return validated_df.join(entries_df, LINE_ORDER, "left_anti").selectExpr(
        *LINE_ORDER, "line", "coalesce(reason, 'REPEATED currency') as reason"
    )
