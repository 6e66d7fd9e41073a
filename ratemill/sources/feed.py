"""Validate rate file lines and parse them into typed observations.

Values are never trimmed, rounded or repaired: a line either matches the feed schema or is rejected with a reason.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.functions.csv_text import (
    parse_csv_record,
    is_malformed,
    parse_csv_record_unchecked,
)
from ratemill.functions.dates import ISO_DATE_PATTERN
from ratemill.operators.relational import with_columns_no_pushdown
from ratemill.schemas import FEED_FIELDS, SOURCE_RATE

FEED_COLUMNS = [field.column for field in FEED_FIELDS]
_TYPED_FIELDS = [
    f"cast(record.{field.column} as {field.type}) as {field.column}"
    for field in FEED_FIELDS
]

# Maps each data type to the pattern its values must match and the rejection reason for a mismatch.
_FORMAT_CHECKS = {
    "date": (ISO_DATE_PATTERN, "BAD_DATE"),
    SOURCE_RATE: (r"-?[0-9]{1,12}(?:\.[0-9]{1,6})?", "BAD_NUMBER"),
    "smallint": ("-?[0-9]+", "BAD_NUMBER"),
}


def _first_validation_error(record_column: str) -> Column:
    """Return `<reason> <field>` for the first check that a record fails, or null if it is valid."""
    required_checks = []
    format_checks = []
    length_checks = []
    for field in FEED_FIELDS:
        value_sql = f"{record_column}.{field.column}"
        if field.required:
            required_checks.append(
                f"when {value_sql} is null then 'MISSING_REQUIRED {field.header}'"
            )
        if field.width:
            length_checks.append(
                f"when length({value_sql}) > {field.width} then 'TOO_LONG {field.header}'"
            )
        else:
            pattern, reason = _FORMAT_CHECKS[field.type]
            is_valid_sql = rf"{value_sql} rlike r'\A{pattern}\z' and try_cast({value_sql} as {field.type}) is not null"
            format_checks.append(
                f"when {value_sql} is not null and not ({is_valid_sql}) then '{reason} {field.header}'"
            )
    field_error = F.expr(
        " ".join(["case", *required_checks, *format_checks, *length_checks, "end"])
    )
    return F.when(is_malformed(record_column), "MALFORMED").otherwise(field_error)


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Return every data line with its validation result and typed fields.

    `reason` and `field_name` are null for valid lines; the typed fields are null for invalid ones. The input's
    `series_key`, which identifies the requested series, is renamed to `requested_key`.
    """
    data_lines_df = lines_df.filter("line_no > 1").withColumnRenamed(
        "series_key", "requested_key"
    )
    parsed_df = data_lines_df.withColumn(
        "record", parse_csv_record("line", FEED_COLUMNS)
    )
    validated_df = with_columns_no_pushdown(
        parsed_df.withColumn("fault", _first_validation_error("record")),
        fault=F.col("fault"),
        record=F.expr("if(fault is null, record, null)"),
    )
    return validated_df.selectExpr(
        *data_lines_df.columns,
        "substring_index(fault, ' ', 1) as reason",
        "get(split(fault, ' '), 1) as field_name",
        *_TYPED_FIELDS,
    )


def parse_validated_lines(valid_lines_df: DataFrame) -> DataFrame:
    """Parse lines that have already passed validation into typed fields, without revalidating them."""
    parsed_df = with_columns_no_pushdown(
        valid_lines_df, record=parse_csv_record_unchecked("line", FEED_COLUMNS)
    ).drop("series_key")
    return parsed_df.selectExpr("*", *_TYPED_FIELDS).drop("line", "record")


def get_valid_lines(
    lines_df: DataFrame, strict: bool = False, empty_as_zero: bool = False
) -> DataFrame:
    """Return the lines that match the feed schema as typed rows.

    With `strict`, any invalid line fails the query. With `empty_as_zero`, an empty rate is read as 0.
    """
    is_valid = F.col("reason").isNull()
    if strict:
        message = F.expr(
            "concat_ws(' ', 'Line', line_no, 'of file', file_id, 'is', reason, field_name)"
        )
        is_valid = F.assert_true(is_valid, message).isNull()
    valid_df = (
        validate_lines(lines_df)
        .filter(is_valid)
        .drop("requested_key", "line", "reason", "field_name")
    )
    return (
        valid_df.withColumn("obs_value", F.zeroifnull("obs_value"))
        if empty_as_zero
        else valid_df
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that `validate_lines` marked as invalid, with their original text."""
    return validated_df.filter("reason is not null").selectExpr(
        "file_id",
        "line_no",
        "requested_key as series_key",
        "line",
        "reason",
        "field_name",
    )
