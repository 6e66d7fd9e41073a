"""Strict CSV line parsing.

A line is valid if each field either contains no quotes or is fully quoted with inner quotes doubled. Spark's
parser silently repairs malformed input, so each line is validated with a regex first.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# An escaped quote matches as two adjacent quoted segments. No pattern backtracks, so matching takes linear time.
_QUOTED_FIELD_PATTERN = '(?:"[^"]*")++'
_FIELD_PATTERN = f'(?>{_QUOTED_FIELD_PATTERN}|[^,"]*)'
_CSV_LINE_PATTERN = rf'\A(?>[^"]*)(?:(?<![^,]){_QUOTED_FIELD_PATTERN}(?![^,])[^"]*)*+\z'

# The parser always has a second escape character, NUL by default. Use a line feed, which never occurs in a line.
_PARSER_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": "\n"}


def parse_csv_record(line_col: str, names: Sequence[str]) -> Column:
    """Parse a line into a struct of unquoted fields, null where empty. Check it with `is_malformed` before use."""
    is_valid = F.col(line_col).rlike(
        rf'\A(?:[^,"]*,|{_QUOTED_FIELD_PATTERN},){{{len(names) - 1}}}+{_FIELD_PATTERN}\z'
    )
    return F.when(is_valid, parse_csv_record_unchecked(line_col, names))


def parse_csv_record_unchecked(line_col: str, names: Sequence[str]) -> Column:
    """Parse like `parse_csv_record`, but skip validation. The line must be valid CSV with the given fields."""
    # The parser strips a byte order mark from the first line of a task and skips blank lines. Prepend a dummy
    # field to prevent both.
    schema = ", ".join(f"{name} string" for name in ["_guard", *names])
    return F.from_csv(F.concat(F.lit(","), line_col), schema, _PARSER_OPTIONS)


def is_malformed(record_col: str) -> Column:
    """Check whether `parse_csv_record` rejected a line for invalid CSV syntax or the wrong field count."""
    return F.isnull(record_col)


def split_csv_fields(line_col: str) -> Column:
    """Split a line into a variable-length array of unquoted fields, or null if it is not valid CSV."""
    raw_fields = f"regexp_extract_all({line_col} || ',', r'({_FIELD_PATTERN}),')"
    unquoted = (
        """if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return F.expr(
        f"if({line_col} rlike r'{_CSV_LINE_PATTERN}', transform({raw_fields}, f -> {unquoted}), null)"
    )
