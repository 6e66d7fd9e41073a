"""Point-in-time (as-of) lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.operators.relational import union_all
from ratemill.operators.timelines import Timeline


def lookup_as_of(
    lookups: DataFrame, quotes: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Return the latest non-null value of each value column in `quotes` as of each distinct key and date in `lookups`.

    Each column must have at most one quote per key and date. Both inputs are aggregated into one timeline with a row
    per key and date, which deduplicates lookups and avoids joining each lookup to every quote.
    """
    value_cols = [name for name in quotes.columns if name not in (*keys, date_col)]
    timeline = (
        union_all(
            [lookups.select(*keys, date_col, F.lit(True).alias("_asked")), quotes]
        )
        .groupBy(*keys, date_col)
        .agg(*(F.max(name).alias(name) for name in ["_asked", *value_cols]))
    )
    return (
        Timeline(timeline, keys, date_col)
        .filled_forward(value_cols)
        .filter("_asked")
        .select(*keys, date_col, *value_cols)
    )
