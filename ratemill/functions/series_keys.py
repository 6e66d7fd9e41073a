"""Series keys: `EXR.<frequency>.<currency>.<base currency>.<rate type>.<suffix>`."""

import re
from itertools import product, takewhile
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

DATAFLOW_PREFIX = "EXR."
NUM_DIMENSIONS = 5
DAILY_SPOT_KEY_TEMPLATE = "EXR.D.%s.EUR.SP00.A"
DAILY_SPOT_PATTERN = "D..EUR.SP00.A"


def matches_pattern(key_col: str, pattern: str) -> Column:
    """Check whether a key matches a pattern like `D+W..EUR.SP00.A`: `+` means OR and an empty part is a wildcard."""
    dimensions = pattern.split(".")
    if len(dimensions) != NUM_DIMENSIONS:
        raise ValueError(
            f"A key pattern has {NUM_DIMENSIONS} dot-separated parts: {pattern!r}"
        )
    dimension_regexes = (
        "|".join(map(re.escape, part.split("+"))) if part else "[^.]*"
        for part in dimensions
    )
    key_regex = (
        r"\A"
        + re.escape(DATAFLOW_PREFIX)
        + r"\.".join(f"(?:{part})" for part in dimension_regexes)
        + r"\z"
    )
    # Simple predicates on the pattern's literal prefix can be pushed down for data skipping; a regex cannot.
    prefix_dimensions = [part.split("+") for part in takewhile(bool, dimensions)]
    prefixes = [
        DATAFLOW_PREFIX + "".join(f"{part}." for part in parts)
        for parts in product(*prefix_dimensions)
    ]
    if len(prefix_dimensions) == NUM_DIMENSIONS:
        return F.col(key_col).isin([prefix.removesuffix(".") for prefix in prefixes])
    return F.col(key_col).startswith(commonprefix(prefixes)) & F.col(key_col).rlike(
        key_regex
    )
