"""Test ordered and skew-handling operators against reference results computed over each whole group."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratemill.functions.dates import day_bucket
from ratemill.operators.as_of import lookup_as_of
from ratemill.operators.blocks import BLOCK_COLUMN, BlockedWindow
from ratemill.operators.ids import assign_ids, number_rows
from ratemill.operators.quantiles import describe_values
from ratemill.operators.relational import bloom_semi_join, salted_join
from tests.builders import make_df, values

SCHEMA = "key string, day date, value int"


@pytest.fixture
def rows():
    """Return skewed rows with one hot key, long gaps between dates, and one date range of only null values."""
    rng = random.Random(3)

    def generate_value(day: int) -> int | None:
        return None if 300 < day < 500 or rng.random() < 0.2 else rng.randint(-9, 40)

    return sorted(
        (key, date(2020, 1, 1) + timedelta(day), generate_value(day))
        for key, count in {"hot": 400, "small": 30, "single": 1}.items()
        for day in rng.sample(range(1500), count)
    )


def earlier_values(rows, key, day):
    return [v for k, d, v in rows if k == key and d < day and v is not None]


@pytest.fixture(params=["calendar", "size"])
def blocks(request, spark, many_blocks, rows):
    if request.param == "calendar":
        return BlockedWindow(
            make_df(SCHEMA, rows).withColumn(BLOCK_COLUMN, day_bucket("day", 7)),
            ["key"],
            ["day"],
        )
    return BlockedWindow.by_size(make_df(SCHEMA, rows), ["key"], ["day"])


def test_hot_key_is_split_across_blocks(blocks):
    assert max(values(blocks.rows.groupBy("key", BLOCK_COLUMN).count(), "count")) < 100


def test_running_sums_carry_across_blocks(blocks, rows):
    result_df = blocks.with_sum_before(
        "before", F.col("value"), totals={"size": F.lit(1)}
    )
    assert values(result_df, "key", "day", "before", "size") == [
        (
            key,
            day,
            sum(earlier_values(rows, key, day)),
            sum(k == key for k, _, _ in rows),
        )
        for key, day, _ in rows
    ]


def test_running_maxima_carry_across_blocks(blocks, rows):
    assert values(
        blocks.with_max_before("before", F.col("value")), "key", "day", "before"
    ) == [
        (key, day, max(earlier_values(rows, key, day), default=None))
        for key, day, _ in rows
    ]


def test_summary_statistics_are_exact(spark, many_blocks, rows):
    quantiles = {"lowest": 0, "third": 1 / 3, "middle": 0.5, "highest": 1}
    rows = [*rows, ("empty", date.min, None), ("lone", date.min, 5)]
    stats = {
        row.key: row
        for row in describe_values(
            make_df(SCHEMA, rows), ["key"], "value", quantiles
        ).collect()
    }
    for key in ("hot", "small"):
        numbers, row = earlier_values(rows, key, date.max), stats[key]
        assert (row.n_values, row.n_missing) == (
            len(numbers),
            sum(k == key and v is None for k, _, v in rows),
        )
        assert [row.mean_value, row.sd_value] == pytest.approx(
            [np.mean(numbers), np.std(numbers, ddof=1)]
        )
        assert [row[name] for name in quantiles] == pytest.approx(
            np.quantile(numbers, list(quantiles.values()))
        )
    assert (stats["lone"].middle, stats["lone"].sd_value) == (5, None)
    assert (
        stats["empty"].n_missing,
        stats["empty"].middle,
        stats["empty"].mean_value,
    ) == (1, None, None)


def test_row_numbers_are_consecutive_in_sort_order(spark, many_blocks, rows):
    numbered_df = number_rows(
        make_df(SCHEMA, rows[::-1]), "id", ["key", "day"], after=2**40
    )
    assert values(numbered_df, "id", "key", "day") == [
        (2**40 + n, k, d) for n, (k, d, _) in enumerate(rows, start=1)
    ]
    assert number_rows(make_df(SCHEMA, []), "id", ["key"]).isEmpty()


def test_new_ids_are_unique_and_independent_of_partitioning(spark):
    id_dfs = [
        assign_ids(spark.range(200_000, numPartitions=n), "new_id", ["id"], after=77)
        for n in (1, 5)
    ]
    assert tuple(
        id_dfs[0].selectExpr("count(distinct new_id)", "min(new_id) > 77").first()
    ) == (200_000, True)
    assert id_dfs[0].exceptAll(id_dfs[1]).isEmpty()


def test_as_of_lookup_ignores_future_values(spark, rows):
    lookups = [
        (key, date(2019, 12, 20) + timedelta(n))
        for key in ("hot", "small", "absent")
        for n in range(0, 1600, 7)
    ]
    result_df = lookup_as_of(
        make_df("key string, day date", lookups * 2),
        make_df(SCHEMA, rows),
        ["key"],
        "day",
    )
    assert values(result_df) == [
        (key, day, [None, *earlier_values(rows, key, day + timedelta(1))][-1])
        for key, day in sorted(lookups)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(settings, rows, how):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    facts_df = make_df(SCHEMA, [*rows, (None, date.min, 1)])
    lookup_df = make_df(
        "key string, note string",
        [("hot", "one"), ("hot", "two"), ("single", None), (None, "null")],
    )
    assert values(salted_join(facts_df, lookup_df, ["key"], ["day"], how)) == values(
        facts_df.join(lookup_df, "key", how)
    )


def test_bloom_semi_join_keeps_all_matches_with_few_false_positives(spark):
    candidate_ids = values(
        bloom_semi_join(spark.range(200_000), spark.range(0, 200_000, 100), ["id"]),
        "id",
    )
    assert (
        set(range(0, 200_000, 100)) <= set(candidate_ids) and len(candidate_ids) < 2500
    )
    assert bloom_semi_join(spark.range(9), spark.range(0), ["id"]).isEmpty()
