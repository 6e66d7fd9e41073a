"""Unique key, foreign key and domain checks that return violations as DataFrames."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.functions.decimals import fits_business_rate
from ratemill.operators.relational import union_all
from ratemill.schemas import CURRENCY_CODE_PATTERN, TableSpec


@dataclass(frozen=True)
class DomainRule:
    """A single-column rule. `broken` is a SQL predicate that is true for violations; a null result passes."""

    name: str
    column: str
    broken: str


def required(column: str) -> DomainRule:
    return DomainRule("REQUIRED", column, f"{column} is null")


def currency_code(column: str) -> DomainRule:
    return DomainRule("CODE", column, f"{column} not rlike r'{CURRENCY_CODE_PATTERN}'")


def max_length_rule(column: str, max_length: int) -> DomainRule:
    return DomainRule("WIDTH", column, f"length({column}) > {max_length}")


def business_range_rule(column: str) -> DomainRule:
    return DomainRule("OVERFLOW", column, f"not {fits_business_rate(column)}")


def get_domain_rules(spec: TableSpec) -> list[DomainRule]:
    """Return the domain rules declared by a table spec."""
    return [
        *map(required, spec.required),
        *map(currency_code, spec.codes),
        *(
            max_length_rule(column, max_length)
            for column, max_length in spec.widths.items()
        ),
    ]


def first_violated_rule(rules: Sequence[DomainRule]) -> Column:
    """Return `<rule> <column>` for the first rule a row violates, or null if all pass."""
    return F.expr(
        " ".join(
            [
                "case",
                *(f"when {r.broken} then '{r.name} {r.column}'" for r in rules),
                "end",
            ]
        )
    )


def find_rule_violations(
    df: DataFrame, id_column: str, rules: Sequence[DomainRule]
) -> DataFrame:
    """Return the `row_id`, `column_name` and `rule` of each violation."""
    rule_structs = ", ".join(
        f"struct('{rule.column}' as column_name, '{rule.name}' as rule, {rule.broken} as broken)"
        for rule in rules
    )
    return (
        df.filter(" or ".join(f"({rule.broken})" for rule in rules))
        .selectExpr(f"{id_column} as row_id", f"inline(array({rule_structs}))")
        .filter("broken")
        .drop("broken")
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `row_count`. Keys containing a null are ignored."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, column: str
) -> DataFrame:
    """Return the non-null values of `column` missing from `parent_df`, with their `orphan_rows` count."""
    key_counts = (
        child_df.dropna(subset=[column])
        .groupBy(column)
        .agg(F.count("*").alias("orphan_rows"))
    )
    # An anti join would be pushed below the aggregate and shuffle every child row.
    parent_keys = parent_df.select(column, F.lit(True).alias("_found"))
    return (
        key_counts.join(parent_keys, column, "left")
        .filter("_found is null")
        .drop("_found")
    )


def count_constraint_violations(
    spec: TableSpec,
    incoming: DataFrame,
    stored: DataFrame,
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Return the `count` of violations per `problem` that inserting `incoming` into a table would cause.

    `parents` maps each foreign key column to its parent table.
    """
    violations = {
        f"ORPHAN {column}": find_orphan_keys(incoming, parent, column)
        for column, parent in parents.items()
    }
    for key in map(list, spec.keys):
        conflicts = stored.join(incoming, key, "left_semi").select(*key)
        violations[f"REPEATED {', '.join(key)}"] = find_duplicate_keys(
            conflicts.union(incoming.select(*key)), key
        )
    domain_violations = find_rule_violations(
        incoming, spec.names[0], get_domain_rules(spec)
    ).selectExpr("rule || ' ' || column_name as problem")
    key_violations = (
        df.select(F.lit(problem).alias("problem")) for problem, df in violations.items()
    )
    return union_all([domain_violations, *key_violations]).groupBy("problem").count()
