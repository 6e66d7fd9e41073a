"""Write helpers shared by several jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ratemill.operators.constraints import count_constraint_violations
from ratemill.schemas import TableSpec
from ratemill.sources.warehouse import Warehouse


class ConstraintViolation(ValueError):
    """Raised when rows violate a table's constraints. Nothing is committed."""


def append_checked(warehouse: Warehouse, spec: TableSpec, df: DataFrame) -> int:
    """Append all rows and return the row count. If any violates a declared constraint, append nothing and raise."""
    table = warehouse.table(spec)
    staged = table.stage(df)
    parent_dfs = {column: warehouse.read(parent) for column, parent in spec.parents}
    row_count, violations = run_concurrently(
        warehouse.spark,
        staged.rows.count,
        count_constraint_violations(
            spec, staged.rows, table.read(), parent_dfs
        ).collect,
    )
    if row_count and not violations:
        staged.append()
    else:
        staged.discard()
    if violations:
        raise ConstraintViolation(
            f"Nothing was appended to {spec.name}: {dict(violations)}"
        )
    return row_count


def quarantine(
    warehouse: Warehouse, table_name: str, rejected_df: DataFrame, *key_columns: str
) -> int:
    """Upsert rejected rows into a quarantine table and return their count. Existing rows with the same key are replaced."""
    staged = warehouse.stage(
        TableSpec(table_name, columns="", bucketed_by=key_columns[0]), rejected_df
    )
    if row_count := staged.rows.count():
        staged.upsert(*key_columns)
    else:
        staged.discard()
        staged.table.create_if_missing()
    return row_count


def run_concurrently[T](
    spark: SparkSession, *actions: Callable[[], T], at_once: int | None = None
) -> list[T]:
    """Run independent Spark jobs concurrently so that small stages don't leave the cluster idle."""
    with ThreadPoolExecutor(at_once or len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def write_reports(
    warehouse: Warehouse, report_builders: Mapping[str, Callable[[], DataFrame]]
) -> None:
    """Build independent reports concurrently, each overwriting the table of the same name."""

    def make_writer(name: str) -> Callable[[], None]:
        return lambda: warehouse.stage(name, report_builders[name]()).overwrite()

    run_concurrently(warehouse.spark, *map(make_writer, report_builders))
