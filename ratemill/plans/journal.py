"""Checkpoint step results in the warehouse so that an interrupted run can resume."""

import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

from ratemill.sources import files
from ratemill.sources.scratch import materialize_with_metrics, create_scratch_folder
from ratemill.sources.warehouse import Warehouse

Outcome = dict[str, Any]

log = logging.getLogger("ratemill")


def report(
    step: str, outcome: str, level: int = logging.INFO, **metrics: Any
) -> Outcome:
    """Log and return a step's outcome and metrics."""
    log.log(level, "%s: %s %s", step, outcome, metrics)
    return {"outcome": outcome, **metrics}


class Journal:
    """A persistent record of a run's completed steps."""

    def __init__(self, warehouse: Warehouse, run_id: str):
        self._spark = warehouse.spark
        self._folder = f"{warehouse.root}/_runs/{run_id}"

    def once(self, step: str, action: Callable[[], Any]) -> Any:
        """Run a step and record its JSON result, or return the result that an earlier attempt recorded.

        A step that was stopped before its record is written runs again, so it must be safe to repeat.
        """
        path = f"{self._folder}/{step}.json"
        if files.exists(self._spark, path):
            log.info("%s: finished in an earlier attempt", step)
            return files.read_json(self._spark, path)
        result = action()
        files.create_json(self._spark, path, result)
        return result

    def materialize_once(
        self, step: str, df: DataFrame, *metric_exprs: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize rows with some totals, or take an earlier attempt's copy if it is still there and whole."""

        def write_checkpoint() -> dict[str, Any]:
            path = f"{create_scratch_folder(self._spark)}/rows"
            _, metrics = materialize_with_metrics(df, *metric_exprs, path=path)
            return {
                "path": path,
                "bytes": files.size(self._spark, path),
                "totals": metrics,
            }

        checkpoint = self.once(step, write_checkpoint)
        if (
            not files.exists(self._spark, checkpoint["path"])
            or files.size(self._spark, checkpoint["path"]) != checkpoint["bytes"]
        ):
            checkpoint = write_checkpoint()
        return (
            self._spark.read.schema(df.schema).parquet(checkpoint["path"]),
            checkpoint["totals"],
        )

    def results(self) -> dict[str, Any]:
        """Return the results of all completed steps, keyed by step name."""
        names = files.list_names(self._spark, self._folder)
        return {
            name.removesuffix(".json"): files.read_json(
                self._spark, f"{self._folder}/{name}"
            )
            for name in names
        }
