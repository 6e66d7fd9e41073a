"""Inject failures at specified points to verify that a job recovers when restarted."""

from collections.abc import Callable, Iterable
from dataclasses import replace

from ratemill.plans.journal import log
from ratemill.sources.warehouse import Listener, Warehouse


class Stopped(Exception):
    """Raised to simulate a job failure."""


def inject_failure_at(event: str, table_name: str) -> Listener:
    """Return a listener that raises `Stopped` when `event` (`staged` or `committed`) occurs for the table."""

    def listener(*event_args: str) -> None:
        if event_args == (event, table_name):
            raise Stopped(f"{table_name} {event}")

    return listener


def run_with_injected_failures[T](
    warehouse: Warehouse,
    job: Callable[[Warehouse], T],
    failure_points: Iterable[tuple[str, str]],
) -> T:
    """Run a job once per failure point, then once more to completion. Attempts share only persisted state."""
    for event, table_name in failure_points:
        try:
            job(replace(warehouse, listener=inject_failure_at(event, table_name)))
        except Stopped as exc:
            log.warning("Stopped with %s; starting again", exc)
        else:
            log.warning(
                "The job ended before %s was %s, so that stop wasn't rehearsed",
                table_name,
                event,
            )
    return job(warehouse)
