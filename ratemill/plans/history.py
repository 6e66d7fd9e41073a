"""Synchronize the business rate history with the source observations."""

import json
from collections.abc import Iterable
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.context import ALL_DATES, Period, Run
from ratemill.operators.audit import count_anomalies_per_currency
from ratemill.operators.business_rates import compute_sync_watermark
from ratemill.operators.history import (
    ACTION_COUNTS,
    HISTORY_KEY,
    RATE_FIELDS,
    SOURCE_FIELDS,
    to_history_rows,
    compute_history_upserts,
    diff_history,
    get_known_currency_rates,
    find_overflowing_rates,
    with_run_metadata,
)
from ratemill.operators.relational import bloom_semi_join, union_all
from ratemill.plans.journal import Journal, Outcome, report
from ratemill.plans.writing import run_concurrently, quarantine
from ratemill.schemas import (
    BUSINESS_RATE,
    CURRENCIES,
    OBSERVATIONS,
    RATE_HISTORY,
    TableSpec,
)
from ratemill.sources.layout import YEARS_PER_BUCKET, TableManifest
from ratemill.sources.scratch import materialize_with_metrics, scratch_scope
from ratemill.sources.tasks import NARROW_ROW_BYTES, limit_task_size
from ratemill.sources.warehouse import StagedWrite, Warehouse

OVERFLOWING_RATES = "overflowing_rates"
YEAR_END_RATES = TableSpec(
    "year_end_rates",
    f"currency_id bigint, valid_from timestamp_ntz, rate {BUSINESS_RATE}",
    dated_by="valid_from",
)

_NO_CHANGES = {"rows_inserted": 0, "rows_updated": 0}


def read_history(warehouse: Warehouse, period: Period) -> DataFrame:
    """Read the committed history rows whose `valid_from` falls within the period."""
    return warehouse.read(RATE_HISTORY, period).filter(period.has_moment("valid_from"))


def read_audit_inputs(warehouse: Warehouse, period: Period) -> list[DataFrame]:
    """Read the committed observations, currencies and history needed to audit the period."""
    return [
        warehouse.read(spec, period)
        for spec in (OBSERVATIONS, CURRENCIES, RATE_HISTORY)
    ]


def scale_partitions_for_audit(
    warehouse: Warehouse, period: Period
) -> AbstractContextManager[None]:
    """Return a context manager that scales parallelism for joining the period's observations to its history."""
    sizes = (
        warehouse.table(spec).narrow_size(period)
        for spec in (OBSERVATIONS, RATE_HISTORY)
    )
    return limit_task_size(warehouse.spark, sum(sizes))


def count_stored_anomalies(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return the `anomaly_count` per `currency_id` in the committed tables."""
    return count_anomalies_per_currency(*read_audit_inputs(warehouse, period), period)


def read_watermark(warehouse: Warehouse) -> date:
    """Return the sync watermark: the date from which rates may be missing from the history."""
    return (
        compute_sync_watermark(
            warehouse.read(CURRENCIES), _refresh_year_end_rates(warehouse)
        )
        .first()
        .watermark
    )


def _refresh_year_end_rates(warehouse: Warehouse) -> DataFrame:
    """Refresh and return the latest positive rate per currency and year.

    The refresh is incremental: it reads only the changed history partitions and rewrites only the affected years.
    """
    history = warehouse.table(RATE_HISTORY)
    table = warehouse.table(YEAR_END_RATES)
    current_manifest = history.pointer()
    label = table.pointer().label
    previous_manifest = TableManifest(**json.loads(label or "{}"))
    if previous_manifest.commit != current_manifest.commit:
        changed_partitions = current_manifest.partitions_changed_since(
            previous_manifest
        )
        positive_rates = history.read(partitions=changed_partitions).filter("rate > 0")
        rates = positive_rates.groupBy("currency_id", F.year("valid_from")).agg(
            F.max("valid_from").alias("valid_from"),
            F.max_by("rate", "valid_from").alias("rate"),
        )
        if changed_partitions is None:
            table.stage(rates).overwrite(json.dumps(asdict(current_manifest)))
        else:
            years = {partition % YEARS_PER_BUCKET for partition in changed_partitions}
            other_buckets = table.read(partitions=years).filter(
                ~F.expr(current_manifest.partition).isin(*changed_partitions)
            )
            table.stage(union_all([rates, other_buckets])).overwrite_partitions(
                years, json.dumps(asdict(current_manifest))
            )
    return table.read()


def get_sync_period(warehouse: Warehouse, journal: Journal, end: date) -> Period:
    """Return the period from the watermark to `end`. Merges advance the watermark, so restarts reuse the original."""
    return Period(
        date.fromisoformat(
            journal.once("watermark", lambda: str(read_watermark(warehouse)))
        ),
        end,
    )


def commit_history_changes(
    warehouse: Warehouse, changes: DataFrame, run: Run
) -> dict[str, int]:
    """Commit inserted and updated rows, and return their counts.

    An update rewrites one year of its currency's bucket; an insert rewrites no existing data.
    """
    staged = warehouse.stage(RATE_HISTORY, changes)
    staged_rows = staged.rows
    counts = staged_rows.selectExpr(*ACTION_COUNTS).first().asDict()
    if counts["rows_updated"]:
        staged.replace(_updated_keys(staged_rows), _merge_label(run, counts))
    elif counts["rows_inserted"]:
        staged.append(_merge_label(run, counts))
    else:
        staged.discard()
    return counts


def merge_history(
    warehouse: Warehouse,
    run: Run,
    period: Period = ALL_DATES,
    currencies: DataFrame | None = None,
) -> Outcome:
    """Upsert the source rates for a period (all dates by default) into the history.

    No rows are deleted. Rates that overflow the business rate type are quarantined. `currencies` restricts the
    merge to a subset of the known currencies.
    """
    observations, history = warehouse.read(OBSERVATIONS, period), read_history(
        warehouse, period
    )
    if currencies is None:
        currencies = warehouse.read(CURRENCIES)
    else:
        observations = bloom_semi_join(observations, currencies, ["currency"])
        history = bloom_semi_join(history, currencies, ["currency_id"])
    rates = get_known_currency_rates(observations, currencies, period)

    def upsert_rates() -> dict[str, int]:
        changes = compute_history_upserts(
            history,
            to_history_rows(rates),
            run,
            warehouse.table(RATE_HISTORY).last_id(),
        )
        return commit_history_changes(warehouse, changes, run)

    with scale_partitions_for_audit(warehouse, period):
        counts, rows_rejected = run_concurrently(
            warehouse.spark,
            upsert_rates,
            lambda: _quarantine_overflows(warehouse, rates),
        )
    return report("merge_history", "MERGED", **counts, rows_rejected=rows_rejected)


@dataclass(frozen=True)
class Difference:
    """The materialized `diff_history` result for a period, used for both the anomaly count and the merge."""

    rows: DataFrame
    anomaly_count: int
    rows_inserted: int
    rows_updated: int

    @classmethod
    def find(cls, warehouse: Warehouse, period: Period) -> "Difference":
        diff = diff_history(*read_audit_inputs(warehouse, period), period)
        with scale_partitions_for_audit(warehouse, period):
            rows, metrics = materialize_with_metrics(
                diff, "count_if(is_anomaly) as anomaly_count", *ACTION_COUNTS
            )
        return cls(rows, **metrics)

    def merge(self, warehouse: Warehouse, run: Run) -> Outcome:
        """Write the upserts, the rows retained in rewritten partitions and the rejects concurrently, then commit."""
        table = warehouse.table(RATE_HISTORY)
        upserts = self.rows.filter("action in ('INSERTED', 'UPDATED')")
        counts = {
            "rows_inserted": self.rows_inserted,
            "rows_updated": self.rows_updated,
        }
        with limit_task_size(warehouse.spark, sum(counts.values()) * NARROW_ROW_BYTES):
            staged, retained, rows_rejected = run_concurrently(
                warehouse.spark,
                lambda: table.stage(
                    with_run_metadata(
                        upserts, [*HISTORY_KEY, *RATE_FIELDS], run, table.last_id()
                    )
                ),
                lambda: (
                    table.stage_without(_updated_keys(upserts))
                    if self.rows_updated
                    else StagedWrite(table)
                ),
                lambda: _quarantine_overflows(warehouse, self.rows),
            )
        if any(counts.values()):
            table.commit(staged, retained, _merge_label(run, counts))
        else:
            staged.discard()
        return report(
            "merge_history",
            "MERGED",
            **counts,
            rows_rejected=rows_rejected,
            anomaly_count=self.anomaly_count,
        )


def sync_history(
    warehouse: Warehouse, run: Run, period: Period, diff: Difference | None = None
) -> Outcome:
    """Run a full load if the history is empty. Otherwise audit the period and merge only if it has anomalies.

    Pass `diff` to reuse a difference already computed for the period.
    """
    if warehouse.table(RATE_HISTORY).is_empty():
        return merge_history(warehouse, run)
    with scratch_scope():
        diff = diff or Difference.find(warehouse, period)
        if diff.anomaly_count:
            return diff.merge(warehouse, run)
    return report("sync_history", "IN_SYNC", **_NO_CHANGES, anomaly_count=0)


def backfill_missed_syncs(
    warehouse: Warehouse, run: Run, run_dates: Iterable[date]
) -> list[Outcome]:
    """Backfill missed daily syncs in date order, each starting from the watermark left by the previous sync.

    Restarting the same run resumes from the first incomplete date.
    """
    outcomes = []
    history_row_count = Journal(warehouse, run.run_id).once(
        "history_rows", warehouse.read(RATE_HISTORY).count
    )
    for run_date in sorted(run_dates):
        metrics = _sync_missed_date(warehouse, run.part(run_date), run_date)
        history_row_count += metrics["rows_inserted"]
        outcomes.append(
            report(
                "catch_up",
                "SYNCED",
                run_date=run_date,
                **metrics,
                history_rows=history_row_count,
            )
        )
    return outcomes


def _sync_missed_date(
    warehouse: Warehouse, run: Run, run_date: date
) -> dict[str, object]:
    journal = Journal(warehouse, run.run_id)
    period = get_sync_period(warehouse, journal, run_date)

    def sync() -> dict[str, int]:
        with scratch_scope():
            diff = Difference.find(warehouse, period)
            anomalies_before = journal.once("audit", lambda: diff.anomaly_count)
            sync_history(warehouse, run, period, diff)
        anomalies_after = (
            count_stored_anomalies(warehouse, period)
            .selectExpr("sum(anomaly_count)")
            .first()[0]
            or 0
        )
        # Read the counts from the commit label so that rows merged just before an interruption are included.
        counts = json.loads(warehouse.table(RATE_HISTORY).pointer().label or "{}").get(
            run.run_id, _NO_CHANGES
        )
        return {
            "anomalies_before": anomalies_before,
            "anomalies_after": anomalies_after,
            **counts,
        }

    return {"watermark": period.start, **journal.once("sync", sync)}


def _updated_keys(changes: DataFrame) -> DataFrame:
    return changes.filter("action = 'UPDATED'").select(*HISTORY_KEY)


def _merge_label(run: Run, counts: dict[str, int]) -> str:
    return json.dumps({run.run_id: counts})


def _quarantine_overflows(warehouse: Warehouse, rates: DataFrame) -> int:
    rejects = find_overflowing_rates(rates).select(*SOURCE_FIELDS, "currency_id")
    return quarantine(warehouse, OVERFLOWING_RATES, rejects, "currency", "time_period")
