"""Onboard newly requested currencies, from setup through to publishing their rates.

The daily sync starts at the watermark, so it never loads a new currency's historical rates. This job backfills them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.context import ALL_DATES, Run
from ratemill.functions.validity import is_tracked
from ratemill.operators.audit import count_anomalies_per_currency
from ratemill.operators.business_rates import CURRENT_RATE_COLUMNS
from ratemill.operators.ids import get_max_id
from ratemill.operators.relational import bloom_semi_join
from ratemill.plans import setup
from ratemill.plans.history import merge_history, scale_partitions_for_audit
from ratemill.plans.journal import Journal
from ratemill.plans.publishing import refresh_current_rates
from ratemill.plans.reloads import reload_active_series
from ratemill.plans.writing import run_concurrently
from ratemill.schemas import (
    CURRENCIES,
    OBSERVATIONS,
    RATE_HISTORY,
    RATE_SERIES,
    TableSpec,
)
from ratemill.sources.landing import read_landing
from ratemill.sources.scratch import materialize
from ratemill.sources.warehouse import Warehouse


def onboard(
    warehouse: Warehouse, run: Run, requests: DataFrame, landing_folder: str
) -> DataFrame:
    """Seed the requested series and currencies, then load, merge, audit and publish the newly added currency codes.

    Returns each new code's final state. An interrupted run resumes under the same run ID; a later run finds no new codes.
    """
    spark = warehouse.spark
    journal = Journal(warehouse, run.run_id)
    seed_specs = (RATE_SERIES, CURRENCIES)
    last_ids = journal.once(
        "last_ids",
        lambda: {s.name: get_max_id(warehouse.read(s), s.names[0]) for s in seed_specs},
    )

    def seed_series() -> None:
        journal.once(
            "catalog", lambda: setup.load_series_catalog(warehouse, landing_folder)
        )
        journal.once("seed_series", lambda: setup.seed_series(warehouse, run, requests))

    def seed_currencies() -> None:
        journal.once(
            "seed_currencies", lambda: setup.seed_currencies(warehouse, run, requests)
        )

    def get_added_codes(spec: TableSpec, flag_column: str) -> DataFrame:
        added_rows = warehouse.read(spec).filter(
            F.col(spec.names[0]) > last_ids[spec.name]
        )
        return added_rows.select("currency", F.lit(True).alias(flag_column))

    run_concurrently(spark, seed_series, seed_currencies)
    new_codes = get_added_codes(RATE_SERIES, "series_added").join(
        get_added_codes(CURRENCIES, "currency_added"), "currency", "full"
    )
    new_codes = materialize(new_codes.fillna(False))
    series = warehouse.read(RATE_SERIES).join(new_codes, "currency", "left_semi")
    tracked_currencies = materialize(
        warehouse.read(CURRENCIES)
        .filter(is_tracked())
        .join(new_codes, "currency", "left_semi")
    )

    journal.once(
        "reload",
        lambda: reload_active_series(
            warehouse, read_landing(spark, landing_folder, series), series
        ),
    )
    journal.once(
        "merge", lambda: merge_history(warehouse, run, currencies=tracked_currencies)
    )
    observations = bloom_semi_join(
        warehouse.read(OBSERVATIONS), new_codes, ["currency"]
    )
    history = bloom_semi_join(
        warehouse.read(RATE_HISTORY), tracked_currencies, ["currency_id"]
    )
    with scale_partitions_for_audit(warehouse, ALL_DATES):
        anomaly_counts = materialize(
            count_anomalies_per_currency(
                observations, tracked_currencies, history, ALL_DATES
            )
        )
    clean_currencies = tracked_currencies.join(
        anomaly_counts, "currency_id", "left_anti"
    )
    journal.once(
        "publish", lambda: refresh_current_rates(warehouse, run, clean_currencies)
    )

    observation_counts = observations.groupBy("currency").agg(
        F.count("*").alias("observation_rows")
    )
    history_counts = (
        warehouse.read(RATE_HISTORY)
        .groupBy("currency_id")
        .agg(F.count("*").alias("history_rows"))
    )
    return (
        new_codes.join(warehouse.read(CURRENCIES), "currency", "left")
        .join(observation_counts, "currency", "left")
        .join(history_counts, "currency_id", "left")
        .join(anomaly_counts, "currency_id", "left")
        .fillna(0, ["observation_rows", "history_rows", "anomaly_count"])
        .withColumn("anomalies_left", F.when(is_tracked(), F.col("anomaly_count")))
        .select(
            *new_codes.columns,
            "observation_rows",
            "history_rows",
            "anomalies_left",
            *CURRENT_RATE_COLUMNS
        )
    )
