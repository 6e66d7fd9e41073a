"""Exchange-rate ingestion, pricing rates, reconciliation and profiling on Apache Spark."""

from ratemill.context import Period, Run
from ratemill.session import build_session
from ratemill.sources.warehouse import Warehouse

__all__ = ["Period", "Run", "Warehouse", "build_session"]
