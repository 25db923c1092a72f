"""Loan-collections data jobs for Apache Spark.

Incoming CSV files are validated and upserted into landing tables, copied to append-only bronze
tables, cleaned into silver tables and aggregated into the gold marts behind the lender, agent,
branch and HR dashboards. The jobs are in :mod:`loanlake.plans` and :mod:`loanlake.streaming`.
"""

from loanlake.clock import PERIOD_END, Clock, wall_clock

__all__ = ["PERIOD_END", "Clock", "wall_clock"]
