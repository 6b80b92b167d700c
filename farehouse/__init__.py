"""A taxi-trip data warehouse on Apache Spark: ingests CSV files into bronze, silver, a star schema and reports."""

from farehouse.plans.load import run_load
from farehouse.session import create_session
from farehouse.sources.warehouse import Warehouse
from farehouse.star import Star

__all__ = ["Star", "Warehouse", "create_session", "run_load"]
