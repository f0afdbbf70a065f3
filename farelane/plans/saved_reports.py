"""Preconfigured jobs for schedulers that pass only a Spark session and a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelane.plans.dashboard import daily_revenue_refresh, sliced_dashboard
from farelane.serving import Slicers

TERMINAL_WEEK = Slicers(
    date(2019, 2, 5), date(2019, 2, 11), "everyday", "Orvane Terminal"
)
SECOND_WEEK = date(2019, 2, 11)


def terminal_week_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily KPIs for `everyday` rides from Orvane Terminal, 5 to 11 February 2019."""
    return sliced_dashboard(spark, data_dir, slicers=TERMINAL_WEEK)


def revenue_after_first_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily revenue for the feed's first week, then refresh it with the remaining data."""
    return daily_revenue_refresh(spark, data_dir, first_load_until=SECOND_WEEK)
