"""Session report jobs over a folder of input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kilowatt.operators import session_reports as R
from kilowatt.operators import site_reports as SR
from kilowatt.operators import stations as ST
from kilowatt.plans.session_jobs import clean
from kilowatt.plans.storage import run_dir
from kilowatt.sources.sinks import write_ordered


def period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.period_summary(clean(spark, data_dir))


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hourly_demand(clean(spark, data_dir))


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.peak_hour(R.hourly_demand(clean(spark, data_dir)))


def weekday_site_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weekday_site_demand(clean(spark, data_dir))


def energy_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.energy_stats(clean(spark, data_dir))


def energy_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.energy_histogram(clean(spark, data_dir))


def revenue_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.revenue_histogram(clean(spark, data_dir))


def energy_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.energy_density(clean(spark, data_dir))


def utilization_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.utilization_density(clean(spark, data_dir))


def duration_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.duration_density(clean(spark, data_dir))


def duration_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.duration_box_stats(clean(spark, data_dir))


def utilization_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.utilization_grid(clean(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_revenue(clean(spark, data_dir))


def idle_energy_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.idle_energy_correlation(clean(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_duration_quantiles(clean(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.session_summary(clean(spark, data_dir))


def station_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.station_load(clean(spark, data_dir, extra=ST.STATION_NUMBERS))


def site_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily report ordered by site and date, and return it."""
    path = os.path.join(run_dir(spark, "site_daily_report", data_dir), "site_daily_report")
    write_ordered(SR.site_daily_report(clean(spark, data_dir, extra=["timezone"])), path, ["site_label", "local_date"])
    return spark.read.parquet(path)


def driver_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return SR.driver_requests(clean(spark, data_dir, extra=["user_inputs"]))
