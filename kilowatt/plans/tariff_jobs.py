"""Tariff jobs: demand profile, priced schedule and its reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kilowatt.config import DEFAULT_TARIFF, TariffParams
from kilowatt.operators import charging_plan as CP
from kilowatt.operators import pricing as P
from kilowatt.operators.backtest import tariff_backtest as backtest
from kilowatt.plans.session_jobs import clean
from kilowatt.plans.storage import run_dir
from kilowatt.sources.sinks import write_table


def schedule(spark: SparkSession, data_dir: str, params: TariffParams = DEFAULT_TARIFF) -> DataFrame:
    return P.tariff_schedule(clean(spark, data_dir), params)


def demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.demand_profile(clean(spark, data_dir))


def tariff_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price the hour-of-week cells; write the schedule and its summary; return the schedule.

    The schedule has at most 168 rows, so it is computed once, written, and
    the summary is taken from the written table.
    """
    out = run_dir(spark, "tariff_schedule", data_dir)
    sched_path = os.path.join(out, "tariff_schedule")
    write_table(schedule(spark, data_dir), sched_path)
    written = spark.read.parquet(sched_path)
    write_table(P.tariff_summary(written), os.path.join(out, "tariff_summary"))
    return written.select(*P.SCHEDULE_COLUMNS)


def site_tariff_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.site_tariff_schedule(clean(spark, data_dir))


def station_tariff_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.station_tariff_schedule(clean(spark, data_dir))


def tariff_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.tariff_summary(schedule(spark, data_dir))


def hourly_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.hourly_tariff(schedule(spark, data_dir))


def period_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.period_revenue_change(schedule(spark, data_dir))


def utilization_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.utilization_shift(schedule(spark, data_dir))


def multiplier_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.multiplier_grid(schedule(spark, data_dir))


def offpeak_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.offpeak_uplift(schedule(spark, data_dir))


def tariff_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest(clean(spark, data_dir))


def smart_charging_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every session's plan, energy per clock hour; return the network's hourly load and cost before and after."""
    path = os.path.join(run_dir(spark, "smart_charging_plan", data_dir), "session_plans")
    write_table(CP.charging_plan(clean(spark, data_dir), CP.hourly_prices(schedule(spark, data_dir))), path)
    return CP.network_load(spark.read.parquet(path))
