"""Policy scoring jobs over a folder of input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kilowatt.operators import monitoring as M
from kilowatt.plans.session_jobs import clean
from kilowatt.plans.storage import run_dir
from kilowatt.sources.sinks import write_table
from kilowatt.sources.tables import read_policies


def priced(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.policy_pricing(clean(spark, data_dir), read_policies(spark, data_dir))


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.policy_kpis(priced(spark, data_dir))


def policy_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    return priced(spark, data_dir)


def policy_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis(spark, data_dir)


def site_policy_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven policy KPIs per site and weekly window, each site's own cells priced under every policy.

    Sessions are aggregated to (site, week, hour-of-week) cells before the
    policies fan out, so a busy site costs one partial aggregate, not a
    large group.
    """
    by = ["site_label"]
    return M.policy_kpis(M.policy_pricing(clean(spark, data_dir), read_policies(spark, data_dir), by), by)


def site_policy_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.site_policy_review(clean(spark, data_dir), read_policies(spark, data_dir))


def recommend_bonuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.recommend_bonuses(kpis(spark, data_dir), read_policies(spark, data_dir))


def update_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.update_elasticity(kpis(spark, data_dir), read_policies(spark, data_dir))


def monitoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.monitoring_summary(kpis(spark, data_dir))


def kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.kpi_trend(kpis(spark, data_dir))


def policy_wait_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.wait_check(priced(spark, data_dir))


def policy_feedback_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the week-by-week loop; write the history and the final parameters; return the history."""
    out = run_dir(spark, "policy_feedback_loop", data_dir)
    history_path = os.path.join(out, "history")
    write_table(M.policy_feedback_loop(clean(spark, data_dir), read_policies(spark, data_dir)), history_path)
    history = spark.read.parquet(history_path)
    write_table(M.final_parameters(history), os.path.join(out, "final_parameters"))
    return history
