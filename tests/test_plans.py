"""Physical plan checks: column pruning, no Python UDFs on the built-in paths."""

from __future__ import annotations

import os
import re

import pytest

from conftest import data_dir
from kilowatt.plans import monitoring_jobs, panel_jobs, session_jobs, session_report_jobs, tariff_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        tariff_jobs.schedule,
        session_jobs.clean,
        session_report_jobs.hourly_demand,
        monitoring_jobs.policy_kpis,
        panel_jobs.panel,
        panel_jobs.rolling_volatility,
    ],
)
def test_no_python_in_builtin_queries(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_session_scan_reads_only_needed_columns(spark):
    plan = plan_of(tariff_jobs.schedule(spark, data_dir("sf0.001")))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans
    for cols in scans:
        names = {c.split("#")[0] for c in cols.split(",")}
        assert names == {"session_id", "connection_time", "disconnect_time", "done_charging_time", "kwh_delivered", "modified_at"}


def test_feedback_loop_groups_by_policy(spark):
    plan = plan_of(monitoring_jobs.M.policy_feedback_loop(session_jobs.clean(spark, data_dir("sf0.001")), monitoring_jobs.read_policies(spark, data_dir("sf0.001"))))
    assert "FlatMapGroupsInPandas" in plan and "policy_id" in plan


def test_clean_sessions_are_laid_out_by_date_without_sampling(spark, tmp_dir, monkeypatch):
    plans = {}
    monkeypatch.setattr(session_jobs, "write_table", lambda df, path, **_: plans.update({os.path.basename(path): plan_of(df)}))
    session_jobs.ingest_sessions(spark, data_dir("sf0.001"), tmp_dir)
    assert "REBALANCE_PARTITIONS_BY_COL" in plans["clean_sessions"]
    assert "rangepartitioning" not in plans["clean_sessions"]
