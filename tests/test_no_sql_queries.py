"""Queries without a SQL statement, checked against brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from kilowatt.operators import monitoring as M
from kilowatt.operators import session_reports as R
from kilowatt.plans.session_jobs import clean
from kilowatt.sources.tables import read_policies


def test_feedback_loop_matches_spark_scoring(spark):
    d = data_dir("sf0.001")
    sessions = clean(spark, d)
    history = M.policy_feedback_loop(sessions, read_policies(spark, d)).toPandas()
    history = history.sort_values(["policy_id", "window_start"]).reset_index(drop=True)
    # Score every (policy, window) with the parameters the loop used, as its own policy.
    params = spark.createDataFrame(
        [(i, "row", float(r.elasticity), float(r.surge_bonus), float(r.discount_bonus)) for i, r in history.iterrows()],
        "policy_id int, label string, elasticity double, surge_bonus double, discount_bonus double",
    )
    windows = spark.createDataFrame([(i, r.window_start.to_pydatetime()) for i, r in history.iterrows()], "policy_id int, window_start timestamp")
    priced = M.policy_pricing(sessions, params).join(windows, ["policy_id", "window_start"], "inner")
    kpis = {r["policy_id"]: r for r in M.policy_kpis(priced).collect()}
    for i, r in history.iterrows():
        k = kpis[i]
        for c in M.KPI_COLUMNS:
            assert getattr(r, c) == pytest.approx(k[c], rel=1e-9, abs=1e-9), (i, c)
    # Each next window's parameters follow the adjustment rules.
    for pid, g in history.groupby("policy_id"):
        rows = list(g.itertuples())
        for a, b in zip(rows, rows[1:]):
            s = min(a.surge_bonus + 0.04, 0.30) if a.avg_utilization > 0.75 else max(a.surge_bonus - 0.02, -0.10) if a.avg_utilization < 0.45 else a.surge_bonus
            dd = min(a.discount_bonus + 0.04, 0.20) if a.offpeak_util < 0.35 else max(a.discount_bonus - 0.02, -0.05)
            e = 0.9 * a.elasticity + 0.1 * abs(a.volume_change_frac) / max(abs(a.price_change_frac), 1e-6)
            assert (b.surge_bonus, b.discount_bonus, b.elasticity) == (pytest.approx(s), pytest.approx(dd), pytest.approx(e))


def test_first_window_of_default_policy_equals_weekly_kpis(spark):
    d = data_dir("sf0.001")
    sessions = clean(spark, d)
    pol = read_policies(spark, d)
    history = M.policy_feedback_loop(sessions, pol).filter("policy_id = 1").orderBy("window_start").first()
    direct = M.policy_kpis(M.policy_pricing(sessions, pol)).filter("policy_id = 1").orderBy("window_start").first()
    for c in M.KPI_COLUMNS:
        assert history[c] == pytest.approx(direct[c])


def test_approx_quantiles_rank_bound(spark):
    sessions = clean(spark, data_dir("sf0.01"))
    approx = {r["site_label"]: r for r in R.approx_duration_quantiles(sessions).collect()}
    values = {}
    for r in sessions.select("site_label", "session_hours").collect():
        values.setdefault(r["site_label"], []).append(r["session_hours"])
    for site, xs in values.items():
        xs.sort()
        n = len(xs)
        assert approx[site]["n"] == n
        for name, p in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            v = approx[site][name]
            assert v in xs
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1e-9
