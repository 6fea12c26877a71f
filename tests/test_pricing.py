"""Tariff multipliers, demand response and the schedule reports."""

from __future__ import annotations

import pytest

from kilowatt.operators import monitoring as M
from kilowatt.operators import pricing as P

# Each cell has 100 kWh and 10 sessions, so old revenue is 1,500.
CASES = [
    (0.00, 0.60, 11, 1008.0),
    (0.15, 0.725, 11, 1177.21875),
    (0.30, 0.85, 10, 1332.375),
    (0.31, 1.0, 10, 1500.0),
    (0.79, 1.0, 10, 1500.0),
    (0.80, 1.30, 9, 1774.5),
    (0.90, 1.55, 8, 1941.375),
    (1.00, 1.80, 8, 2052.0),
    (None, 1.0, 10, 1500.0),
]


def test_price_cells(spark):
    rows = [(h, 0, u, 100.0, 10) for h, (u, *_rest) in enumerate(CASES)]
    profile = spark.createDataFrame(rows, "hour int, day_of_week int, predicted_util double, kwh double, session_count bigint")
    out = {r["hour"]: r for r in P.price_cells(profile).collect()}
    for h, (u, m, sessions, revenue) in enumerate(CASES):
        r = out[h]
        assert r["tariff_multiplier"] == pytest.approx(m)
        assert r["sessions_new"] == sessions
        assert r["revenue_new"] == pytest.approx(revenue)
        assert r["revenue_old"] == pytest.approx(1500.0)
        if u is not None:
            assert 0.0 <= r["util_after"] <= 1.0


def test_published_cell(spark):
    profile = spark.createDataFrame([(13, 2, 0.846794673649495, 85.721, 7)], "hour int, day_of_week int, predicted_util double, kwh double, session_count bigint")
    r = P.price_cells(profile).first()
    assert r["tariff_multiplier"] == pytest.approx(1.416987, abs=1e-6)
    assert r["sessions_new"] == 6
    assert r["revenue_new"] == pytest.approx(1594.059972, abs=1e-6)
    assert r["period"] == "Peak"


def test_multiplier_never_falls_as_utilization_rises(spark):
    us = [i / 200 for i in range(201)]
    profile = spark.createDataFrame([(0, 0, u, 1.0, 1) for u in us], "hour int, day_of_week int, predicted_util double, kwh double, session_count bigint")
    ms = [r["tariff_multiplier"] for r in P.price_cells(profile).orderBy("predicted_util").collect()]
    assert all(a <= b for a, b in zip(ms, ms[1:]))


def test_utilization_shift_edges(spark):
    sched = spark.createDataFrame([(0.0, 1.0)], "predicted_util double, util_after double")
    out = {(r["which"], r["bin"]): r["cells"] for r in P.utilization_shift(sched).collect()}
    assert len(out) == 78
    assert out[("before", 1)] == 1 and out[("after", 39)] == 1 and sum(out.values()) == 2


def cells(spark, rows):
    return spark.createDataFrame(rows, "hour int, util double, kwh double, elasticity double, surge_bonus double, discount_bonus double")


def test_policy_multiplier_limits(spark):
    out = M.price_under_policy(cells(spark, [(12, 1.0, 1.0, 0.3, 0.30, 0.0), (12, 0.0, 1.0, 0.3, 0.0, 0.20)])).collect()
    assert [r["multiplier"] for r in out] == [pytest.approx(2.0), pytest.approx(0.5)]


def test_wait_proxy(spark):
    out = M.price_under_policy(cells(spark, [(12, 1.0, 1.0, 0.0, 0.0, 0.0), (12, 1.0, 1.0, 0.3, 0.0, 0.0)])).collect()
    assert out[0]["wait_minutes"] == pytest.approx(15.0)
    assert out[1]["wait_minutes"] == 0.0


def test_recommend_bonuses_and_elasticity(spark):
    from pyspark.sql import functions as F

    kpis = spark.createDataFrame(
        [(1, 0.80, 0.30, 0.10, -0.03), (2, 0.40, 0.50, 0.10, -0.05), (3, 0.75, 0.35, 0.0, 0.0)],
        "policy_id int, avg_utilization double, offpeak_util double, price_change_frac double, volume_change_frac double",
    ).withColumn("window_start", F.current_timestamp())
    policies = spark.createDataFrame([(i, "p", 0.30, 0.0, 0.0) for i in (1, 2, 3)], "policy_id int, label string, elasticity double, surge_bonus double, discount_bonus double")
    b = {r["policy_id"]: (r["next_surge_bonus"], r["next_discount_bonus"]) for r in M.recommend_bonuses(kpis, policies).collect()}
    assert b[1] == (pytest.approx(0.04), pytest.approx(0.04))
    assert b[2] == (pytest.approx(-0.02), pytest.approx(-0.02))
    assert b[3] == (pytest.approx(0.0), pytest.approx(-0.02))
    e = {r["policy_id"]: r["next_elasticity"] for r in M.update_elasticity(kpis, policies).collect()}
    assert e[1] == pytest.approx(0.30) and e[2] == pytest.approx(0.32) and e[3] == pytest.approx(0.27)
