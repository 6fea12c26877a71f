"""Gap fill, occupancy rate, lags and split, rolling windows and quantiles."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from kilowatt.operators import distributions as D
from kilowatt.operators import features as FT
from kilowatt.operators import ordering as O
from kilowatt.operators import panel as PN
from kilowatt.operators import panel_reports as PR


def test_fill_gaps(spark):
    rows = [(1, i, v, None, None, None) for i, v in enumerate([None, 2.0, None, 5.0, None])] + [(2, 0, None, None, None, None)]
    df = spark.createDataFrame(rows, "zone_id bigint, step int, occupancy double, price double, duration double, volume double")
    once = PN.fill_gaps(df)
    got = [r["occupancy"] for r in once.filter("zone_id = 1").orderBy("step").collect()]
    assert got == [2.0, 2.0, 2.0, 5.0, 5.0]
    assert once.filter("zone_id = 2").first()["occupancy"] is None
    twice = PN.fill_gaps(once)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_occupancy_rate(spark):
    readings = spark.createDataFrame(
        [(1, 0, 2.0), (1, 1, 5.0), (1, 2, None), (2, 0, 3.0), (3, 0, 1.0)], "zone_id bigint, step int, occupancy double"
    ).select("*", *[F.lit(None).cast("double").alias(m) for m in ["price", "duration", "volume"]])
    zones = spark.createDataFrame([(1, 4), (2, 0)], "zone_id bigint, charger_count bigint")
    out = {(r["zone_id"], r["step"]): r["occupancy_rate"] for r in PN.occupancy_rate(readings, zones).collect()}
    assert out == {(1, 0): 0.5, (1, 1): 1.0, (1, 2): None, (2, 0): 0.0, (3, 0): 0.0}


def test_zone_lags_and_split(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(7, i, start + dt.timedelta(hours=i), float(i), i / 100) for i in range(20)]
    panel = spark.createDataFrame(rows, "zone_id bigint, step int, ts timestamp_ntz, occupancy double, occupancy_rate double")
    feats = FT.zone_features(panel).orderBy("step").collect()
    assert len(feats) == 8
    first = feats[0]
    assert first["lag_1"] == pytest.approx(0.11) and first["lag_12"] == pytest.approx(0.0)
    assert first["rolling_mean_12"] == pytest.approx(0.055)
    assert [r["is_train"] for r in feats] == [True] * 6 + [False] * 2


@pytest.mark.parametrize("steps, k", [(3, 24), (4, 2), (20, 5), (200, 24)])
def test_volatility_window(steps, k):
    assert PR.volatility_window(steps) == k


def test_box_stats(spark):
    vals = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (8.0,)], "v double")
    r = D.box_stats(vals).first()
    assert (r["q1"], r["median"], r["q3"]) == (pytest.approx(1.75), pytest.approx(3.0), pytest.approx(5.0))
    assert r["n"] == 4 and r["outliers"] == 0


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    xs = np.concatenate([rng.normal(size=997), np.full(300, 1.5)])
    groups = rng.integers(0, 3, size=len(xs))
    df = spark.createDataFrame([(int(g), float(x)) for g, x in zip(groups, xs)], "g int, v double").repartition(5)
    got = {r["g"]: r for r in O.exact_quantiles(df, "v", [0.1, 0.5, 0.99], ["g"], ["a", "b", "c"]).collect()}
    for g in range(3):
        sel = xs[groups == g]
        assert got[g]["n"] == len(sel)
        for name, p in zip("abc", [0.1, 0.5, 0.99]):
            assert got[g][name] == pytest.approx(np.percentile(sel, p * 100), abs=1e-12)


def test_global_rank_and_lag_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(f"id{i:04d}", int(t), float(rng.normal())) for i, t in enumerate(rng.integers(0, 50, size=600))]
    df = spark.createDataFrame(rows, "session_id string, t long, kwh double").withColumn("connect_ts", F.timestamp_seconds("t"))
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    expect_prev = {r[0]: (ordered[i - 1][2] if i else None) for i, r in enumerate(ordered)}
    for parts in (1, 7):
        got = {r["session_id"]: r["kwh_lag1"] for r in FT.previous_session_energy(df.repartition(parts)).collect()}
        assert got == expect_prev
    ranks = {r["session_id"]: r["_rank"] for r in O.with_rank(df.repartition(4), ["connect_ts", "session_id"]).collect()}
    assert ranks == {r[0]: i + 1 for i, r in enumerate(ordered)}


def test_histogram_counts_sum(spark):
    vals = spark.createDataFrame([(float(x),) for x in [0.0, 0.5, 1.0, 1.0, 3.0]], "v double")
    h = D.histogram(vals, 3).orderBy("bin").collect()
    assert [r["n"] for r in h] == [2, 2, 1]
    assert h[-1]["hi"] == 3.0
    const = D.histogram(spark.createDataFrame([(2.0,), (2.0,)], "v double"), 4).collect()
    assert sum(r["n"] for r in const) == 2 and min(r["lo"] for r in const) == 1.5


def test_density_integrates_to_about_one(spark):
    rng = np.random.default_rng(1)
    vals = spark.createDataFrame([(float(x),) for x in rng.normal(size=400)], "v double")
    d = D.kernel_density(vals, 200, pad_bandwidths=3.0).orderBy("point").collect()
    xs = np.array([r["x"] for r in d])
    ys = np.array([r["density"] for r in d])
    assert np.trapezoid(ys, xs) == pytest.approx(1.0, abs=0.02)
    assert D.kernel_density(spark.createDataFrame([(1.0,), (1.0,)], "v double"), 10).count() == 0


def _brute_density(vals: np.ndarray, points: int) -> np.ndarray:
    n = len(vals)
    h = vals.std(ddof=1) * n ** -0.2
    xs = np.linspace(vals.min(), vals.max(), points)
    return np.array([np.exp(-0.5 * ((x - vals) / h) ** 2).sum() for x in xs]) / (n * h * np.sqrt(2 * np.pi))


def test_density_matches_brute_force_across_a_wide_gap(spark):
    # A dense cluster and a few far values: grid points between them lie
    # beyond every kernel's reach and must come back as exact zeros.
    rng = np.random.default_rng(7)
    a = np.concatenate([rng.normal(0.0, 1.0, 3000), np.full(4, 100.0), [100.5, 99.25]])
    b = np.concatenate([rng.normal(5.0, 2.0, 500), np.full(3, 5.0)])
    rows = [(float(x), "a") for x in a] + [(float(x), "b") for x in b] + [(None, "a"), (7.0, "single")]
    df = spark.createDataFrame(rows, "v double, g string")
    got = D.kernel_density(df, 128, group_cols=["g"]).orderBy("g", "point").toPandas()
    assert sorted(set(got["g"])) == ["a", "b"]
    for key, vals in (("a", a), ("b", b)):
        part = got[got["g"] == key]
        assert list(part["point"]) == list(range(128))
        np.testing.assert_allclose(part["density"].to_numpy(), _brute_density(vals, 128), rtol=1e-9, atol=1e-15)
    gap = got[(got["g"] == "a") & (got["x"] > 45) & (got["x"] < 55)]
    assert len(gap) > 0 and (gap["density"] == 0.0).all()
    whole = D.kernel_density(spark.createDataFrame([(float(x),) for x in a], "v double"), 128).orderBy("point").toPandas()
    np.testing.assert_allclose(whole["density"].to_numpy(), _brute_density(a, 128), rtol=1e-9, atol=1e-15)


@pytest.mark.parametrize("in_task_rows", [O.RANK_IN_TASK_ROWS, 0])
def test_exact_quantiles_match_numpy_on_awkward_values(spark, monkeypatch, in_task_rows):
    # A bound of 0 sends every wanted bin through the range-partitioned ranking.
    monkeypatch.setattr(O, "RANK_IN_TASK_ROWS", in_task_rows)
    rng = np.random.default_rng(3)
    cases = {
        "hot": np.concatenate([np.full(3000, 2.5), rng.normal(size=2000)]),
        "hot_with_neighbours": np.concatenate([np.full(3000, 2.5), 2.5 + rng.normal(size=2000) * 1e-9]),
        "one": np.array([7.0]),
        "two": np.array([1.0, 3.0]),
        "huge": np.array([-1.7e308, 1.7e308, 0.0, 1.0, 2.0]),
        "ints": rng.integers(0, 5, 1000).astype(float),
        "lognormal": rng.lognormal(0, 3, 4000),
    }
    rows = [(k, float(x)) for k, v in cases.items() for x in v] + [("nulls", None), ("one", None), (None, 4.0), (None, 6.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    names = [f"p{i}" for i in range(len(probs))]
    got = {r["g"]: r for r in O.exact_quantiles(df, "v", probs, ["g"], names).collect()}
    cases[None] = np.array([4.0, 6.0])
    assert set(got) == set(cases)
    for k, v in cases.items():
        assert got[k]["n"] == len(v)
        np.testing.assert_allclose([got[k][n] for n in names], np.quantile(v, probs), rtol=1e-12)
    whole = O.exact_quantiles(spark.createDataFrame([(float(x),) for x in cases["hot"]], "v double"), "v", probs, names=names).first()
    np.testing.assert_allclose([whole[n] for n in names], np.quantile(cases["hot"], probs), rtol=1e-12)
