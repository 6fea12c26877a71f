"""Forecasters on feature tables: held-out accuracy against simple predictors."""

from __future__ import annotations

import threading
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from kilowatt.config import QUICK_FORECAST, BoostingParams, ForestParams
from kilowatt.operators import features as FT
from kilowatt.operators import forecast as FC
from kilowatt.operators.pricing import forecast_tariff_schedule
from kilowatt.plans import forecast_jobs
from kilowatt.plans.panel_jobs import panel
from kilowatt.plans.session_jobs import clean


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    d = data_dir("sf0.01")
    s = FT.session_features(clean(spark, d)).cache()
    z = FT.zone_features(panel(spark, d)).cache()
    model_dir = str(tmp_path_factory.mktemp("models"))
    models = FC.train_all(s, z, model_dir, QUICK_FORECAST)
    return s, z, models, model_dir


def test_split_is_chronological(trained):
    s, z, _, _ = trained
    n = s.count()
    assert s.filter("is_train").count() == int(0.8 * n)
    per_zone = z.groupBy("zone_id").agg(F.max(F.when(F.col("is_train"), F.col("step"))).alias("a"), F.min(F.when(~F.col("is_train"), F.col("step"))).alias("b"))
    assert per_zone.filter(F.col("a") >= F.col("b")).count() == 0


def test_metrics_and_importances(spark, trained):
    s, z, models, _ = trained
    preds = FC.predictions(models, s, z)
    metrics = {r["model"]: r for r in FC.regression_metrics(preds).collect()}
    assert set(metrics) == set(FC.MODEL_TASKS)
    for r in metrics.values():
        assert 0 <= r["mae"] <= r["rmse"]
    train_mean = z.filter("is_train").agg(F.avg("label")).first()[0]
    test = z.filter(~F.col("is_train"))
    mean_rmse = test.agg(F.sqrt(F.avg((F.col("label") - F.lit(train_mean)) ** 2))).first()[0]
    assert metrics["zone_forest"]["rmse"] < mean_rmse
    assert metrics["zone_boosting"]["rmse"] < mean_rmse
    imps = FC.feature_importances(models, spark)
    sums = {r["model"]: r["s"] for r in imps.groupBy("model").agg(F.sum("importance").alias("s")).collect()}
    assert all(v == pytest.approx(1.0, abs=1e-9) for v in sums.values())
    best = {r["task"]: r["model"] for r in FC.best_model(FC.regression_metrics(preds)).collect()}
    assert set(best) == {"session", "zone"}
    prof = FC.residual_profile(preds.join(F.broadcast(FC.best_model(FC.regression_metrics(preds)).select("task", "model")), ["task", "model"], "left_semi"))
    head = {r["task"]: r["n"] for r in prof.filter("bin = 0").collect()}
    tails = {r["task"]: r["n"] for r in prof.filter("bin > 0").groupBy("task").agg(F.sum("n").alias("n")).collect()}
    assert head == tails


def test_saved_models_reload_and_missing_ones_fail(spark, trained, tmp_path):
    s, z, models, model_dir = trained
    again = FC.train_all(s, z, model_dir, QUICK_FORECAST)
    assert {m: x.stages[-1].uid for m, x in again.items()} == {m: x.stages[-1].uid for m, x in models.items()}
    new_rows = z.filter(~F.col("is_train")).drop("label", "is_train")
    scored = FC.score("zone_forest", new_rows, model_dir)
    assert scored.count() == new_rows.count() and scored.filter("prediction is null").count() == 0
    with pytest.raises(FC.ModelNotTrained):
        FC.score("zone_forest", new_rows, str(tmp_path / "nothing"))


def test_changed_rows_or_sizes_refit(trained, tmp_path):
    z = trained[1].filter("is_train")
    small = replace(QUICK_FORECAST, zone_forest=replace(QUICK_FORECAST.zone_forest, num_trees=2))
    smaller = replace(small, zone_forest=replace(small.zone_forest, num_trees=1))
    first = FC.fit_or_load("zone_forest", z, str(tmp_path), small)
    assert FC.fit_or_load("zone_forest", z.repartition(3), str(tmp_path), small).stages[-1].uid == first.stages[-1].uid
    assert FC.fit_or_load("zone_forest", z.filter("step > 50"), str(tmp_path), small).stages[-1].uid != first.stages[-1].uid
    assert FC.fit_or_load("zone_forest", z, str(tmp_path), smaller).stages[-1].getNumTrees == 1


def test_more_sessions_do_not_mean_more_rows_to_fit(spark):
    sessions = spark.range(20_000).select(
        (F.col("id") % 4).cast("int").alias("hour"),
        *[F.lit(1).alias(c) for c in ("day_of_week", "is_weekend", "month", "queue_length_proxy")],
        (F.col("id") / 7).alias("kwh_lag1"),
        ((F.col("id") % 4) / 4 + F.when(F.col("id") < 10_000, 0.1).otherwise(0.0)).alias("label"),
    )
    merged = FC.merge_alike("session_forest", sessions, FC.feature_bins("session_forest", sessions))
    assert merged.count() <= 4 * 64
    assert merged.agg(F.sum("weight")).first()[0] == 20_000
    assert merged.agg(F.sum(F.col("weight") * F.col("label"))).first()[0] == pytest.approx(sessions.agg(F.sum("label")).first()[0])
    preset = replace(QUICK_FORECAST, session_forest=ForestParams(5, 6, 5))
    scored = FC.predict(FC.fit("session_forest", sessions, preset), sessions)
    assert scored.count() == 20_000
    assert scored.agg(F.avg(F.abs(F.col("label") - F.col("prediction")))).first()[0] < 0.01


def test_large_forests_are_saved_in_small_parts(spark, trained, tmp_path):
    z = trained[1]
    trees = 2 * FC.GROVE_TREES + 5
    preset = replace(QUICK_FORECAST, zone_forest=ForestParams(trees, 4, 5))
    FC.fit_or_load("zone_forest", z.filter("is_train"), str(tmp_path), preset)
    saved = FC.load_model("zone_forest", str(tmp_path), spark)
    groves = [x for x in saved.stages if hasattr(x, "getNumTrees")]
    assert [x.getNumTrees for x in groves] == [FC.GROVE_TREES, FC.GROVE_TREES, 5]
    assert len({x.trees[0].toDebugString.split("\n", 1)[1] for x in groves}) == 3  # each grows trees of its own

    test = z.filter("not is_train").limit(20)
    scored = saved.transform(test)
    assert set(scored.columns) == {*test.columns, "features", "prediction"}
    for r in scored.collect():
        assert r["prediction"] == pytest.approx(sum(t.predict(r["features"]) for x in groves for t in x.trees) / trees)
    weights = [r["importance"] for r in FC.feature_importances({"zone_forest": saved}, spark).collect()]
    assert len(weights) == 9 and sum(weights) == pytest.approx(1.0, abs=1e-9)


def test_forecast_jobs(spark):
    d = data_dir("sf0.001")
    small = replace(
        QUICK_FORECAST,
        session_forest=ForestParams(3, 4, 5),
        session_boosting=BoostingParams(2, 3, 0.1, 0.8),
        zone_forest=ForestParams(3, 4, 5),
        zone_boosting=BoostingParams(2, 3, 0.1, 0.8),
    )
    untrained = [lambda: forecast_jobs.predict_demand(spark, d, small), lambda: forecast_jobs.next_step_forecast(spark, d), lambda: forecast_jobs.forecast_tariff_schedule(spark, d, small)]
    for job in untrained:
        with pytest.raises(FC.ModelNotTrained):
            job()
    metrics = forecast_jobs.demand_forecast_training(spark, d, small)
    best = {r["task"]: r["model"] for r in FC.best_model(metrics).collect()}
    predicted = forecast_jobs.predict_demand(spark, d, small)
    assert {(r["task"], r["model"]) for r in predicted.select("task", "model").distinct().collect()} == set(best.items())
    assert predicted.groupBy("task", "row_key").count().filter("count > 1").count() == 0
    top = forecast_jobs.top_features(spark, d, small).collect()
    assert all([r["rank"] for r in top if r["task"] == t] == list(range(1, n + 1)) for t, n in (("session", 6), ("zone", 9)))
    trace = [(r["step"], r["zone_id"]) for r in forecast_jobs.zone_forecast_trace(spark, d, small).collect()]
    assert trace and trace == sorted(trace)
    assert metrics.count() == 4  # later runs leave earlier results readable

    coming = forecast_jobs.next_step_forecast(spark, d)
    assert coming.count() == panel(spark, d).select("zone_id").distinct().count()
    assert coming.filter("prediction is null or step <> 720").count() == 0
    assert {r["model"] for r in coming.select("model").distinct().collect()} == {best["zone"]}
    held_out = FT.session_features(clean(spark, d)).filter("not is_train").count()
    priced = forecast_jobs.forecast_tariff_schedule(spark, d, small)
    assert priced.agg(F.sum("session_count")).first()[0] == held_out


def test_jobs_on_zones_need_no_sessions(spark, tmp_path):
    for table in ("zone_readings", "time_steps", "grid_zones"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{data_dir('sf0.001')}/{table}.parquet")
    d = str(tmp_path)
    small = replace(QUICK_FORECAST, zone_forest=ForestParams(3, 4, 5), zone_boosting=BoostingParams(2, 3, 0.1, 0.8))
    assert forecast_jobs.zone_forecast_trace(spark, d, small).count() > 0
    with pytest.raises(FC.ModelNotTrained):
        forecast_jobs.next_step_forecast(spark, d)
    metrics = forecast_jobs.demand_forecast_training(spark, d, small, ["zone"])
    assert {r["model"] for r in metrics.collect()} == {"zone_forest", "zone_boosting"}
    assert forecast_jobs.next_step_forecast(spark, d).count() > 0
    for job in (forecast_jobs.predict_demand, forecast_jobs.forecast_tariff_schedule):
        with pytest.raises(FC.ModelNotTrained):
            job(spark, d, small)


def test_zone_fits_do_not_wait_for_the_session_table(trained, tmp_path, monkeypatch):
    s, z, _, _ = trained
    begun = threading.Event()
    monkeypatch.setattr(FC, "fit_or_load", lambda model, *_: begun.set() or model)

    def late_sessions():
        assert begun.wait(60)
        return s

    assert set(FC.train_tasks({"session": late_sessions, "zone": lambda: z}, str(tmp_path))) == set(FC.MODEL_TASKS)


def test_observed_use_does_not_enter_the_forecast_price(spark):
    rows = [(8, 0, 0.9, use, 10.0) for use in (0.1, 0.2)] + [(9, 1, 0.1, 0.95, 5.0)]
    schema = "hour int, day_of_week int, prediction double, label double, kwh double"
    priced = forecast_tariff_schedule(spark.createDataFrame(rows, schema))
    other = forecast_tariff_schedule(spark.createDataFrame([(*r[:3], 0.5, r[4]) for r in rows], schema))
    columns = ["hour", "session_count", "tariff_multiplier", "revenue_new"]
    assert sorted(map(tuple, priced.select(columns).collect())) == sorted(map(tuple, other.select(columns).collect()))
    assert {r["hour"]: r["tariff_multiplier"] for r in priced.collect()} == {8: pytest.approx(1.55), 9: pytest.approx(0.85 - 0.25 * 2 / 3)}


def test_models_are_scored_while_others_still_grow(trained, tmp_path, monkeypatch):
    s = trained[0]
    scored = {"session_forest": threading.Event(), "session_boosting": threading.Event()}

    def late_boosting(model, *_):
        assert model != "session_boosting" or scored["session_forest"].wait(60)
        return model

    monkeypatch.setattr(FC, "fit_or_load", late_boosting)
    FC.train_tasks({"session": lambda: s}, str(tmp_path), then=lambda model, fitted, table: scored[model].set())
    assert all(x.is_set() for x in scored.values())


def test_a_run_cleans_its_tables_once_and_scores_each_model_once(spark, tmp_path, monkeypatch):
    for table in ("charge_sessions", "zone_readings", "time_steps", "grid_zones"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{data_dir('sf0.001')}/{table}.parquet")
    calls = []
    for module, name in ((forecast_jobs, "clean"), (forecast_jobs, "panel"), (FC, "held_out_predictions")):
        monkeypatch.setattr(module, name, lambda *a, f=getattr(module, name), name=name: calls.append(name) or f(*a))
    small = replace(
        QUICK_FORECAST,
        session_forest=ForestParams(3, 4, 5),
        session_boosting=BoostingParams(2, 3, 0.1, 0.8),
        zone_forest=ForestParams(3, 4, 5),
        zone_boosting=BoostingParams(2, 3, 0.1, 0.8),
    )
    run = forecast_jobs.ForecastRun(spark, str(tmp_path), small)
    best = {(r["task"], r["model"]) for r in FC.best_model(run.train()).collect()}
    assert {(r["task"], r["model"]) for r in run.best_predictions().select("task", "model").distinct().collect()} == best
    assert sorted(calls) == ["clean", *["held_out_predictions"] * 4, "panel"]

    held_out = run.session_features.filter("not is_train")
    priced = run.forecast_tariff_schedule().agg(F.sum("session_count"), F.sum("kwh")).first()
    assert tuple(priced) == (held_out.count(), pytest.approx(held_out.agg(F.sum("kwh")).first()[0]))
    assert run.next_step_forecast().count() > 0
    assert calls.count("clean") == calls.count("panel") == 1
