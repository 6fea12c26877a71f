"""Forecasting jobs: feature tables, training, scoring and model reports.

Feature tables are written and read back, which cuts their lineage before
four model fits and the scoring passes.  Models are saved; a rerun loads those
fitted from the same rows with the same sizes and fits only the others.  Jobs
that need the forecasters of one task build only that task's table and models.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatt.config import FULL_FORECAST, ForecastPreset
from kilowatt.operators import features as FT
from kilowatt.operators import forecast as FC
from kilowatt.operators.drift import demand_drift as drift
from kilowatt.operators.panel_reports import top_zones
from kilowatt.operators.pricing import forecast_tariff_schedule as forecast_schedule
from kilowatt.plans.panel_jobs import panel, panel_time_axis
from kilowatt.plans.session_jobs import clean
from kilowatt.plans.storage import ensure_checkpoint_dir, job_dir, run_dir
from kilowatt.sources.sinks import write_table


def previous_session_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.previous_session_energy(clean(spark, data_dir))


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.session_features(clean(spark, data_dir))


def zone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.zone_features(panel(spark, data_dir)).drop("ts")


def demand_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift(clean(spark, data_dir))


class ForecastRun:
    """Feature tables and models of one input folder.

    Each run writes tables of its own, so that earlier results stay readable;
    models are shared by all runs over the same input.
    """

    def __init__(self, spark: SparkSession, data_dir: str, preset: ForecastPreset = FULL_FORECAST, tasks: Iterable[str] = tuple(FC.TASK_FEATURES)):
        ensure_checkpoint_dir(spark)  # boosting cuts its lineage there
        self.spark = spark
        self.tasks = tuple(tasks)
        self.data_dir = data_dir
        self.preset = preset
        self.root = run_dir(spark, "demand_forecast", data_dir)
        self.model_dir = job_dir(spark, "demand_forecast_models", data_dir)

    def _written(self, name: str, rows: DataFrame) -> DataFrame:
        return self.spark.read.parquet(write_table(rows, os.path.join(self.root, name)))

    @functools.cached_property
    def session_features(self) -> DataFrame:
        # The order of sessions is found in one pass and used in another, so they are cleaned once for both.
        sessions = self._written("sessions", clean(self.spark, self.data_dir).select("session_id", "station_id", "connect_ts", "kwh", "utilization"))
        return self._written("session_features", FT.session_features(sessions, self.preset.train_share, ["kwh"]))

    @functools.cached_property
    def panel(self) -> DataFrame:
        return self._written("panel", panel(self.spark, self.data_dir).select("zone_id", "step", "ts", "occupancy", "occupancy_rate"))

    @functools.cached_property
    def zone_features(self) -> DataFrame:
        return self._written("zone_features", FT.zone_features(self.panel, self.preset.top_zones, self.preset.train_share))

    @property
    def features(self) -> tuple[DataFrame | None, DataFrame | None]:
        """The feature tables of sessions and zones; None for a task that this run leaves out."""
        return self.session_features if "session" in self.tasks else None, self.zone_features if "zone" in self.tasks else None

    def _train(self, then: Callable[[str, PipelineModel, DataFrame], None] | None = None) -> dict[str, PipelineModel]:
        tables = {"session": lambda: self.session_features, "zone": lambda: self.zone_features}
        return FC.train_tasks({task: tables[task] for task in self.tasks}, self.model_dir, self.preset, then)

    @functools.cached_property
    def models(self) -> dict[str, PipelineModel]:
        return self._train()

    def _predictions(self, model: str) -> str:
        return os.path.join(self.root, "predictions", model)

    @functools.cached_property
    def metrics(self) -> DataFrame:
        """Held-out metrics of the models.

        Each model is scored once, as soon as it is there and while others still grow, and its predictions are kept.
        """
        self.models = self._train(lambda model, fitted, table: write_table(FC.held_out_predictions(model, fitted, table), self._predictions(model)))
        found = self._written("metrics", FC.regression_metrics(self.spark.read.parquet(*map(self._predictions, self.models))))
        FC.save_best(FC.best_model(found), self.model_dir)
        return found

    def best_predictions(self) -> DataFrame:
        """Held-out predictions of the best model of each task."""
        best = [r["model"] for r in FC.best_model(self.metrics).collect()]
        return self.spark.read.parquet(*map(self._predictions, best))

    def train(self) -> DataFrame:
        """Fit the forecasters of this run's tasks, write metrics and importances, return the metrics."""
        metrics = self.metrics
        write_table(FC.feature_importances(self.models, self.spark), os.path.join(self.root, "feature_importances"))
        return metrics

    # The jobs below score with saved forecasters and fail with ``ModelNotTrained`` if there are none.

    def predict_demand(self) -> DataFrame:
        """Held-out predictions of each task's best saved forecaster."""
        best = FC.load_best(self.model_dir, self.spark)
        return FC.predictions(dict(best.values()), *self.features, only={task: model for task, (model, _) in best.items()})

    def next_step_forecast(self) -> DataFrame:
        """Every zone's occupancy rate at the first step after the panel, by the saved zone forecaster."""
        name, model = FC.load_best(self.model_dir, self.spark, ["zone"])["zone"]
        features = FT.next_step_features(self.panel, panel_time_axis(self.spark, self.data_dir))
        return model.transform(features).select(*features.columns, F.lit(name).alias("model"), F.col("prediction").cast("double").alias("prediction"))

    def forecast_tariff_schedule(self) -> DataFrame:
        """The tariff of the held-out sessions, priced from the saved forecaster's predictions; writes the schedule."""
        _, model = FC.load_best(self.model_dir, self.spark, ["session"])["session"]
        return self._written("forecast_tariff_schedule", forecast_schedule(FC.predict(model, self.session_features.filter(~F.col("is_train")))))


def demand_forecast_training(
    spark: SparkSession, data_dir: str, preset: ForecastPreset = FULL_FORECAST, tasks: Iterable[str] = tuple(FC.TASK_FEATURES)
) -> DataFrame:
    """Fit the four forecasters (or those of ``tasks``), write metrics and importances, return the metrics."""
    return ForecastRun(spark, data_dir, preset, tasks).train()


def regression_metrics(spark: SparkSession, data_dir: str, preset: ForecastPreset = FULL_FORECAST) -> DataFrame:
    return ForecastRun(spark, data_dir, preset).metrics


def feature_importances(spark: SparkSession, data_dir: str, preset: ForecastPreset = FULL_FORECAST) -> DataFrame:
    return FC.feature_importances(ForecastRun(spark, data_dir, preset).models, spark)


def best_model(spark: SparkSession, data_dir: str, preset: ForecastPreset = FULL_FORECAST) -> DataFrame:
    return FC.best_model(regression_metrics(spark, data_dir, preset))


def top_features(spark: SparkSession, data_dir: str, preset: ForecastPreset = FULL_FORECAST) -> DataFrame:
    run = ForecastRun(spark, data_dir, preset)
    best = FC.best_model(run.metrics)
    return FC.top_features(FC.feature_importances(run.models, spark), best)


def predict_demand(spark: SparkSession, data_dir: str, preset: ForecastPreset = FULL_FORECAST) -> DataFrame:
    return ForecastRun(spark, data_dir, preset).predict_demand()


def next_step_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return ForecastRun(spark, data_dir, tasks=["zone"]).next_step_forecast()


def forecast_tariff_schedule(spark: SparkSession, data_dir: str, preset: ForecastPreset = FULL_FORECAST) -> DataFrame:
    return ForecastRun(spark, data_dir, preset, ["session"]).forecast_tariff_schedule()


def residual_profile(spark: SparkSession, data_dir: str, preset: ForecastPreset = FULL_FORECAST) -> DataFrame:
    return FC.residual_profile(ForecastRun(spark, data_dir, preset).best_predictions())


def zone_forecast_trace(spark: SparkSession, data_dir: str, preset: ForecastPreset = FULL_FORECAST) -> DataFrame:
    """Held-out rates of the busiest zones beside those of the boosted zone forecaster, the only one fitted here."""
    run = ForecastRun(spark, data_dir, preset, ["zone"])
    model = FC.fit_or_load("zone_boosting", run.zone_features.filter(F.col("is_train")), run.model_dir, preset)
    return FC.zone_forecast_trace(model, run.zone_features, top_zones(run.panel, 3, "occupancy"))
