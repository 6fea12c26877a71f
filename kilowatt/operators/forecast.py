"""Demand forecasters: random forests and gradient-boosted trees in Spark ML.

Two tasks: session utilization (six features per session) and zone
occupancy rate one step ahead (nine features per zone step).  Each task has
a forest and a boosted model; they are fitted on the training rows, scored
on the held-out rows, and saved so a restarted job loads finished models
instead of refitting them.

Fitting is distributed by Spark ML (trees grow from partition-wise
sufficient statistics).  Sessions that the trees cannot tell apart are fitted
as one weighted row, so the work is bounded by the calendar and the bins and
not by the number of sessions; scoring is ``PipelineModel.transform``.  Metrics,
importances, the best model per task and residual profiles are small
DataFrames derived from the predictions.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import Bucketizer, QuantileDiscretizer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilowatt.config import FULL_FORECAST, BoostingParams, ForecastPreset, ForestParams
from kilowatt.operators.features import SESSION_FEATURES, ZONE_FEATURES
from kilowatt.plans.storage import ensure_checkpoint_dir

TASK_FEATURES = {"session": SESSION_FEATURES, "zone": ZONE_FEATURES}
MODEL_TASKS = {
    "session_forest": "session",
    "session_boosting": "session",
    "zone_forest": "zone",
    "zone_boosting": "zone",
}
# Features with nearly as many values as rows, put into as many bins as the trees tell apart.
BINNED_FEATURES = {"session": ["kwh_lag1"], "zone": []}
# Part of the cluster's cores for each model. All grow side by side, so the parts add up to one: a boosting
# run has thousands of short jobs one after another, and each would wait for a core that a forest holds.
CORE_SHARES = {"session_forest": 1 / 3, "session_boosting": 1 / 3, "zone_forest": 1 / 6, "zone_boosting": 1 / 6}
# A forest is grown and saved in groves of so many trees: Spark saves a model by sending all its trees from the
# driver at once, and a whole forest of deep trees takes more than a gigabyte of the driver's memory then.
GROVE_TREES = 20


class ModelNotTrained(RuntimeError):
    """Scoring was asked of a model that has not been fitted or saved."""


def _estimator(params: ForestParams | BoostingParams, preset: ForecastPreset, rows: int) -> RandomForestRegressor | GBTRegressor:
    if isinstance(params, ForestParams):
        return RandomForestRegressor(
            featuresCol="features",
            labelCol="label",
            weightCol="weight",
            numTrees=params.num_trees,
            maxDepth=params.max_depth,
            # Weights count training rows; half a row less keeps rounding from refusing a leaf of just enough.
            minWeightFractionPerNode=min((params.min_instances_per_node - 0.5) / rows, 0.499),
            featureSubsetStrategy=params.feature_subset,
            maxBins=preset.max_bins,
            seed=preset.seed,
        )
    return GBTRegressor(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        maxIter=params.max_iter,
        maxDepth=params.max_depth,
        stepSize=params.step_size,
        subsamplingRate=params.subsampling_rate,
        featureSubsetStrategy=params.feature_subset,
        maxBins=preset.max_bins,
        seed=preset.seed,
        checkpointInterval=10,
    )


def _grow(params: ForestParams | BoostingParams, preset: ForecastPreset, count: int, rows: DataFrame) -> list[Transformer]:
    """Fit the trees of one model on merged ``rows`` that stand for ``count`` training rows; the last stage adds ``prediction``.

    The trees of a forest are independent, so the mean of its groves, weighted by their trees, is the forest's prediction.
    """
    if isinstance(params, BoostingParams) or params.num_trees <= GROVE_TREES:
        return [_estimator(params, preset, count).fit(rows)]
    sizes = [min(GROVE_TREES, params.num_trees - first) for first in range(0, params.num_trees, GROVE_TREES)]
    groves = [
        _estimator(replace(params, num_trees=n), replace(preset, seed=preset.seed + i), count).setPredictionCol(f"_grove_{i}").fit(rows)
        for i, n in enumerate(sizes)
    ]
    total = " + ".join(f"{n} * _grove_{i}" for i, n in enumerate(sizes))
    parts = ", ".join(f"_grove_{i}" for i in range(len(sizes)))
    return [*groves, SQLTransformer(statement=f"SELECT * EXCEPT ({parts}), ({total}) / {params.num_trees} AS prediction FROM __THIS__")]


def feature_bins(model: str, train: DataFrame, preset: ForecastPreset = FULL_FORECAST) -> list[Bucketizer]:
    """Bins of about equally many training rows for each feature of ``model`` that is fitted by bins."""
    names = BINNED_FEATURES[MODEL_TASKS[model]]
    return [QuantileDiscretizer(inputCol=c, outputCol=f"{c}_bin", numBuckets=preset.max_bins, relativeError=0.001).fit(train) for c in names]


def _columns(model: str, bins: list[Bucketizer]) -> list[str]:
    """The columns that the trees of ``model`` read, in the order of its features."""
    binned = {b.getInputCol(): b.getOutputCol() for b in bins}
    return [binned.get(c, c) for c in TASK_FEATURES[MODEL_TASKS[model]]]


def merge_alike(model: str, train: DataFrame, bins: list[Bucketizer]) -> DataFrame:
    """One row for all training rows that are equal in every feature or its bin, with their number as ``weight``.

    A split sends such rows the same way, and its gain depends only on their number and
    mean label, so trees find the same splits as in the single rows.
    """
    # Bins are plain numbers here: the column that a Bucketizer makes is labelled as categories, whose order trees ignore.
    keys = [F.col(c).cast("double").alias(c) for c in _columns(model, bins)]
    rows = PipelineModel(bins).transform(train).select(*keys, "label")
    return rows.groupBy(*_columns(model, bins)).agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))


def fit(model: str, train: DataFrame, preset: ForecastPreset = FULL_FORECAST) -> PipelineModel:
    """Fit bins, assembler and the estimator of ``model`` with the preset's sizes."""
    ensure_checkpoint_dir(train.sparkSession)
    bins = feature_bins(model, train, preset)
    columns = _columns(model, bins)
    assembler = VectorAssembler(inputCols=columns, outputCol="features", handleInvalid="error")
    # A share of the cores for each model, so that the many short jobs of boosting need not wait for the long tasks of the forests.
    parts = max(1, round(train.sparkSession.sparkContext.defaultParallelism * CORE_SHARES[model]))
    # Neighbours in this order mostly reach the same tree nodes, whose statistics then stay in the processor's cache.
    merged = merge_alike(model, train, bins).repartition(parts).sortWithinPartitions(*columns)
    # Every task of a fit is sent with the whole plan of its rows, so that plan is cut to a plain read.
    rows = assembler.transform(merged).select("features", "label", "weight").checkpoint()
    return PipelineModel([*bins, assembler, *_grow(getattr(preset, model), preset, train.count(), rows)])


def training_key(model: str, train: DataFrame, preset: ForecastPreset) -> str:
    """A short name for what a model is fitted from: its training rows, in any order, and its sizes."""
    rows = F.xxhash64(*[F.col(c) for c in [*TASK_FEATURES[MODEL_TASKS[model]], "label"]]).cast("decimal(20,0)")
    facts = tuple(train.agg(F.count(F.lit(1)), F.sum(rows)).first())
    return hashlib.sha1(repr((facts, getattr(preset, model), preset.seed, preset.max_bins)).encode()).hexdigest()[:16]


def _trained_key(model: str, model_dir: str, spark: SparkSession) -> str | None:
    """The training key of the latest finished save of ``model``, or None."""
    try:
        saves = spark.read.schema("key string, finished timestamp").parquet(os.path.join(model_dir, model, "finished"))
    except AnalysisException as error:
        # Only a missing record means an untrained model; any other failure must not start a new fit.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return saves.agg(F.max_by("key", "finished")).first()[0]


def fit_or_load(model: str, train: DataFrame, model_dir: str, preset: ForecastPreset = FULL_FORECAST) -> PipelineModel:
    """Load ``model`` from ``model_dir`` if it was fitted from these rows with these sizes, otherwise fit and save it.

    A save counts once its record is written, so one that was cut short is
    fitted again, and a stopped training job resumes after the models that it
    had already saved.
    """
    spark = train.sparkSession
    key = training_key(model, train, preset)
    path = os.path.join(model_dir, model, key)
    if _trained_key(model, model_dir, spark) == key:
        return PipelineModel.load(path)
    fitted = fit(model, train, preset)
    fitted.write().overwrite().save(path)
    record = spark.range(1).select(F.lit(key).alias("key"), F.current_timestamp().alias("finished"))
    record.coalesce(1).write.mode("append").parquet(os.path.join(model_dir, model, "finished"))
    return fitted


def load_model(model: str, model_dir: str, spark: SparkSession) -> PipelineModel:
    """The latest saved model; fails with ``ModelNotTrained`` if it was never trained."""
    key = _trained_key(model, model_dir, spark)
    if key is None:
        raise ModelNotTrained(f"model {model} has not been trained under {model_dir}")
    return PipelineModel.load(os.path.join(model_dir, model, key))


def save_best(best: DataFrame, model_dir: str) -> None:
    """Record which model of each task (task, model, rmse) is to score from now on."""
    best.withColumn("chosen", F.current_timestamp()).coalesce(1).write.mode("append").parquet(os.path.join(model_dir, "best"))


def load_best(model_dir: str, spark: SparkSession, tasks: Iterable[str] = tuple(TASK_FEATURES)) -> dict[str, tuple[str, PipelineModel]]:
    """By task, the name and the saved model last recorded as best; fails with ``ModelNotTrained`` if one of ``tasks`` has none."""
    try:
        chosen = spark.read.schema("task string, model string, chosen timestamp").parquet(os.path.join(model_dir, "best"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise ModelNotTrained(f"no forecaster has been trained under {model_dir}") from None
    names = {r["task"]: r["model"] for r in chosen.groupBy("task").agg(F.max_by("model", "chosen").alias("model")).collect()}
    if missing := set(tasks) - set(names):
        raise ModelNotTrained(f"no forecaster has been trained under {model_dir} for: {', '.join(sorted(missing))}")
    return {task: (names[task], load_model(names[task], model_dir, spark)) for task in tasks}


def score(model: str, rows: DataFrame, model_dir: str) -> DataFrame:
    """Add ``prediction`` by a saved model to new rows, which need its features but no label."""
    return load_model(model, model_dir, rows.sparkSession).transform(rows).drop("features")


def train_tasks(
    tables: Mapping[str, Callable[[], DataFrame]],
    model_dir: str,
    preset: ForecastPreset = FULL_FORECAST,
    then: Callable[[str, PipelineModel, DataFrame], None] | None = None,
) -> dict[str, PipelineModel]:
    """Fit (or load) the forecasters of each task on the training rows of the feature table that ``tables[task]`` builds.

    Tables and fits are independent, so they are submitted from separate driver
    threads and Spark runs their jobs side by side on the cluster.  A task's
    fits start once its own table is there.  ``then`` is called with each model and
    its feature table as soon as that model is there, while others still grow.
    """

    def trained(task: str) -> dict[str, PipelineModel]:
        table = tables[task]()
        train = table.filter(F.col("is_train"))

        def one(model: str) -> PipelineModel:
            fitted = fit_or_load(model, train, model_dir, preset)
            if then:
                then(model, fitted, table)
            return fitted

        models = [model for model, its_task in MODEL_TASKS.items() if its_task == task]
        with ThreadPoolExecutor(max_workers=len(models)) as pool:
            return dict(zip(models, pool.map(one, models)))

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        return {model: fitted for models in pool.map(trained, tables) for model, fitted in models.items()}


def train_all(
    session_feats: DataFrame, zone_feats: DataFrame, model_dir: str, preset: ForecastPreset = FULL_FORECAST
) -> dict[str, PipelineModel]:
    """Fit (or load) the four forecasters on their training rows."""
    return train_tasks({"session": lambda: session_feats, "zone": lambda: zone_feats}, model_dir, preset)


def predict(fitted: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``prediction`` to ``rows``, asking the trees only once for all rows that they cannot tell apart."""
    bins = [x for x in fitted.stages if isinstance(x, Bucketizer)]
    if not bins:
        return fitted.transform(rows).drop("features")
    keys = next(x for x in fitted.stages if isinstance(x, VectorAssembler)).getInputCols()
    binned = PipelineModel(bins).transform(rows)
    scored = PipelineModel(fitted.stages[len(bins):]).transform(binned.select(*keys).distinct())
    return binned.join(scored.select(*keys, "prediction"), keys).drop(*[b.getOutputCol() for b in bins])


def row_key(task: str) -> F.Column:
    if task == "session":
        return F.col("session_id")
    return F.concat_ws(":", F.col("zone_id").cast("string"), F.col("step").cast("string"))


def held_out_predictions(model: str, fitted: PipelineModel, features: DataFrame) -> DataFrame:
    """Predictions of one model for the held-out rows of its task's feature table."""
    return predict(fitted, features.filter(~F.col("is_train"))).select(
        F.lit(MODEL_TASKS[model]).alias("task"),
        row_key(MODEL_TASKS[model]).alias("row_key"),
        F.lit(model).alias("model"),
        F.col("label").cast("double").alias("actual"),
        F.col("prediction").cast("double").alias("prediction"),
    )


def predictions(models: Mapping[str, PipelineModel], session_feats: DataFrame | None, zone_feats: DataFrame | None, only: Mapping[str, str] | None = None) -> DataFrame:
    """Held-out predictions of every model in ``models`` (or of ``only[task]`` per task) as long rows."""
    tables = {"session": session_feats, "zone": zone_feats}
    frames = []
    for model, task in MODEL_TASKS.items():
        if model not in models or only is not None and only.get(task) != model:
            continue
        frames.append(held_out_predictions(model, models[model], tables[task]))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def regression_metrics(preds: DataFrame) -> DataFrame:
    """RMSE, MAE and R^2 (1 - SSE/SST around the test mean) per model."""
    err = F.col("actual") - F.col("prediction")
    g = preds.groupBy("model", "task").agg(
        F.count(F.lit(1)).cast("long").alias("n_test"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        F.var_pop("actual").alias("_var"),
    )
    sst = F.col("_var") * F.col("n_test")
    return g.select(
        "model", "task", "n_test", "rmse", "mae", F.when(sst > 0, F.lit(1.0) - F.col("_sse") / sst).alias("r2")
    )


def feature_importances(models: Mapping[str, PipelineModel], spark: SparkSession) -> DataFrame:
    """Importance of every feature of every model (model metadata, a few rows each)."""
    rows = []
    for model, fitted in models.items():
        names = TASK_FEATURES[MODEL_TASKS[model]]
        parts = [x for x in fitted.stages if hasattr(x, "featureImportances")]
        weights = sum(x.getNumTrees * x.featureImportances.toArray() for x in parts)
        rows.extend((model, name, float(w)) for name, w in zip(names, weights / (weights.sum() or 1.0)))
    return spark.createDataFrame(rows, "model string, feature string, importance double")


def best_model(metrics: DataFrame) -> DataFrame:
    """Lowest-RMSE model of each task; ties by model name."""
    best = metrics.groupBy("task").agg(F.min_by(F.struct("model", "rmse"), F.struct("rmse", "model")).alias("b"))
    return best.select("task", F.col("b.model").alias("model"), F.col("b.rmse").alias("rmse"))


def top_features(importances: DataFrame, best: DataFrame, k: int = 15) -> DataFrame:
    chosen = importances.join(best.select("task", "model"), "model", "inner")
    w = Window.partitionBy("task").orderBy(F.desc("importance"), F.asc("feature"))
    ranked = chosen.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("task", "rank", "feature", "importance")


def residual_profile(preds: DataFrame, bins: int = 50) -> DataFrame:
    """Per task: a summary row (bin 0) and a residual histogram (bins 1..bins)."""
    res = preds.withColumn("residual", F.col("actual") - F.col("prediction"))
    summary = res.groupBy("task").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.min("actual").alias("min_actual"),
        F.max("actual").alias("max_actual"),
        F.min("prediction").alias("min_prediction"),
        F.max("prediction").alias("max_prediction"),
        F.avg("residual").alias("mean_residual"),
        F.stddev_pop("residual").alias("std_residual"),
        F.min("residual").alias("_lo"),
        F.max("residual").alias("_hi"),
    )
    bounds = summary.select(
        "task",
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
        F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"),
    )
    keyed = res.join(F.broadcast(bounds), "task", "inner")
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    b = F.least(F.greatest(F.floor((F.col("residual") - F.col("_lo")) / width).cast("long") + 1, F.lit(1)), F.lit(bins)).cast("int")
    counts = keyed.groupBy("task", b.alias("bin")).agg(F.count(F.lit(1)).cast("long").alias("n"))
    grid = bounds.select("task", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    hist = grid.join(counts, ["task", "bin"], "left").select("task", "bin", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    none = F.lit(None).cast("double")
    hist = hist.select(
        "task", "bin", "n", *[none.alias(c) for c in ["min_actual", "max_actual", "min_prediction", "max_prediction", "mean_residual", "std_residual"]]
    )
    head = summary.select(
        "task",
        F.lit(0).alias("bin"),
        "n",
        "min_actual",
        "max_actual",
        "min_prediction",
        "max_prediction",
        "mean_residual",
        "std_residual",
    )
    return head.unionByName(hist)


def zone_forecast_trace(model: PipelineModel, zone_feats: DataFrame, top: DataFrame) -> DataFrame:
    """Held-out actual and predicted rates for the zones in ``top``, in step order."""
    test = zone_feats.filter(~F.col("is_train")).join(F.broadcast(top.select("zone_id")), "zone_id", "left_semi")
    return model.transform(test).select(
        "zone_id", "step", "ts", F.col("label").alias("actual"), F.col("prediction").cast("double").alias("prediction")
    ).orderBy("step", "zone_id")
