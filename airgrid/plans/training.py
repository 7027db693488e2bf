"""Training, scoring and model-selection jobs.

The training frame is built once per job from the usable observations; its
rows are split per series in time order (first 80 percent train). All nine
fits (ridge, forest and boosted trees for three horizons) read the same
persisted frame. The holdout both selects and reports, so its scores are
optimistic; the winner is not refitted on all rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.operators import features, growing, metrics, models
from airgrid.operators.reconcile import usable_rows
from airgrid.operators.trees import Trees, fitted_trees, load_trees, with_tree_predictions
from airgrid.plans.observations import usable_observations
from airgrid.plans.store import input_tag, stored_observations
from airgrid.schema import FAMILIES, HORIZONS, KEY, MODEL_FEATURES
from airgrid.session import run_dir, shared_dir
from airgrid.sources import tables

RIDGE, FOREST, BOOSTED = FAMILIES


def split_frame(usable: DataFrame) -> DataFrame:
    """Training rows with row_idx and 'train'/'test' labels.

    The split counts a series' rows before it labels them, so the features are written once, not computed twice.
    """
    path = f"{run_dir(usable.sparkSession, 'training_frame')}/frame"
    with dropped_shuffles(usable.sparkSession):
        features.training_frame(usable).write.parquet(path)
    return features.chronological_split(usable.sparkSession.read.parquet(path))


def _scored_long(frame: DataFrame, loaded: dict[int, models.HorizonModel]) -> DataFrame:
    """One row per (training row, horizon) with the horizon model's prediction."""
    per_horizon = F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.lit(loaded[h].model_id).cast("bigint").alias("model_id"),
                 models.prediction_or_null(loaded[h]).alias("prediction"),
                 F.col(f"target_day{h}").alias("actual"))
        for h in HORIZONS
    ])
    cols = [c for c in ["split"] if c in frame.columns]
    return frame.select(*KEY, *cols, F.inline(per_horizon))


def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training row scored by each horizon's newest registered linear model."""
    loaded = models.load_horizon_models(tables.saved_models(spark, data_dir), HORIZONS)
    frame = features.training_frame(usable_observations(spark, data_dir))
    return _scored_long(frame, loaded)


def _horizon_rows(spark: SparkSession, loaded: dict[int, models.HorizonModel]) -> DataFrame:
    return spark.createDataFrame([(h, loaded[h].model_id) for h in HORIZONS], "horizon INT, model_id BIGINT")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE, MAE and R-squared of each horizon's newest registered model."""
    loaded = models.load_horizon_models(tables.saved_models(spark, data_dir), HORIZONS)
    scored = _scored_long(split_frame(usable_observations(spark, data_dir)), loaded)
    test = scored.where(F.col("split") == "test")
    agg = metrics.regression_metrics(test, ["horizon"]).drop("model_id")
    return _horizon_rows(spark, loaded).join(agg, "horizon", "left").select(
        "horizon", "model_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "rmse", "mae", "r2")


def series_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout n, RMSE, MAE and R-squared per series and horizon of the newest registered models.

    The pooled metrics hide sites the shared model serves badly; this splits
    them by series. Rows exist for every (series, horizon) with test rows.
    """
    loaded = models.load_horizon_models(tables.saved_models(spark, data_dir), HORIZONS)
    scored = _scored_long(split_frame(usable_observations(spark, data_dir)), loaded)
    test = scored.where(F.col("split") == "test")
    return metrics.regression_metrics(test, ["series_id", "horizon", "model_id"]).select(
        "series_id", "horizon", "model_id", "n", "rmse", "mae", "r2")


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per horizon, the registered model with the lowest recorded RMSE."""
    return models.best_recorded(tables.saved_models(spark, data_dir))


def latest_registered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of each registered model name."""
    return models.latest_by_name(tables.saved_models(spark, data_dir))


def _ridge_rows(spark: SparkSession, fitted: dict[str, models.LinearModel]) -> DataFrame:
    rows = []
    for h in HORIZONS:
        model = fitted.get(f"target_day{h}")
        if model is None:
            continue
        rows.append((h, "intercept", model.intercept))
        rows.extend((h, name, w) for name, w in zip(model.feature_names, model.coefficients))
    return spark.createDataFrame(rows, "horizon INT, term STRING, coefficient DOUBLE")


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge coefficients per horizon on the pooled training split (penalty 1)."""
    train = split_frame(usable_observations(spark, data_dir)).where(F.col("split") == "train") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = models.fit_ridge(train, [f"target_day{h}" for h in HORIZONS])
    finally:
        train.unpersist()
    return _ridge_rows(spark, fitted)


def _evaluate(predicted: DataFrame, label: str) -> DataFrame:
    return metrics.regression_metrics(
        predicted.select(F.col("prediction"), F.col(label).alias("actual"), F.lit(1).alias("_g")), ["_g"]
    ).drop("_g")


DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def dropped_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within it, what a query shuffled is dropped when the query ends, not when the driver next collects garbage."""
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(DROP_SHUFFLES, before)


def _grown(spark: SparkSession, family: str, train: DataFrame, n_train: int, params: dict) -> DataFrame:
    """The written trees of one family for every horizon."""
    labels, out = [f"target_day{h}" for h in HORIZONS], f"{run_dir(spark, 'trees')}/grown"
    params = (models.FOREST_PARAMS if family == FOREST else models.BOOSTED_PARAMS) | params
    train = train.select(*KEY, *[F.col(c).cast("double").alias(c) for c in [*MODEL_FEATURES, *labels]])
    cuts = growing.thresholds(train, MODEL_FEATURES, params["maxBins"])
    rows = growing.spread(train, n_train, MODEL_FEATURES, labels)
    if family == BOOSTED:
        # The step is one on the gradient of the squared error, twice the residual.
        rounds = growing.boosted_trees(rows, MODEL_FEATURES, labels, cuts, params["maxIter"], params["maxDepth"], 2 * params["stepSize"])
        spark.createDataFrame([tree for trees in rounds for tree in trees], growing.TREES_SCHEMA).write.parquet(out)
        return spark.read.parquet(out)
    with dropped_shuffles(spark):
        try:
            rows = rows.persist(StorageLevel.MEMORY_AND_DISK)  # read for the tops of the trees, then for their branches
            growing.forest_trees(rows, MODEL_FEATURES, labels, cuts, range(params["numTrees"]), params["numTrees"], params["maxDepth"],
                                 params["seed"], at_once=growing.trees_at_once(spark, n_train)).write.parquet(out)
        finally:
            rows.unpersist()
    return spark.read.parquet(out)


def fit_trees(spark: SparkSession, split: DataFrame, families: list[str], **params) -> list[tuple]:
    """Fit one ensemble per (family, horizon); return (family, horizon, model, n_train, n_test, metrics).

    A model is a table of trees. All fits read the same persisted rows.
    """
    split = split.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = (split.where(F.col("split") == part) for part in ("train", "test"))
        n_train, n_test = train.count(), test.count()
        if n_train == 0:
            return [(family, h, None, n_train, n_test, None) for family in families for h in HORIZONS]
        results = []
        for family in families:
            grown = _grown(spark, family, train, n_train, params.get(family, {}))
            for h in HORIZONS:
                fitted = grown.where(F.col("label") == f"target_day{h}").drop("label")
                scored = _evaluate(with_prediction(test, load_trees(fitted, MODEL_FEATURES)), f"target_day{h}").first()
                results.append((family, h, fitted, n_train, n_test, scored))
        return results
    finally:
        split.unpersist()


def _tree_report(spark: SparkSession, results: list[tuple]) -> DataFrame:
    rows = [(h, n_train, n_test,
             None if m is None or m["n"] == 0 else m["rmse"],
             None if m is None or m["n"] == 0 else m["mae"],
             None if m is None or m["n"] == 0 else m["r2"])
            for _, h, _, n_train, n_test, m in results]
    return spark.createDataFrame(rows, "horizon INT, n_train BIGINT, n_test BIGINT, rmse DOUBLE, mae DOUBLE, r2 DOUBLE")


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 200-tree regression forest per horizon, with holdout metrics."""
    split = split_frame(usable_observations(spark, data_dir))
    return _tree_report(spark, fit_trees(spark, split, [FOREST]))


def fit_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """300 rounds of gradient-boosted trees per horizon, with holdout metrics."""
    split = split_frame(usable_observations(spark, data_dir))
    return _tree_report(spark, fit_trees(spark, split, [BOOSTED]))


LEADERBOARD_SCHEMA = "horizon INT, model STRING, rmse DOUBLE, mae DOUBLE, r2 DOUBLE, is_best BOOLEAN"


def train_and_select(spark: SparkSession, obs: DataFrame, out: str,
                     forest_params: dict | None = None, boosted_params: dict | None = None):
    """Fit the nine models on one training frame, rank them, save the winners.

    Returns (leaderboard DataFrame, {horizon: (family, path, metrics)}). The
    leaderboard is written to ``out/leaderboard``; each winner to
    ``out/models/target_day{h}``.
    """
    split = split_frame(usable_rows(obs)).persist(StorageLevel.MEMORY_AND_DISK)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    labels = [f"target_day{h}" for h in HORIZONS]
    ridge = models.fit_ridge(train, labels)
    board = []
    fitted_by = {}
    for h in HORIZONS:
        label = f"target_day{h}"
        if label in ridge:
            m = _evaluate(test.withColumn("prediction", ridge[label].prediction()), label).first()
            board.append((h, RIDGE, m))
            fitted_by[(h, RIDGE)] = ridge[label]
    params = {FOREST: forest_params or {}, BOOSTED: boosted_params or {}}
    for family, h, fitted, _, _, m in fit_trees(spark, split, [FOREST, BOOSTED], **params):
        if fitted is not None:
            board.append((h, family, m))
            fitted_by[(h, family)] = fitted
    split.unpersist()
    winners = {}
    rows = []
    for h in HORIZONS:
        entries = [(fam, m) for hh, fam, m in board if hh == h]
        ranked = sorted(entries, key=lambda e: (float("inf") if e[1]["rmse"] is None else e[1]["rmse"],
                                                FAMILIES.index(e[0])))
        best = ranked[0][0] if ranked else None
        for fam, m in entries:
            rows.append((h, fam, m["rmse"], m["mae"], m["r2"], fam == best))
        if best is not None:
            path = f"{out}/models/target_day{h}"
            save_model(spark, fitted_by[(h, best)], path)
            winners[h] = (best, path, dict(ranked[0][1].asDict()))
    board_df = spark.createDataFrame(rows, LEADERBOARD_SCHEMA)
    board_df.write.mode("overwrite").parquet(f"{out}/leaderboard")
    return spark.read.parquet(f"{out}/leaderboard"), winners


def save_model(spark: SparkSession, model, path: str) -> None:
    """Save a fitted model so that loading it reproduces its predictions."""
    if isinstance(model, models.LinearModel):
        spark.createDataFrame(
            [(model.intercept, list(model.coefficients), list(model.feature_names))],
            "intercept DOUBLE, coefficients ARRAY<DOUBLE>, feature_names ARRAY<STRING>",
        ).coalesce(1).write.mode("overwrite").parquet(path)
    elif isinstance(model, DataFrame):
        model.write.mode("overwrite").parquet(f"{path}/trees")
    else:
        model.write().overwrite().save(path)


def load_model(spark: SparkSession, family: str, path: str, features: list[str] = MODEL_FEATURES) -> models.LinearModel | Trees:
    """A model that ``save_model`` saved: linear, a table of trees, or one of Spark ML."""
    if family == RIDGE:
        row = spark.read.parquet(path).first()
        return models.LinearModel(row["intercept"], tuple(row["coefficients"]), tuple(row["feature_names"]))
    try:
        trees = spark.read.parquet(f"{path}/trees")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        trees = fitted_trees(spark, path, features)
    return load_trees(trees, features)


def with_prediction(rows: DataFrame, model: models.LinearModel | Trees, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """``rows`` with the loaded model's ``prediction``."""
    if isinstance(model, models.LinearModel):
        return rows.withColumn("prediction", model.prediction())
    return with_tree_predictions(rows, [model], features, "prediction").withColumn("prediction", F.get("prediction", F.lit(0)))


WINNERS_SCHEMA = "horizon INT, family STRING, path STRING, rmse DOUBLE, mae DOUBLE, r2 DOUBLE"
RUNS_SCHEMA = "run_path STRING, finished_at TIMESTAMP"


def training_root(spark: SparkSession, data_dir: str) -> str:
    """Where training runs on ``data_dir``'s observations are kept."""
    return f"{shared_dir(spark)}/airgrid/training/{input_tag(spark, data_dir)}"


def run_training(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict]:
    """Train and select on the published observations; record the run as finished.

    A run writes its leaderboard, winners and models to its own folder, then
    appends one row to the run index, so readers only ever see complete runs.
    """
    root = training_root(spark, data_dir)
    out = f"{root}/{uuid.uuid4().hex}"
    board, winners = train_and_select(spark, stored_observations(spark, data_dir), out)
    spark.createDataFrame([(h, fam, path, m["rmse"], m["mae"], m["r2"]) for h, (fam, path, m) in winners.items()],
                          WINNERS_SCHEMA).write.mode("overwrite").parquet(f"{out}/winners")
    spark.createDataFrame([(out, dt.datetime.now(dt.timezone.utc))], RUNS_SCHEMA) \
        .coalesce(1).write.mode("append").parquet(f"{root}/_runs")
    return board, winners


def latest_winners(spark: SparkSession, data_dir: str) -> dict | None:
    """Winners of the newest finished training run on ``data_dir``, if any."""
    try:
        runs = spark.read.schema(RUNS_SCHEMA).parquet(f"{training_root(spark, data_dir)}/_runs")
    except AnalysisException:
        return None
    newest = runs.orderBy(F.col("finished_at").desc()).first()
    if newest is None:
        return None
    rows = spark.read.schema(WINNERS_SCHEMA).parquet(f"{newest['run_path']}/winners").collect()
    return {r["horizon"]: (r["family"], r["path"], {"rmse": r["rmse"], "mae": r["mae"], "r2": r["r2"]})
            for r in rows}


def train_forecast_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard of ridge, forest and boosted models per horizon, best flagged."""
    board, _ = run_training(spark, data_dir)
    return board


def registry_rows(spark: SparkSession, saved: DataFrame, winners: dict) -> DataFrame:
    """New registry versions for the winners; earlier versions are untouched."""
    latest = {r["name"]: r["version"] for r in models.latest_by_name(saved).select("name", "version").collect()}
    rows = []
    for h, (family, path, m) in sorted(winners.items()):
        name = f"aqi_target_day{h}_model"
        rows.append((name, int(latest.get(name) or 0) + 1, h, family,
                     f"Best model ({family}) for target_day{h} AQI forecast",
                     m["rmse"], m["mae"], m["r2"], path))
    return spark.createDataFrame(
        rows, "name STRING, version INT, horizon INT, family STRING, description STRING, "
              "rmse DOUBLE, mae DOUBLE, r2 DOUBLE, path STRING")


def register_best_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each horizon's winner recorded as a new registry version.

    Uses the newest finished training run on this input, training first when
    there is none.
    """
    out = run_dir(spark, "registry")
    winners = latest_winners(spark, data_dir)
    if winners is None:
        _, winners = run_training(spark, data_dir)
    new = registry_rows(spark, tables.saved_models(spark, data_dir), winners)
    new.write.mode("append").parquet(f"{out}/registry")
    return spark.read.parquet(f"{out}/registry")
