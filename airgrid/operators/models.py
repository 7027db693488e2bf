"""Model registry lookups, linear scoring, ridge fitting and tree ensembles.

Linear models are scored as one generated column expression
(intercept + sum of weight x feature), so scoring stays inside whole-stage
codegen. The ridge fit reduces the training rows to one matrix of sums of
products and solves the small system on the driver; only the matrix, never the
rows, leaves the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airgrid.operators.moments import cross_products, solve_ridge
from airgrid.schema import FAMILIES, MODEL_FEATURES


@dataclass(frozen=True)
class LinearModel:
    """Intercept and one weight per named feature."""

    intercept: float
    coefficients: tuple[float, ...]
    feature_names: tuple[str, ...]

    def prediction(self) -> Column:
        """intercept + w_0 x_0 + w_1 x_1 + ..., summed left to right."""
        expr = F.lit(float(self.intercept))
        for weight, name in zip(self.coefficients, self.feature_names):
            expr = expr + F.lit(float(weight)) * F.col(name).cast("double")
        return expr


def latest_by_horizon(saved: DataFrame) -> DataFrame:
    """The highest-version registry row of each horizon."""
    cols = [c for c in saved.columns if c != "horizon"]
    kept = saved.groupBy("horizon").agg(F.max_by(F.struct(*cols), F.col("version")).alias("_m"))
    return kept.select("horizon", *[F.col("_m").getField(c).alias(c) for c in cols])


def latest_by_name(saved: DataFrame) -> DataFrame:
    """The highest-version registry row of each model name."""
    kept = saved.groupBy("name").agg(
        F.max_by(F.struct("version", "horizon", "family", "model_id", "path"), F.col("version")).alias("_m"))
    return kept.select("name", *[F.col("_m").getField(c).alias(c)
                                 for c in ["version", "horizon", "family", "model_id", "path"]])


def best_recorded(saved: DataFrame) -> DataFrame:
    """Per horizon the row with the lowest recorded rmse.

    Ties go to Ridge Regression, then Random Forest, then XGBoost, then the
    highest version.
    """
    family_rank = F.coalesce(
        F.array_position(F.array(*[F.lit(f) for f in FAMILIES]), F.col("family")),
        F.lit(len(FAMILIES) + 1),
    )
    order = F.struct(F.col("rmse"), family_rank, -F.col("version"))
    kept = saved.groupBy("horizon").agg(
        F.min_by(F.struct("model_id", "name", "version", "family", "rmse"), order).alias("_m"))
    return kept.select("horizon", *[F.col("_m").getField(c).alias(c)
                                    for c in ["model_id", "name", "version", "family", "rmse"]])


@dataclass(frozen=True)
class HorizonModel:
    horizon: int
    model_id: int | None
    family: str | None
    linear: LinearModel | None
    path: str | None = None


def load_horizon_models(saved: DataFrame, horizons: list[int]) -> dict[int, HorizonModel]:
    """Each horizon's newest registered model, loaded once per job.

    The registry holds a handful of rows per horizon, so the newest rows are
    brought to the driver to become literal scoring expressions.
    """
    rows = latest_by_horizon(saved).where(F.col("horizon").isin(horizons)).select(
        "horizon", "model_id", "family", "intercept", "coefficients", "feature_names", "path").collect()
    found = {}
    for r in rows:
        linear = None
        if r["coefficients"] is not None and r["feature_names"] is not None and r["intercept"] is not None:
            linear = LinearModel(float(r["intercept"]), tuple(r["coefficients"]), tuple(r["feature_names"]))
        found[int(r["horizon"])] = HorizonModel(int(r["horizon"]), r["model_id"], r["family"], linear, r["path"])
    return {h: found.get(h, HorizonModel(h, None, None, None)) for h in horizons}


def prediction_or_null(model: HorizonModel) -> Column:
    if model.linear is None:
        return F.lit(None).cast("double")
    return model.linear.prediction()


def fit_ridge(train: DataFrame, labels: list[str], features: list[str] = MODEL_FEATURES,
              alpha: float = 1.0) -> dict[str, LinearModel]:
    """Ridge regressions (penalty ``alpha``, unscaled features, free intercept).

    Minimises sum (y - b - w.x)^2 + alpha |w|^2 for each label, all from one pass over the rows. Features
    that are exactly constant get weight 0 and drop out.
    """
    columns = [*features, *labels]
    first = train.select(*[F.col(c).cast("double") for c in columns]).first()
    if first is None:
        return {}
    products = cross_products(train.withColumn("_all", F.lit(0)), columns, list(first), "_all")[0]
    models = {}
    for k, label in enumerate(labels, len(features)):
        intercept, weights = solve_ridge(products, list(first), len(features), k, alpha)
        models[label] = LinearModel(intercept, tuple(map(float, weights)), tuple(features))
    return models


def stored_prediction(weights: str = "coefficients", features: list[str] = MODEL_FEATURES) -> Column:
    """The prediction of a linear model whose ``intercept`` and ``weights`` lie in each row."""
    prediction = F.col("intercept")
    for k, name in enumerate(features):
        prediction = prediction + F.get(weights, F.lit(k)) * F.col(name).cast("double")
    return prediction


def assemble(df: DataFrame, features: list[str] = MODEL_FEATURES, out: str = "features_vec") -> DataFrame:
    cast = df.withColumns({c: F.col(c).cast("double") for c in features})
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="error").transform(cast)


# Sizes of the two tree ensembles. Both can be overridden per fit; more bins find finer thresholds and need
# memory for split statistics in proportion.
FOREST_PARAMS = {"numTrees": 200, "maxDepth": 12, "maxBins": 32, "seed": 42}
# Spark fits each boosting round to the gradient of the squared error, twice
# the residual, so half the step gives a 0.05 learning rate on the residual.
BOOSTED_PARAMS = {"maxIter": 300, "maxDepth": 6, "maxBins": 32, "stepSize": 0.025, "seed": 42}


def split_stats_budget_mb(spark) -> int:
    """Memory per task for one level's split statistics.

    It only sets how many nodes are split per pass over the data (the fitted
    trees are the same), so it is sized from the configured task memory:
    a quarter of the executor (or local driver) memory per concurrent task,
    between 16 and 256 MB.
    """
    conf = spark.sparkContext.getConf()
    master = conf.get("spark.master", "")
    memory = conf.get("spark.executor.memory") if not master.startswith("local") else None
    memory = memory or conf.get("spark.driver.memory", "1g")
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    text = memory.strip().lower().rstrip("b")
    mb = float(text[:-1]) * units[text[-1]] if text[-1] in units else float(text) / (1024 * 1024)
    cores = spark.sparkContext.defaultParallelism if master.startswith("local") else int(
        conf.get("spark.executor.cores", "1"))
    return int(max(16, min(256, mb / (4 * max(1, cores)))))


def forest_estimator(label: str, features_col: str = "features_vec", memory_mb: int = 256,
                     **overrides) -> RandomForestRegressor:
    params = {**FOREST_PARAMS, **overrides}
    return RandomForestRegressor(
        featuresCol=features_col, labelCol=label, predictionCol="prediction",
        numTrees=params["numTrees"], maxDepth=params["maxDepth"], seed=params["seed"],
        featureSubsetStrategy="all", bootstrap=True, subsamplingRate=1.0, maxBins=params["maxBins"],
        maxMemoryInMB=memory_mb, cacheNodeIds=True, checkpointInterval=10,
    )


def boosted_estimator(label: str, features_col: str = "features_vec", memory_mb: int = 256,
                      **overrides) -> GBTRegressor:
    params = {**BOOSTED_PARAMS, **overrides}
    return GBTRegressor(
        featuresCol=features_col, labelCol=label, predictionCol="prediction", lossType="squared",
        maxIter=params["maxIter"], maxDepth=params["maxDepth"], stepSize=params["stepSize"],
        seed=params["seed"], maxBins=params["maxBins"], subsamplingRate=1.0, featureSubsetStrategy="all",
        maxMemoryInMB=memory_mb, cacheNodeIds=True, checkpointInterval=10,
    )
