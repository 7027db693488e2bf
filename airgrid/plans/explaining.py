"""Explanation jobs: attribute sampled predictions to features and rank them.

The sample is a fixed function of the rows and a seed: rows are ordered by
a seeded hash of their key and the first ``min(1000, n)`` are taken, which
Spark plans as a per-task top-k, so no task ever holds more than 1000 rows.
Linear models are explained exactly relative to the sample mean
(phi_j = w_j (x_j - mean_j)); tree models by path-dependent Shapley values over their stored
nodes (``airgrid.operators.trees``).
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgrid.operators import features, trees
from airgrid.operators.models import HorizonModel, latest_by_horizon, load_horizon_models
from airgrid.plans.observations import usable_observations
from airgrid.schema import HORIZONS, KEY, MODEL_FEATURES
from airgrid.session import run_dir
from airgrid.sources import tables

SAMPLE_SIZE = 1000
SAMPLE_SEED = 42


def sample_rows(frame: DataFrame, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly min(size, n) distinct rows, the same on every run for a given seed."""
    order = F.xxhash64(F.lit(seed), *[F.col(k) for k in KEY])
    return frame.orderBy(order, *KEY).limit(size)


def explanation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same sampled training rows for each of the three horizons."""
    sample = sample_rows(features.training_frame(usable_observations(spark, data_dir)))
    return sample.select(F.explode(F.array(*[F.lit(h) for h in HORIZONS])).alias("horizon"), *KEY)


def linear_attribution_rows(sample: DataFrame, loaded: dict[int, HorizonModel]) -> DataFrame | None:
    """Long rows (horizon, series_id, timestamp, feature, value, phi) for linear models."""
    parts = []
    for h in HORIZONS:
        model = loaded[h].linear
        if model is None:
            continue
        per_feature = F.array(*[
            F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value"),
                     F.lit(float(w)).alias("weight"))
            for name, w in zip(model.feature_names, model.coefficients)
        ])
        parts.append(sample.select(F.lit(h).alias("horizon"), *KEY, F.inline(per_feature)))
    if not parts:
        return None
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    mean = F.avg("value").over(Window.partitionBy("horizon", "feature"))
    return long.select("horizon", *KEY, "feature", "value", (F.col("weight") * (F.col("value") - mean)).alias("phi"))


def _empty_attributions(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "horizon INT, series_id STRING, timestamp TIMESTAMP_NTZ, feature STRING, value DOUBLE, phi DOUBLE")


def linear_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sampled row and feature: value and its share of the linear prediction."""
    loaded = load_horizon_models(tables.saved_models(spark, data_dir), HORIZONS)
    sample = sample_rows(features.training_frame(usable_observations(spark, data_dir)))
    rows = linear_attribution_rows(sample, loaded)
    return rows if rows is not None else _empty_attributions(spark)


def importance(attributions: DataFrame) -> DataFrame:
    """Mean |phi| per (horizon, feature), ranked from 1 (largest) within each horizon."""
    agg = attributions.groupBy("horizon", "feature").agg(F.avg(F.abs("phi")).alias("importance"))
    w = Window.partitionBy("horizon").orderBy(F.col("importance").desc(), F.col("feature").asc())
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def registered_trees(saved: DataFrame, model_trees: DataFrame) -> DataFrame:
    """(model_id, horizon, weight, nodes) for each tree of the registry rows that are no linear models."""
    kept = saved.where("coefficients IS NULL").select("model_id", "horizon", "path")
    return model_trees.join(F.broadcast(kept), "path").select("model_id", "horizon", "tree_no", "weight", "nodes")


def written_sample(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """The explanation sample, written once, as each model reads it."""
    sample_rows(features.training_frame(usable_observations(spark, data_dir))).write.parquet(f"{out}/sample")
    return spark.read.parquet(f"{out}/sample")


def tree_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered forest and boosted model explained over the sampled training rows.

    One row per model, sampled row and feature: ``base`` plus all ``phi`` of a row is its ``prediction``.
    """
    sample = written_sample(spark, data_dir, run_dir(spark, "tree_attributions"))
    saved = tables.saved_models(spark, data_dir)
    found = trees.tree_attributions(sample, registered_trees(saved, tables.model_trees(spark, data_dir)), MODEL_FEATURES)
    return found.join(F.broadcast(saved.select("model_id", "horizon")), "model_id").select(
        "horizon", "model_id", *KEY, "feature", "value", "phi", "base", "prediction")


def explain_models(sample: DataFrame, saved: DataFrame, model_trees: DataFrame) -> DataFrame:
    """Attribution rows of each horizon's newest registered model, linear or tree.

    A warning names horizons whose model is neither linear nor has stored trees; they have no rows.
    """
    spark, newest = sample.sparkSession, latest_by_horizon(saved)
    loaded = load_horizon_models(saved, HORIZONS)
    columns = ["horizon", *KEY, "feature", "value", "phi"]
    found = _empty_attributions(spark)
    linear = linear_attribution_rows(sample, loaded)
    if linear is not None:
        found = found.unionByName(linear)
    nodes = registered_trees(newest, model_trees)
    stored = {row["horizon"] for row in nodes.select("horizon").distinct().collect()}
    if stored:
        named = F.broadcast(newest.select("horizon", "model_id"))
        found = found.unionByName(trees.tree_attributions(sample, nodes, MODEL_FEATURES).join(named, "model_id").select(*columns))
    unexplained = [h for h in HORIZONS if loaded[h].linear is None and h not in stored]
    if unexplained:
        warnings.warn(f"no readable model to explain for horizons {unexplained}", stacklevel=2)
    return found


def explain_forecast_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of each horizon's newest model ranked by importance.

    Also writes the attributions behind the ranking, ``attributions``, beside the returned ``importance``.
    """
    out = run_dir(spark, "explain")
    found = explain_models(written_sample(spark, data_dir, out), tables.saved_models(spark, data_dir),
                           tables.model_trees(spark, data_dir))
    found.write.parquet(f"{out}/attributions")
    importance(spark.read.parquet(f"{out}/attributions")).write.parquet(f"{out}/importance")
    return spark.read.parquet(f"{out}/importance")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of each horizon's newest model ranked by mean absolute attribution."""
    sample = written_sample(spark, data_dir, run_dir(spark, "feature_importance"))
    return importance(explain_models(sample, tables.saved_models(spark, data_dir), tables.model_trees(spark, data_dir)))
