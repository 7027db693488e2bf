"""Review of the model registry: every registered version scored on today's holdout.

Linear models are column expressions; the stored trees of all tree models go to the tasks once and
score each batch of rows there. Errors of all models come from one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgrid.functions.aqi import is_hazardous, round_one_decimal
from airgrid.operators import metrics
from airgrid.operators.models import LinearModel
from airgrid.operators.trees import Trees, load_trees, with_tree_predictions
from airgrid.plans.observations import usable_observations
from airgrid.plans.training import split_frame
from airgrid.schema import HORIZONS, MODEL_FEATURES
from airgrid.session import run_dir
from airgrid.sources import tables


def registered_models(saved: DataFrame, model_trees: DataFrame) -> dict[int, tuple[int, LinearModel | Trees]]:
    """(horizon, model) by model_id for each registry row that can predict. The registry has few rows."""
    found = {}
    stored = {row["path"] for row in model_trees.select("path").distinct().collect()}
    for row in saved.where(F.col("horizon").isin(HORIZONS)).collect():
        if None not in (row["intercept"], row["coefficients"], row["feature_names"]):
            model = LinearModel(row["intercept"], tuple(row["coefficients"]), tuple(row["feature_names"]))
        elif row["path"] in stored:
            model = load_trees(model_trees.where(F.col("path") == row["path"]), MODEL_FEATURES)
        else:
            continue
        found[row["model_id"]] = row["horizon"], model
    return found


def predictions(rows: DataFrame, models: dict[int, tuple[int, LinearModel | Trees]]) -> DataFrame:
    """(horizon, model_id, actual, prediction) per row and model; a NULL model_id has the row's aqi as prediction."""
    trees = [k for k, (_, model) in models.items() if isinstance(model, Trees)]
    needed = rows.select(*MODEL_FEATURES, *[f"target_day{h}" for h in HORIZONS])
    if trees:
        needed = with_tree_predictions(needed, [models[k][1] for k in trees], MODEL_FEATURES, "by_trees")
    scored = [(h, None, F.col("aqi")) for h in HORIZONS]
    scored += [(h, k, F.get("by_trees", F.lit(trees.index(k))) if k in trees else model.prediction())
               for k, (h, model) in models.items()]
    return needed.select(F.inline(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.lit(k).cast("long").alias("model_id"), F.col(f"target_day{h}").alias("actual"),
                 value.alias("prediction")) for h, k, value in scored])))


def review(saved: DataFrame, model_trees: DataFrame, test: DataFrame) -> DataFrame:
    """Each registry row with its errors on ``test``, those of a no-change forecast, and whether to serve it."""
    models = registered_models(saved, model_trees)
    actual, forecast = is_hazardous(F.col("actual")), is_hazardous(round_one_decimal(F.col("prediction")))
    errors = predictions(test, models).groupBy("horizon", "model_id").agg(
        *metrics.metric_columns(), F.count_if(actual & ~forecast).alias("missed_alerts"),
        F.count_if(~actual & forecast).alias("false_alarms"))
    # One row per model, used twice below: kept, so that the trees score the rows once.
    errors = saved.sparkSession.createDataFrame(errors.collect(), errors.schema)
    unchanged = errors.where("model_id IS NULL").select("horizon", "n", F.col("rmse").alias("persistence_rmse"))
    joined = saved.select("model_id", "horizon", "version", "family", F.col("rmse").alias("recorded_rmse")) \
        .join(unchanged, "horizon", "left").join(errors.drop("horizon", "n"), "model_id", "left")
    can_predict = F.col("model_id").isin(list(models))
    best = Window.partitionBy("horizon").orderBy(F.col("rmse").asc_nulls_last(), F.desc("version"), "model_id")
    return joined.select(
        "model_id", "horizon", "version", "family", "recorded_rmse", F.coalesce("n", F.lit(0)).alias("n"), "rmse", "mae", "r2",
        "persistence_rmse", *[F.when(can_predict, F.coalesce(c, F.lit(0))).alias(c) for c in ("missed_alerts", "false_alarms")],
        (F.col("rmse").isNotNull() & (F.row_number().over(best) == 1)).alias("is_best"))


def review_registered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """All registered model versions compared on the holdout; ``is_best`` names the one to serve per horizon."""
    out = run_dir(spark, "model_review")
    split_frame(usable_observations(spark, data_dir)).where("split = 'test'").write.parquet(f"{out}/holdout")
    return review(tables.saved_models(spark, data_dir), tables.model_trees(spark, data_dir), spark.read.parquet(f"{out}/holdout"))
