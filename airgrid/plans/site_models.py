"""One ridge forecast per site beside the pooled one, and which of the two to serve there.

The pooled model learns from every site, a site's own model from that site's training rows alone. Both are measured on
the site's own holdout. Own models that win are saved as one table, from which they can be loaded to score rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.operators import models
from airgrid.operators.moments import ridge_per_group
from airgrid.operators.reconcile import usable_rows
from airgrid.plans.observations import written_observations
from airgrid.plans.training import split_frame
from airgrid.schema import HORIZONS, MODEL_FEATURES, SERIES, TARGETS
from airgrid.session import run_dir

ROUNDING = 1e-9  # errors closer than this, relatively, count as equal


def own_models(train: DataFrame) -> DataFrame:
    """A ridge model per series and horizon, fitted on that series' rows of ``train``."""
    fitted = ridge_per_group(train, SERIES, MODEL_FEATURES, TARGETS)
    return fitted.select(SERIES, (F.array_position(F.lit(TARGETS), F.col("label"))).cast("int").alias("horizon"),
                         "n_train", "intercept", "coefficients")


def with_own_predictions(rows: DataFrame, own: DataFrame) -> DataFrame:
    """``rows``, which have a horizon, with the ``own`` prediction of their series' model; NULL where it has none."""
    joined = rows.join(own.select(SERIES, "horizon", "intercept", "coefficients"), [SERIES, "horizon"], "left")
    return joined.withColumn("own", models.stored_prediction()).drop("intercept", "coefficients")


def compare_models(split: DataFrame, series: DataFrame, own: DataFrame) -> DataFrame:
    """Per row of ``series`` and horizon: its train and test rows, both models' holdout errors and which to serve."""
    pooled = models.fit_ridge(split.where("split = 'train'"), TARGETS)
    cases = F.inline(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.col(target).alias("actual"),
                 (pooled[target].prediction() if pooled else F.lit(None).cast("double")).alias("pooled"))
        for h, target in zip(HORIZONS, TARGETS, strict=True)]))
    test = split.where("split = 'test'").select(SERIES, *MODEL_FEATURES, cases)
    errors = with_own_predictions(test, own).groupBy(SERIES, "horizon").agg(
        F.count(F.lit(1)).alias("n_test"),
        *[F.sqrt(F.avg((F.col(m) - F.col("actual")) ** 2)).alias(f"{m}_rmse") for m in ("own", "pooled")])
    every = series.select(SERIES, F.explode(F.lit(HORIZONS)).alias("horizon"))
    better = F.col("own_rmse") < F.col("pooled_rmse") * (1 - ROUNDING)
    return every.join(own.select(SERIES, "horizon", "n_train"), [SERIES, "horizon"], "left") \
        .join(errors, [SERIES, "horizon"], "left").select(
            SERIES, "horizon", *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_train", "n_test")], "own_rmse", "pooled_rmse",
            F.when(better, F.lit("own")).otherwise(F.lit("pooled")).alias("serve"))


def train_and_compare(obs: DataFrame, out: str) -> DataFrame:
    """Fit and compare on ``obs``; write the comparison to ``out/comparison`` and winning own models to ``out/served``."""
    spark = obs.sparkSession
    split_frame(usable_rows(obs)).write.parquet(f"{out}/split")
    split = spark.read.parquet(f"{out}/split")
    own_models(split.where("split = 'train'")).write.parquet(f"{out}/own")
    own = spark.read.parquet(f"{out}/own")
    compare_models(split, obs.select(SERIES).distinct(), own).write.parquet(f"{out}/comparison")
    compared = spark.read.parquet(f"{out}/comparison")
    own.join(compared.where("serve = 'own'"), [SERIES, "horizon"], "left_semi").write.parquet(f"{out}/served")
    return compared


def train_site_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site's own forecasts trained, compared with the pooled ones and saved where they are better."""
    return train_and_compare(written_observations(spark, data_dir), run_dir(spark, "site_models"))
