"""Walk-forward backtest: how the ridge forecast would have done if refitted every month.

A month's model may learn only from targets measured before the month began. Each training row is therefore filed
under the month in which its target was measured; one pass adds up the rows' products per such month, and the sums of
all earlier months give every month's fit. The models, one per month and horizon, then score the rows of their month.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.operators import features, metrics
from airgrid.operators.models import stored_prediction
from airgrid.operators.moments import cross_products, solve_ridge
from airgrid.plans.observations import usable_observations
from airgrid.schema import HORIZONS, MODEL_FEATURES
from airgrid.session import run_dir

MODELS = "period INT, horizon INT, n_train BIGINT, intercept DOUBLE, weights ARRAY<DOUBLE>"


def month_number(time: str) -> Column:
    """Months since year 0."""
    return F.year(time) * 12 + F.month(time) - 1


def monthly_models(frame: DataFrame, months: list[int], alpha: float = 1.0) -> DataFrame:
    """One ridge model per month and horizon, fitted on the targets known before the month; NULL weights without any."""
    oldest = frame.orderBy("timestamp", "series_id").select(*[F.col(c).cast("double") for c in MODEL_FEATURES]).first()
    origin = [*oldest, oldest["aqi"]] if oldest else []
    known = F.inline(F.array(*[
        F.struct((month_number(f"known_day{h}") * len(HORIZONS) + k).alias("filed"), F.col(f"target_day{h}").alias("target"))
        for k, h in enumerate(HORIZONS)]))
    products = cross_products(frame.select(*MODEL_FEATURES, known), [*MODEL_FEATURES, "target"], origin, "filed")
    size, rows = len(MODEL_FEATURES), []
    for k, h in enumerate(HORIZONS):
        filed = sorted((key // len(HORIZONS), matrix) for key, matrix in products.items() if key % len(HORIZONS) == k)
        total, used = np.zeros((size + 2, size + 2)), 0
        for month in sorted(months):
            while used < len(filed) and filed[used][0] < month:
                total, used = total + filed[used][1], used + 1
            intercept, weights = solve_ridge(total, origin, size, size, alpha) if used else (None, None)
            rows.append((month, h, int(total[0, 0]), intercept, None if weights is None else weights.tolist()))
    return frame.sparkSession.createDataFrame(rows, MODELS)


def backtest(frame: DataFrame) -> DataFrame:
    """Rows fitted on, rows predicted and their errors, per period (a month's number) and horizon."""
    frame = frame.withColumn("period", month_number("timestamp"))
    fitted = monthly_models(frame, [row["period"] for row in frame.select("period").distinct().collect()])
    targets = F.inline(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.col(f"target_day{h}").alias("actual")) for h in HORIZONS]))
    scored = frame.select("period", *MODEL_FEATURES, targets).join(F.broadcast(fitted), ["period", "horizon"]).select(
        "period", "horizon", "n_train", "actual", stored_prediction("weights").alias("prediction"))
    return metrics.regression_metrics(scored, ["period", "horizon", "n_train"])


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly refitted ridge forecast, measured on each month's rows."""
    out = run_dir(spark, "backtest")
    features.training_frame(usable_observations(spark, data_dir), known=True).write.parquet(f"{out}/frame")
    first = F.make_date(F.floor(F.col("period") / 12).cast("int"), (F.col("period") % 12 + 1).cast("int"), F.lit(1))
    return backtest(spark.read.parquet(f"{out}/frame")).select(
        first.alias("month"), "horizon", "n_train", F.col("n").alias("n_test"), "rmse", "mae", "r2")
