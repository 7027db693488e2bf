"""Metrics, model selection, ridge against its closed form, and tree ensembles."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from airgrid.operators import models
from airgrid.operators.reconcile import usable_rows
from airgrid.plans import training
from airgrid.plans.observations import observations, usable_observations
from airgrid.schema import MODEL_FEATURES
from helpers import ramp


REGISTRY_DDL = ("model_id bigint, name string, version int, horizon int, family string, description string, "
                "created_at timestamp, rmse double, mae double, r2 double, path string, intercept double, "
                "coefficients array<double>, feature_names array<string>")


def _registry(spark, rows):
    at = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(mid, f"aqi_target_day{h}_model", v, h, fam, "d", at, rmse, 1.0, 0.5, "p", None, None, None)
         for mid, h, v, fam, rmse in rows], REGISTRY_DDL)


def test_best_model_ties_go_to_ridge_then_forest(spark):
    saved = _registry(spark, [(1, 1, 1, "XGBoost", 10.0), (2, 1, 2, "Random Forest", 10.0),
                              (3, 1, 3, "Ridge Regression", 10.0), (4, 2, 1, "XGBoost", 9.0),
                              (5, 2, 2, "Random Forest", 9.0), (6, 3, 1, "Ridge Regression", 5.0),
                              (7, 3, 2, "Ridge Regression", 5.0)])
    best = {r["horizon"]: r["model_id"] for r in models.best_recorded(saved).collect()}
    assert best == {1: 3, 2: 5, 3: 7}


def _learnable(spark, n=400, seed=7):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)) * [1.0, 10.0, 0.1]
    const = np.full(n, 4.0)
    y = 3.0 + x @ np.array([2.0, -0.5, 8.0]) + rng.normal(scale=0.1, size=n)
    rows = [(float(a), float(b), float(c), float(k), float(t)) for (a, b, c), k, t in zip(x, const, y)]
    return spark.createDataFrame(rows, "a double, b double, c double, k double, y double"), x, y


def test_ridge_matches_the_closed_form(spark):
    df, x, y = _learnable(spark)
    fitted = models.fit_ridge(df, ["y"], features=["a", "b", "c", "k"], alpha=1.0)["y"]
    xc = x - x.mean(axis=0)
    w = np.linalg.solve(xc.T @ xc + np.eye(3), xc.T @ (y - y.mean()))
    b = y.mean() - x.mean(axis=0) @ w
    assert np.allclose(fitted.coefficients[:3], w, rtol=1e-9, atol=1e-9)
    assert fitted.coefficients[3] == 0.0
    assert fitted.intercept == pytest.approx(b, rel=1e-9)


def test_linear_scoring_expression(spark):
    model = models.LinearModel(1.5, (2.0, -1.0), ("a", "b"))
    df = spark.createDataFrame([(1.0, 3.0), (0.0, 0.0)], "a double, b double")
    assert [r[0] for r in df.select(model.prediction()).collect()] == [0.5, 1.5]


def _tree_frame(spark, n=300):
    df, _, _ = _learnable(spark, n)
    renamed = df.select(*[F.col(c).alias(f) for c, f in zip(["a", "b", "c", "k"], ["hour", "day", "month", "aqi"])],
                        F.col("y").alias("target_day1"))
    return models.assemble(renamed, ["hour", "day", "month", "aqi"])


def test_forest_is_repeatable_for_a_seed(spark):
    frame = _tree_frame(spark, 200)
    p1 = models.forest_estimator("target_day1", numTrees=5, maxDepth=4).fit(frame).transform(frame)
    p2 = models.forest_estimator("target_day1", numTrees=5, maxDepth=4).fit(frame).transform(frame)
    assert [r[0] for r in p1.select("prediction").collect()] == [r[0] for r in p2.select("prediction").collect()]


def test_winners_of_every_family_reload_identically(spark, small_dir, tmp_path):
    """Registered versions of a training run score the holdout as the run reported; input layout does not matter."""
    obs = observations(spark, small_dir).persist()
    small = {"forest_params": {"numTrees": 4, "maxDepth": 4}, "boosted_params": {"maxIter": 3, "maxDepth": 3}}
    runs = [training.train_and_select(spark, obs.repartition(parts), str(tmp_path / str(parts)), **small) for parts in (1, 6)]
    boards = [{(r["horizon"], r["model"]): r["rmse"] for r in board.collect()} for board, _ in runs]
    assert len(boards[0]) == 9 and boards[0] == pytest.approx(boards[1], rel=1e-9)
    split = training.split_frame(usable_rows(obs)).persist()
    test = split.where("split = 'test'")
    ridge = models.fit_ridge(split.where("split = 'train'"), ["target_day1"])["target_day1"]
    training.save_model(spark, ridge, str(tmp_path / "ridge"))
    saved = {training.RIDGE: (str(tmp_path / "ridge"), 1)}
    for family, h, fitted, *_ in training.fit_trees(spark, split, [training.FOREST, training.BOOSTED], **{
            training.FOREST: small["forest_params"], training.BOOSTED: small["boosted_params"]}):
        saved[family] = str(tmp_path / family / str(h)), h
        training.save_model(spark, fitted, saved[family][0])
    saved |= {family: (path, h) for h, (family, path, _) in runs[0][1].items()}
    for family, (path, h) in saved.items():
        again = training.with_prediction(test, training.load_model(spark, family, path))
        assert training._evaluate(again, f"target_day{h}").first()["rmse"] == pytest.approx(boards[0][h, family], rel=1e-9)


def test_fit_ridge_job_matches_numpy_on_the_training_split(spark, small_dir):
    train = training.split_frame(usable_observations(spark, small_dir)).where(F.col("split") == "train")
    rows = train.select(*[F.col(c).cast("double") for c in MODEL_FEATURES], "target_day1").collect()
    x = np.array([r[:-1] for r in rows])
    y = np.array([r[-1] for r in rows])
    varying = x.max(axis=0) != x.min(axis=0)
    xc = x[:, varying] - x[:, varying].mean(axis=0)
    w = np.linalg.solve(xc.T @ xc + np.eye(varying.sum()), xc.T @ (y - y.mean()))
    weights = np.zeros(len(MODEL_FEATURES))
    weights[varying] = w
    intercept = y.mean() - x.mean(axis=0) @ weights
    job = {r["term"]: r["coefficient"] for r in training.fit_ridge(spark, small_dir).where("horizon = 1").collect()}
    assert job["intercept"] == pytest.approx(intercept, rel=1e-6, abs=1e-6)
    for name, value in zip(MODEL_FEATURES, weights):
        assert job[name] == pytest.approx(value, rel=1e-6, abs=1e-8)


def test_shuffled_rows_are_dropped_once_the_training_frame_is_written(spark, monkeypatch):
    during, frame, before = [], training.features.training_frame, spark.conf.get(training.DROP_SHUFFLES, "false")
    monkeypatch.setattr(training.features, "training_frame",
                        lambda usable: during.append(spark.conf.get(training.DROP_SHUFFLES, "false")) or frame(usable))
    assert training.split_frame(ramp(spark, 200)).count() == 200 - 71 - 72
    assert during == ["true"] and spark.conf.get(training.DROP_SHUFFLES) == before
