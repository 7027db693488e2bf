"""Walk-forward backtest and registry review against plain versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from airgrid.operators import features
from airgrid.plans import backtesting, reviewing, training
from airgrid.plans.observations import usable_observations
from airgrid.schema import HORIZONS, MODEL_FEATURES
from airgrid.sources import tables


@pytest.fixture(scope="module")
def frame(spark, small_dir):
    return features.training_frame(usable_observations(spark, small_dir), known=True).persist()


def ridge(x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    means = x.mean(0)
    w = np.linalg.solve((x - means).T @ (x - means) + np.eye(x.shape[1]), (x - means).T @ (y - y.mean()))
    return y.mean() - means @ w, w


def test_each_month_equals_its_own_fit(spark, small_dir, frame):
    rows = frame.toPandas()
    x, month = rows[MODEL_FEATURES].to_numpy(float), rows.timestamp.to_numpy().astype("datetime64[M]")
    wanted = {}
    for start in np.unique(month):
        for h in HORIZONS:
            known, here = rows[f"known_day{h}"].to_numpy() < start, month == start
            y = rows[f"target_day{h}"].to_numpy()
            errors = None
            if known.any():
                intercept, weights = ridge(x[known], y[known])
                miss, spread = intercept + x[here] @ weights - y[here], y[here] - y[here].mean()
                errors = [np.sqrt((miss ** 2).mean()), np.abs(miss).mean(),
                          1 - (miss ** 2).sum() / (spread ** 2).sum() if spread.any() else None]
            wanted[str(start) + "-01", h] = int(known.sum()), int(here.sum()), errors
    found = backtesting.walk_forward_backtest(spark, small_dir).collect()
    assert {(str(r["month"]), r["horizon"]) for r in found} == set(wanted)
    assert any(errors for *_, errors in wanted.values())
    for r in found:
        n_train, n_test, errors = wanted[str(r["month"]), r["horizon"]]
        assert (r["n_train"], r["n_test"]) == (n_train, n_test)
        if errors is None:
            assert (r["rmse"], r["mae"], r["r2"]) == (None, None, None)
        else:
            assert [r["rmse"], r["mae"], r["r2"]] == pytest.approx(errors, rel=1e-6)


def test_later_values_leave_a_months_model_unchanged(spark, small_dir):
    """Made-up values from the tested month onwards."""
    usable = usable_observations(spark, small_dir).persist()
    middle = usable.agg(F.percentile_approx(F.unix_timestamp(F.col("timestamp").cast("timestamp")), 0.6)).first()[0]
    start = F.date_trunc("month", F.timestamp_seconds(F.lit(middle))).cast("timestamp_ntz")
    changed = usable.withColumn("aqi", F.when((F.col("timestamp") >= start) & F.col("aqi").isNotNull(), F.hour("timestamp") * 9.0)
                                .otherwise(F.col("aqi")))
    period = usable.select(backtesting.month_number(start)).first()[0]
    before, after = (
        backtesting.monthly_models(features.training_frame(some, known=True), [period]).collect() for some in (usable, changed))
    assert before[0]["n_train"] > 0
    for one, other in zip(before, after, strict=True):
        assert one["n_train"] == other["n_train"] and one["weights"] == pytest.approx(other["weights"], rel=1e-6, abs=1e-9)


def walk(nodes, row) -> float:
    node = nodes[0]
    while node["left"] is not None:
        node = nodes[node["left"] if row[node["feature"]] <= node["threshold"] else node["right"]]
    return node["value"]


def test_review_matches_plain_scoring_of_every_model(spark, small_dir):
    found = {r["model_id"]: r.asDict() for r in reviewing.review_registered_models(spark, small_dir).collect()}
    test = training.split_frame(usable_observations(spark, small_dir)).where("split = 'test'").toPandas()
    trees = [r.asDict() for r in tables.model_trees(spark, small_dir).collect()]
    saved = tables.saved_models(spark, small_dir).collect()
    assert set(found) == {r["model_id"] for r in saved}
    rows = test.to_dict("records")
    for model in saved:
        if model["coefficients"]:
            scores = [model["intercept"] + sum(w * row[f] for w, f in zip(model["coefficients"], model["feature_names"]))
                      for row in rows]
        else:
            own = [t for t in trees if t["path"] == model["path"]]
            scores = [sum(t["weight"] * walk(t["nodes"], row) for t in own) for row in rows]
        actual, row = test[f"target_day{model['horizon']}"].to_numpy(), found[model["model_id"]]
        miss, high = np.array(scores) - actual, np.array([round(s, 1) for s in scores]) > 150
        assert row["n"] == len(test) and row["recorded_rmse"] == model["rmse"]
        assert row["rmse"] == pytest.approx(np.sqrt((miss ** 2).mean())) and row["mae"] == pytest.approx(np.abs(miss).mean())
        assert row["persistence_rmse"] == pytest.approx(np.sqrt(((test.aqi - actual) ** 2).mean()))
        assert (row["missed_alerts"], row["false_alarms"]) == (((actual > 150) & ~high).sum(), ((actual <= 150) & high).sum())
    for h in HORIZONS:
        of_horizon = [r for r in found.values() if r["horizon"] == h]
        assert [r["model_id"] for r in of_horizon if r["is_best"]] == [min(of_horizon, key=lambda r: r["rmse"])["model_id"]]


def test_models_that_cannot_predict_and_an_empty_holdout(spark, small_dir):
    saved, trees = tables.saved_models(spark, small_dir), tables.model_trees(spark, small_dir)
    holdout = training.split_frame(usable_observations(spark, small_dir)).where("split = 'test'")
    blind = reviewing.review(saved.where("coefficients IS NULL"), trees.limit(0), holdout).collect()
    assert blind and all(r["n"] > 0 and r["persistence_rmse"] > 0 for r in blind)
    assert all((r["rmse"], r["mae"], r["r2"], r["missed_alerts"], r["false_alarms"], r["is_best"]) == (None,) * 5 + (False,)
               for r in blind)
    empty = reviewing.review(saved, trees, holdout.limit(0)).collect()
    assert len(empty) == saved.count() and all((r["n"], r["rmse"], r["persistence_rmse"], r["is_best"]) == (0, None, None, False)
                                               for r in empty)


def test_holdout_is_scored_once(spark, small_dir, capsys):
    """The result holds the models' errors, so reading it scores nothing again."""
    holdout = training.split_frame(usable_observations(spark, small_dir)).where("split = 'test'")
    reviewing.review(tables.saved_models(spark, small_dir), tables.model_trees(spark, small_dir), holdout).explain()
    assert "MapInArrow" not in capsys.readouterr().out
