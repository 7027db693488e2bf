"""Ridge forecasts per site against plain fits of each site's rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from airgrid.operators.reconcile import usable_rows
from airgrid.plans import site_models, training
from airgrid.plans.observations import written_observations
from airgrid.schema import HORIZONS, MODEL_FEATURES
from helpers import ramp


@pytest.fixture(scope="module")
def obs(spark, small_dir):
    return written_observations(spark, small_dir)


@pytest.fixture(scope="module")
def run(obs, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("sites") / "run")
    return out, site_models.train_and_compare(obs, out).collect()


def ridge(x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    means = x.mean(0)
    w = np.linalg.solve((x - means).T @ (x - means) + np.eye(x.shape[1]), (x - means).T @ (y - y.mean()))
    return y.mean() - means @ w, w


def rmse(model: tuple[float, np.ndarray], x: np.ndarray, y: np.ndarray) -> float:
    return float(np.sqrt(((model[0] + x @ model[1] - y) ** 2).mean()))


def test_errors_equal_plain_fits(obs, run):
    rows = training.split_frame(usable_rows(obs)).toPandas()
    train, names = rows[rows.split == "train"], {r[0] for r in obs.select("series_id").distinct().collect()}
    assert {(r["series_id"], r["horizon"]) for r in run[1]} == {(s, h) for s in names for h in HORIZONS}
    assert len(run[1]) == 3 * len(names) and any(r["serve"] == "own" for r in run[1])
    for r in run[1]:
        target, here = f"target_day{r['horizon']}", rows[rows.series_id == r["series_id"]]
        mine, test = here[here.split == "train"], here[here.split == "test"]
        assert (r["n_train"], r["n_test"]) == (len(mine), len(test))
        x, y = test[MODEL_FEATURES].to_numpy(float), test[target].to_numpy()
        for fitted_on, found in ((mine, r["own_rmse"]), (train, r["pooled_rmse"])):
            if len(test) and len(fitted_on):
                model = ridge(fitted_on[MODEL_FEATURES].to_numpy(float), fitted_on[target].to_numpy())
                assert found == pytest.approx(rmse(model, x, y), rel=1e-6)
            else:
                assert found is None
        better = None not in (r["own_rmse"], r["pooled_rmse"]) and r["own_rmse"] < r["pooled_rmse"] * (1 - 1e-9)
        assert r["serve"] == ("own" if better else "pooled")


def test_saved_models_give_the_same_errors_again(spark, run):
    out, compared = run
    served = spark.read.parquet(f"{out}/served")
    test = spark.read.parquet(f"{out}/split").where("split = 'test'").select("series_id", *MODEL_FEATURES, F.inline(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.col(f"target_day{h}").alias("actual")) for h in HORIZONS])))
    again = site_models.with_own_predictions(test, served).where("own IS NOT NULL").groupBy("series_id", "horizon").agg(
        F.sqrt(F.avg((F.col("own") - F.col("actual")) ** 2))).collect()
    assert {(s, h): pytest.approx(e, rel=1e-12) for s, h, e in again} == {
        (r["series_id"], r["horizon"]): r["own_rmse"] for r in compared if r["serve"] == "own"}


def test_a_lone_site_is_served_by_the_pooled_model(spark, tmp_path):
    """One site with rows to train on, and one that is too short."""
    found = site_models.train_and_compare(ramp(spark, 400).union(ramp(spark, 10, "short")), str(tmp_path / "run")).collect()
    for r in found:
        assert r["serve"] == "pooled"
        if r["series_id"] == "short":
            assert (r["n_train"], r["n_test"], r["own_rmse"], r["pooled_rmse"]) == (0, 0, None, None)
        else:
            assert r["n_test"] > 0 and r["own_rmse"] == pytest.approx(r["pooled_rmse"], rel=1e-6, abs=1e-9)


def test_no_rows_give_no_models(spark, tmp_path):
    assert site_models.train_and_compare(ramp(spark, 1).limit(0), str(tmp_path / "run")).collect() == []
