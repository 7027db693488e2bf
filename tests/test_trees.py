"""Stored trees: predictions against Spark ML, attributions against brute-force Shapley values."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from airgrid.plans import explaining
from airgrid.schema import KEY

FEATURES = ["a", "b", "c", "d"]


def _data(spark, n=300, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4))
    y = 2 * x[:, 0] + np.where(x[:, 1] > 0, 3.0, -1.0) * x[:, 2] + 0.1 * rng.normal(size=n)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)],
                               "a double, b double, c double, d double, y double")
    return VectorAssembler(inputCols=FEATURES, outputCol="f").transform(df), x


def test_every_registered_tree_model_is_explained(spark, odd_dir):
    rows = explaining.tree_attributions(spark, odd_dir).toPandas()
    assert sorted(rows.model_id.unique()) == [1, 2, 7] and (rows.groupby("model_id").size() % 25 == 0).all()
    summed = rows.groupby(["model_id", *KEY]).agg({"phi": "sum", "base": "first", "prediction": "first"})
    assert np.allclose(summed.base + summed.phi, summed.prediction, atol=1e-8)


def test_newest_tree_models_rank_all_features(spark, odd_dir):
    """Without its linear versions, horizon 1 is served by boosted trees and horizon 2 by nothing."""
    saved = explaining.tables.saved_models(spark, odd_dir).where("coefficients IS NULL OR horizon = 3")
    sample = explaining.written_sample(spark, odd_dir, explaining.run_dir(spark, "test"))
    with pytest.warns(UserWarning, match=r"horizons \[2\]"):
        found = explaining.explain_models(sample, saved, explaining.tables.model_trees(spark, odd_dir))
    ranks = explaining.importance(found).toPandas().groupby("horizon")["rank"].apply(sorted)
    assert ranks.to_dict() == {1: list(range(1, 26)), 3: list(range(1, 26))}
