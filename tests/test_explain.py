"""Explanation sample, linear attributions and importance ranking."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airgrid.operators import features
from airgrid.operators.models import HorizonModel, LinearModel
from airgrid.operators.reconcile import usable_rows
from airgrid.plans import explaining
from airgrid.schema import MODEL_FEATURES
from helpers import ramp


def _frame(spark, n):
    return features.training_frame(usable_rows(ramp(spark, n).withColumn("source", F.lit("history"))))


def test_sample_is_exact_size_and_repeatable(spark):
    frame = _frame(spark, 1300)
    a = explaining.sample_rows(frame).select("timestamp").collect()
    b = explaining.sample_rows(frame.repartition(5)).select("timestamp").collect()
    assert len(a) == 1000 and len({r[0] for r in a}) == 1000
    assert sorted(a) == sorted(b)
    small = _frame(spark, 300)
    assert explaining.sample_rows(small).count() == small.count()


def test_linear_attributions_add_up_to_the_prediction(spark):
    frame = _frame(spark, 400)
    weights = tuple(0.01 * (i + 1) for i in range(len(MODEL_FEATURES)))
    model = LinearModel(2.5, weights, tuple(MODEL_FEATURES))
    loaded = {h: HorizonModel(h, h, "Ridge Regression", model) for h in (1, 2, 3)}
    sample = explaining.sample_rows(frame)
    rows = explaining.linear_attribution_rows(sample, loaded)
    phi_sum = rows.groupBy("horizon", "timestamp").agg(F.sum("phi").alias("phi"))
    means = {r["feature"]: r["m"] for r in rows.where(F.col("horizon") == 1)
             .groupBy("feature").agg(F.avg("value").alias("m")).collect()}
    base = model.intercept + sum(w * means[f] for w, f in zip(weights, MODEL_FEATURES))
    preds = {r["timestamp"]: r["p"] for r in sample.select("timestamp", model.prediction().alias("p")).collect()}
    for r in phi_sum.collect():
        assert r["phi"] + base == pytest.approx(preds[r["timestamp"]], rel=1e-9, abs=1e-9)
    ranked = explaining.importance(rows).where(F.col("horizon") == 2).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 26))
    assert all(a["importance"] >= b["importance"] for a, b in zip(ranked, ranked[1:]))
    assert all(r["importance"] >= 0 for r in ranked)
