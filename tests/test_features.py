"""Window features: row offsets, full-window means, gaps, series isolation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airgrid.operators import features
from airgrid.operators.reconcile import usable_rows
from airgrid.plans.training import split_frame
from airgrid.schema import OBSERVATION_SCHEMA, TRAINING_COLUMNS
from helpers import obs_row, ramp


def _usable(df):
    return usable_rows(df.withColumn("source", F.lit("history")))


@pytest.mark.parametrize("n, expected", [(143, 0), (144, 1), (200, 57)])
def test_training_frame_loses_first_71_and_last_72_rows(spark, n, expected):
    assert features.training_frame(_usable(ramp(spark, n))).count() == expected


def test_first_surviving_row_values(spark):
    row = features.training_frame(_usable(ramp(spark, 200))).orderBy("timestamp").first()
    assert row["aqi"] == 71
    assert (row["aqi_lag_1h"], row["aqi_lag_3h"], row["aqi_lag_24h"]) == (70, 68, 47)
    assert (row["aqi_roll_mean_6h"], row["aqi_roll_mean_24h"],
            row["aqi_roll_mean_48h"], row["aqi_roll_mean_72h"]) == (68.5, 59.5, 47.5, 35.5)
    assert row["aqi_change_rate_1h"] == 1
    assert (row["target_day1"], row["target_day2"], row["target_day3"]) == (95, 119, 143)


def test_one_missing_aqi_removes_every_row_that_reaches_it(spark):
    assert features.training_frame(_usable(ramp(spark, 400, null_aqi={200}))).count() == 182


def test_incomplete_rows_are_dropped_before_the_windows(spark):
    frame = features.with_features(_usable(ramp(spark, 200, null_pm10={100})), targets=True)
    row = frame.where(F.col("aqi") == 101).first()
    assert row["aqi_lag_1h"] == 99


def test_chronological_split_57_rows(spark):
    split = features.chronological_split(features.training_frame(_usable(ramp(spark, 200))))
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 45, "test": 12}
    first_test = split.where(F.col("split") == "test").agg(F.min("row_idx")).first()[0]
    last_train = split.where(F.col("split") == "train").agg(F.max("row_idx")).first()[0]
    assert first_test == last_train + 1 == 45


def _latest(spark, df):
    usable = _usable(df)
    return features.latest_complete_row(features.serving_features(usable), df).first()


def test_serving_keeps_last_11_of_82_rows(spark):
    serving = features.serving_features(_usable(ramp(spark, 82)))
    assert serving.count() == 11
    assert _latest(spark, ramp(spark, 82))["aqi"] == 81


@pytest.mark.parametrize("hole, chosen", [(9, 81), (72, 71), (81, 80)])
def test_latest_row_moves_when_an_aqi_is_missing(spark, hole, chosen):
    row = _latest(spark, ramp(spark, 82, null_aqi={hole}))
    assert row["status"] == "ok"
    assert row["timestamp"].hour == (chosen % 24)
    assert row["pressure"] == 1000.0 + chosen


@pytest.mark.parametrize("hole", [10, 71])
def test_latest_row_missing_gives_insufficient_history(spark, hole):
    row = _latest(spark, ramp(spark, 82, null_aqi={hole}))
    assert row["status"] == "insufficient_history"
    assert row["timestamp"] is None


def test_serving_uses_only_the_newest_82_rows(spark):
    # With 200 rows the serving window still starts at row 118.
    serving = features.serving_features(_usable(ramp(spark, 200)))
    assert serving.count() == 11
    assert serving.agg(F.min("aqi")).first()[0] == 189


def test_series_do_not_mix_and_ignore_partitioning(spark):
    a = ramp(spark, 180, series="A")
    b = spark.createDataFrame([obs_row("B", i, 1000 + i) for i in range(180)], OBSERVATION_SCHEMA)
    both = a.unionByName(b)
    alone = features.training_frame(_usable(a)).collect()
    mixed = features.training_frame(_usable(both.repartition(7))).where(F.col("series_id") == "A").collect()
    assert sorted(alone) == sorted(mixed)
    shuffled = features.training_frame(_usable(both.orderBy(F.rand(3)).repartition(3))).collect()
    assert sorted(shuffled) == sorted(features.training_frame(_usable(both)).collect())


def test_a_later_row_never_changes_earlier_features(spark):
    base = ramp(spark, 200)
    changed = base.withColumn("aqi", F.when(F.col("timestamp") == base.agg(F.max("timestamp")).first()[0],
                                            F.lit(9999.0)).otherwise(F.col("aqi")))
    cols = [c for c in TRAINING_COLUMNS if not c.startswith("target_")]

    def feats(df):
        return {r["timestamp"]: tuple(r[c] for c in cols)
                for r in features.with_features(_usable(df), targets=False).collect()}

    before, after = feats(base), feats(changed)
    last = max(before)
    assert all(before[t] == after[t] for t in before if t != last)


def test_training_and_serving_agree_on_shared_rows(spark):
    df = _usable(ramp(spark, 300))
    serve = {r["timestamp"]: r for r in features.serving_features(df).collect()}
    full = {r["timestamp"]: r for r in features.with_features(df, targets=False).collect()}
    for t, r in serve.items():
        assert r["aqi_roll_mean_72h"] == full[t]["aqi_roll_mean_72h"]
        assert r["aqi_lag_24h"] == full[t]["aqi_lag_24h"]


def test_blocked_windows_equal_one_window_per_series(spark):
    df = _usable(ramp(spark, 420, null_aqi={150, 333}).unionByName(ramp(spark, 90, series="T")))
    plain = features.with_features_per_series(df, targets=True).collect()
    for block in (73, 100, 1000):
        blocked = features.with_features(df, targets=True, block_rows=block).select(*df.columns, *[
            c for c in plain[0].asDict() if c not in df.columns]).collect()
        assert sorted(blocked) == sorted(plain)


def test_positions_match_a_per_series_row_number(spark):
    df = _usable(ramp(spark, 300).unionByName(ramp(spark, 50, series="T")))
    got = {(r["series_id"], r["timestamp"]): r["row_idx"] for r in features.positions(df).collect()}
    for series, n in (("S", 300), ("T", 50)):
        ordered = sorted(t for s, t in got if s == series)
        assert [got[(series, t)] for t in ordered] == list(range(n))


def test_splitting_training_rows_does_not_compute_features_again(spark, capsys):
    split = split_frame(_usable(ramp(spark, 200)))
    split.explain()
    assert "lag(" not in capsys.readouterr().out
    assert split.count() == 57


def test_rolling_means_skip_windows_with_a_gap_or_a_value_that_is_no_number(spark):
    df = ramp(spark, 200).withColumn("aqi", F.when(F.col("aqi") == 50, float("nan")).when(F.col("aqi") != 90, F.col("aqi")))
    rows = features.with_features(_usable(df), targets=False).orderBy("timestamp").collect()
    aqi = [r["aqi"] for r in rows]
    for name, k in features.ROLLING.items():
        for i, row in enumerate(rows):
            window = aqi[max(0, i - k + 1):i + 1]
            if len(window) < k or None in window:
                assert row[name] is None
            else:
                assert row[name] == pytest.approx(sum(window) / k, nan_ok=True)
