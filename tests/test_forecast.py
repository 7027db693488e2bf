"""Forecast documents carry exactly the long forecast's values, with no key omitted."""

from __future__ import annotations

import json

from airgrid.plans import forecasting


def test_document_equals_long_forecast(spark, small_dir):
    long = {(r["series_id"], r["horizon"]): r for r in forecasting.forecast_3day(spark, small_dir).collect()}
    docs = {r["series_id"]: json.loads(r["document"]) for r in forecasting.forecast_document(spark, small_dir).collect()}
    assert set(docs) == {s for s, _ in long}
    for series, doc in docs.items():
        assert set(doc) == {"based_on_timestamp", "current_aqi", "current_category", "status", "forecast"}
        assert set(doc["forecast"]) == {"day_1", "day_2", "day_3"}
        first = long[(series, 1)]
        assert doc["current_aqi"] == first["current_aqi"]
        assert doc["current_category"] == first["current_category"]
        if first["based_on_timestamp"] is None:
            assert doc["based_on_timestamp"] is None and doc["status"] == "insufficient_history"
        else:
            assert doc["based_on_timestamp"] == first["based_on_timestamp"].strftime("%Y-%m-%dT%H:%M:%S.%f") + "000"
        for h in (1, 2, 3):
            day = doc["forecast"][f"day_{h}"]
            row = long[(series, h)]
            assert set(day) == {"predicted_aqi", "category", "is_hazardous"}
            assert (day["predicted_aqi"], day["category"], day["is_hazardous"]) == (
                row["predicted_aqi"], row["category"], row["is_hazardous"])
