"""Structured Streaming jobs over landed live polls.

Polls land as Parquet files in a landing folder, in arrival order. Three
jobs read that folder as a stream:

* ``start_live_log`` appends readable polls to the CSV live log and
  unreadable ones to a quarantine table. Both sinks are file sinks, whose
  commit log makes a replayed batch write nothing twice; re-delivered polls
  are dropped by a streaming deduplication on ``poll_id``. No watermark is
  set, so late polls are never dropped.
* ``start_feature_table`` upserts each batch's live rows into the feature
  table by (series_id, timestamp). The upsert is idempotent, so a batch
  replayed after a crash changes nothing.
* ``start_forecasts`` does the same and then recomputes the forecasts of the
  series the batch touched, upserting them on (series_id, horizon). The
  feature table is the only state.

Every job keeps its progress in a checkpoint folder and resumes from it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from airgrid.operators import features, forecast, reconcile
from airgrid.operators.models import HorizonModel
from airgrid.schema import HORIZONS, SERIES
from airgrid.sources.csvfiles import CSV_OPTIONS, on_one_line, texts
from airgrid.sources.store import FeatureStore

POLL_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("weather_body", T.StringType()),
    T.StructField("air_body", T.StringType()),
])


def read_landed_polls(spark: SparkSession, landing_path: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream of polls, oldest files first."""
    reader = spark.readStream.schema(POLL_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(landing_path)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def start_live_log(spark: SparkSession, landing_path: str, log_path: str, quarantine_path: str,
                   checkpoint: str, files_per_batch: int | None = None,
                   available_now: bool = True) -> list[StreamingQuery]:
    """Start the live-log and quarantine streams; returns both queries."""
    polls = read_landed_polls(spark, landing_path, files_per_batch)
    live = reconcile.live_rows(polls)
    log = _trigger(
        texts(live, on_one_line).writeStream.format("csv").options(**CSV_OPTIONS).outputMode("append")
        .option("checkpointLocation", f"{checkpoint}/live_log"), available_now).start(log_path)
    quarantined = reconcile.poll_quarantine(polls)
    quarantine = _trigger(
        quarantined.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{checkpoint}/quarantine"), available_now).start(quarantine_path)
    return [log, quarantine]


def _batch_live_rows(batch: DataFrame) -> DataFrame:
    return reconcile.live_rows(batch).withColumn("source", F.lit("live"))


def start_feature_table(spark: SparkSession, landing_path: str, store: FeatureStore, quarantine_path: str,
                        checkpoint: str, files_per_batch: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Upsert each batch's live rows into ``store``; quarantine per batch id."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        live = _batch_live_rows(batch).persist()
        try:
            store.upsert(live)
        finally:
            live.unpersist()
        reconcile.poll_quarantine(batch).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")

    polls = read_landed_polls(spark, landing_path, files_per_batch)
    writer = polls.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def forecast_rows(observations: DataFrame, models: dict[int, HorizonModel]) -> DataFrame:
    """Long forecast rows of the series present in ``observations``."""
    latest = features.latest_complete_row(features.serving_features(reconcile.usable_rows(observations)),
                                          observations)
    return forecast.forecast_long(forecast.forecast_wide(latest, models)).select(*forecast.FORECAST_COLUMNS)


class ForecastTable:
    """Forecasts keyed by (series_id, horizon), one version folder per batch.

    Version 0 holds the forecasts before streaming starts; stream batch
    ``b`` writes the whole table as version ``b + 1``, built from the newest
    version below it. A replayed batch rebuilds its own version from the same
    inputs, so it writes the same rows. Readers take the newest version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _versions(self) -> list[int]:
        try:
            found = self.spark.read.schema(forecast_schema().add("version", T.IntegerType())) \
                .parquet(self.root).select("version").distinct().collect()
        except AnalysisException:
            return []
        return sorted(int(r["version"]) for r in found)

    def read(self, below: int | None = None) -> DataFrame:
        versions = [v for v in self._versions() if below is None or v < below]
        if not versions:
            return self.spark.createDataFrame([], forecast_schema())
        return self.spark.read.schema(forecast_schema()).parquet(f"{self.root}/version={versions[-1]}")

    def write(self, rows: DataFrame, version: int) -> None:
        rows.select(*forecast_schema().fieldNames()).write.mode("overwrite") \
            .parquet(f"{self.root}/version={version}")

    def upsert(self, rows: DataFrame, version: int) -> None:
        touched = rows.select(SERIES).distinct()
        kept = self.read(below=version).join(touched, SERIES, "left_anti")
        self.write(kept.unionByName(rows), version)


def forecast_schema() -> T.StructType:
    return T.StructType([
        T.StructField("series_id", T.StringType()),
        T.StructField("based_on_timestamp", T.TimestampNTZType()),
        T.StructField("current_aqi", T.DoubleType()),
        T.StructField("current_category", T.StringType()),
        T.StructField("horizon", T.IntegerType()),
        T.StructField("predicted_aqi", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("is_hazardous", T.BooleanType()),
        T.StructField("status", T.StringType()),
    ])


def start_forecasts(spark: SparkSession, landing_path: str, store: FeatureStore, table: ForecastTable,
                    models: dict[int, HorizonModel], checkpoint: str, files_per_batch: int | None = None,
                    available_now: bool = True) -> StreamingQuery:
    """Upsert each batch into the feature table, then refresh the touched series' forecasts."""
    missing = set(HORIZONS) - set(models)
    if missing:
        raise ValueError(f"no model loaded for horizons {sorted(missing)}")

    def apply(batch: DataFrame, batch_id: int) -> None:
        live = _batch_live_rows(batch).persist()
        try:
            store.upsert(live)
            touched = live.select(SERIES).distinct()
            obs = store.read().join(touched, SERIES, "left_semi")
            table.upsert(forecast_rows(obs, models), batch_id + 1)
        finally:
            live.unpersist()

    polls = read_landed_polls(spark, landing_path, files_per_batch)
    writer = polls.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()
