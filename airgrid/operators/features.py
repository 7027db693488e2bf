"""Per-series window features over usable rows.

Offsets count rows, not hours: rows are dropped before the windows and
nothing resamples, so after a gap a 24-row lag reaches further back than 24
hours. All feature columns of one frame share a single window specification,
so they plan as one exchange, one sort and one window node.

A single site can hold a large share of all rows, so windows are not
partitioned by series alone. Each row first gets its position in its series
without a per-series sort: rows are counted per (series, day), the counts
are turned into offsets by a running sum over the (small) table of days,
and positions inside a day come from a window over that day only. Rows
are then cut into blocks of ``BLOCK_ROWS`` positions; each block also
receives copies of the rows its windows reach into (71 before, 72 after),
the window runs per (series, block), and only each block's own rows are kept.
The result equals the plain per-series window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrid.schema import HORIZON_ROWS, SERIES, SERVING_COLUMNS, TIME, TRAINING_COLUMNS

LAGS = {"aqi_lag_1h": ("aqi", 1), "aqi_lag_3h": ("aqi", 3), "aqi_lag_24h": ("aqi", 24),
        "pressure_lag_24h": ("pressure", 24)}
ROLLING = {"aqi_roll_mean_6h": 6, "aqi_roll_mean_24h": 24, "aqi_roll_mean_48h": 48, "aqi_roll_mean_72h": 72}
CHANGES = {"aqi_change_rate_1h": ("aqi", 1), "pressure_change_24h": ("pressure", 24)}
LEADS = {f"target_day{h}": rows for h, rows in HORIZON_ROWS.items()}

# Rows before and after a row that its features and targets can reach.
REACH_BEFORE = max(max(ROLLING.values()) - 1, max(k for _, k in LAGS.values()))
REACH_AFTER = max(LEADS.values())


def series_window():
    return Window.partitionBy(SERIES).orderBy(TIME)


def lag_columns(w) -> dict[str, Column]:
    return {name: F.lag(src, k).over(w) for name, (src, k) in LAGS.items()}


def rolling_columns(w) -> dict[str, Column]:
    """Trailing means that exist only when all ``k`` rows exist and have an aqi."""
    out = {}
    for name, k in ROLLING.items():
        frame = w.rowsBetween(1 - k, Window.currentRow)
        out[name] = F.when(F.count("aqi").over(frame) == k, F.avg("aqi").over(frame))
    return out


def change_columns(w) -> dict[str, Column]:
    return {name: F.col(src) - F.lag(src, k).over(w) for name, (src, k) in CHANGES.items()}


def lead_columns(w) -> dict[str, Column]:
    return {name: F.lead("aqi", k).over(w) for name, k in LEADS.items()}


def known_columns(w) -> dict[str, Column]:
    """When each target was measured."""
    return {f"known_day{h}": F.lead(TIME, k).over(w) for h, k in HORIZON_ROWS.items()}


BLOCK_ROWS = 100_000


def positions(df: DataFrame, name: str = "row_idx", total: str | None = None) -> DataFrame:
    """``df`` with the 0-based position of each row in its series by time.

    Computed without sorting a whole series in one task: a window over each
    (series, day) gives a row's index inside its day and the day's size;
    the sizes, one row per day, become offsets through a running sum over
    days, and are joined back. Both uses start from the same shuffle, which
    Spark reuses, so the input is read once. With ``total`` the series' row
    count is added under that name.
    """
    day = Window.partitionBy(SERIES, "_bucket")
    windowed = (df.withColumn("_bucket", F.to_date(TIME))
                .withColumn("_in", F.row_number().over(day.orderBy(TIME)) - 1)
                .withColumn("_n", F.count(F.lit(1)).over(day)))
    sizes = windowed.where(F.col("_in") == 0).select(SERIES, "_bucket", "_n")
    before = Window.partitionBy(SERIES).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    keep = [SERIES, "_bucket", "_offset"]
    if total:
        offsets = offsets.withColumn(total, F.sum("_n").over(Window.partitionBy(SERIES)))
        keep.append(total)
    numbered = windowed.drop("_n").join(offsets.select(*keep), [SERIES, "_bucket"])
    return numbered.withColumn(name, (F.col("_offset") + F.col("_in")).cast("bigint")) \
        .drop("_bucket", "_offset", "_in")


def _with_halo(numbered: DataFrame, block_rows: int, after: int) -> DataFrame:
    """Rows tagged with their block, plus copies serving as neighbours' context.

    One ``explode`` per row emits its own block and, near a block edge, the
    neighbouring block whose windows reach it, so the input is read once.
    """
    block = F.floor(F.col("_pos") / block_rows).cast("bigint")
    pos_in_block = F.col("_pos") - block * block_rows
    own = F.struct(block.alias("_block"), F.lit(True).alias("_home"))
    next_block = F.when(pos_in_block >= block_rows - REACH_BEFORE,
                        F.struct((block + 1).alias("_block"), F.lit(False).alias("_home")))
    targets = [own, next_block]
    if after:
        targets.append(F.when(pos_in_block < after,
                              F.struct((block - 1).alias("_block"), F.lit(False).alias("_home"))))
    tagged = numbered.withColumn("_t", F.explode(F.filter(F.array(*targets), lambda t: t.isNotNull())))
    return tagged.withColumn("_block", F.col("_t._block")).withColumn("_home", F.col("_t._home")).drop("_t")


def with_features(usable: DataFrame, targets: bool, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Usable rows with the ten derived features, and the three targets with their times if asked."""
    if block_rows < max(REACH_BEFORE, REACH_AFTER):
        raise ValueError(f"blocks must hold at least {max(REACH_BEFORE, REACH_AFTER)} rows")
    numbered = positions(usable, "_pos")
    blocks = _with_halo(numbered, block_rows, REACH_AFTER if targets else 0)
    w = Window.partitionBy(SERIES, "_block").orderBy("_pos")
    cols = {**lag_columns(w), **rolling_columns(w), **change_columns(w)}
    if targets:
        cols.update(lead_columns(w) | known_columns(w))
    return blocks.withColumns(cols).where(F.col("_home")).drop("_pos", "_block", "_home")


def with_features_per_series(usable: DataFrame, targets: bool) -> DataFrame:
    """The same features with one plain window per series (small inputs)."""
    w = series_window()
    cols = {**lag_columns(w), **rolling_columns(w), **change_columns(w)}
    if targets:
        cols.update(lead_columns(w))
    return usable.withColumns(cols)


def training_frame(usable: DataFrame, known: bool = False) -> DataFrame:
    """Features and targets, keeping only rows with no NULL in any column.

    With ``known``, ``known_day1`` to ``known_day3`` tell when each target was measured.
    """
    times = [f"known_day{h}" for h in HORIZON_ROWS] if known else []
    return with_features(usable, targets=True).select(*TRAINING_COLUMNS, *times).na.drop(how="any")


def recent_rows(usable: DataFrame, rows: int = 82) -> DataFrame:
    """The ``rows`` newest usable rows of each series.

    A ranking filter on a window plans as a per-partition group limit before
    the shuffle, so a long series sends only its newest rows.
    """
    w = Window.partitionBy(SERIES).orderBy(F.col(TIME).desc())
    return usable.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= rows).drop("_rn")


def serving_features(usable: DataFrame, rows: int = 82) -> DataFrame:
    """Features computed within each series' newest rows only, complete rows kept.

    The tail holds at most ``rows`` rows per series, so one window per series
    is bounded.
    """
    tail = recent_rows(usable, rows)
    return with_features_per_series(tail, targets=False).select(*SERVING_COLUMNS).na.drop(how="any")


def latest_complete_row(serving: DataFrame, series: DataFrame) -> DataFrame:
    """Per series the newest complete serving row, or status 'insufficient_history'."""
    others = [c for c in SERVING_COLUMNS if c != SERIES]
    newest = serving.groupBy(SERIES).agg(F.max_by(F.struct(*others), F.col(TIME)).alias("_row"))
    joined = series.select(SERIES).distinct().join(newest, SERIES, "left")
    return joined.select(
        SERIES,
        *[F.col("_row").getField(c).alias(c) for c in others],
        F.when(F.col("_row").isNull(), F.lit("insufficient_history")).otherwise(F.lit("ok")).alias("status"),
    )


def time_order(df: DataFrame) -> DataFrame:
    """0-based position of each row among its series' rows by ascending time."""
    return positions(df, "row_idx")


def chronological_split(frame: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """First floor(0.8 n) rows of each series are 'train', the rest 'test'.

    ``n`` and the positions both come from ``positions``, so no task holds
    a whole series.
    """
    numerator = round(train_fraction * 10)
    numbered = positions(frame, "row_idx", total="_n")
    cut = F.floor(F.col("_n") * numerator / 10)
    return numbered.withColumn(
        "split", F.when(F.col("row_idx") < cut, F.lit("train")).otherwise(F.lit("test"))
    ).drop("_n")


def feature_array(features: list[str]) -> Column:
    """The model features as one ARRAY<DOUBLE>, calendar values converted."""
    return F.array(*[F.col(c).cast("double") for c in features])

