"""AQI banding, forecast rounding and the hazard alert."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# US AQI categories: upper bound of each band (inclusive) and its label.
AQI_BANDS = [
    (50, "Good"),
    (100, "Moderate"),
    (150, "Unhealthy for Sensitive Groups"),
    (200, "Unhealthy"),
    (300, "Very Unhealthy"),
]
ABOVE_TOP_BAND = "Hazardous"
UNKNOWN_BAND = "Unknown"

# Forecasts above this value raise an alert, although the Hazardous band
# starts above 300.
ALERT_THRESHOLD = 150


def aqi_category(value: Column) -> Column:
    """Band label of an AQI value; NULL gives 'Unknown', negatives 'Good'."""
    expr = F.when(value.isNull(), F.lit(UNKNOWN_BAND))
    for upper, label in AQI_BANDS:
        expr = expr.when(value <= upper, F.lit(label))
    return expr.otherwise(F.lit(ABOVE_TOP_BAND))


def round_one_decimal(value: Column) -> Column:
    """Round to one decimal from the exact binary value, exact halves to even.

    ``round`` and ``bround`` round the decimal text of a double, which differs
    from rounding the binary value (0.15 is stored below 0.15 and gives 0.1);
    ``format_number`` formats the exact value, so its text is the right result.
    """
    return F.call_function("format_number", value, F.lit("0.0")).cast("double")


def is_hazardous(rounded: Column) -> Column:
    """Alert flag of a rounded forecast."""
    return rounded > F.lit(ALERT_THRESHOLD)
