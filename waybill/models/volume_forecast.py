"""Forecast a week of hourly event volume per destination."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    get,
    least,
    lit,
    percentile,
    pmod,
    sequence,
    timestamp_seconds,
)

from waybill.functions import clock
from waybill.functions.measures import zero_if_null
from waybill.operators.volume import hourly_volume
from waybill.session import materialize

WEEK_HOURS = 168

# Weights of the two training weeks in the forecast, most recent first.
WEEK_WEIGHTS = (2 / 3, 1 / 3)

# To limit the effect of bursts, hourly counts are capped at this multiple of the destination's
# busy-hour quantile.
_BURST_FACTOR = 2.0
_BUSY_HOUR_QUANTILE = 0.95


def forecast_week(
    hourly: DataFrame, cities: DataFrame, first_hour: int | None
) -> DataFrame:
    """Return a `forecast` per city and `hour` for the week starting at `first_hour`, if given.

    The forecast is the city's weekly volume in the preceding `hourly_volume` history, multiplied
    by the day-of-week and hour-of-day shares. The shares are pooled across all cities because
    estimates for a small city alone would be too noisy.
    """
    start = lit(first_hour).cast("long")
    hour = col("hour")
    calendar = {
        "weekday": pmod(floor(hour / 24), lit(7)),
        "clock_hour": pmod(hour, lit(24)),
    }
    destinations = cities.select(col("city").alias("destination"))

    # Each window partition holds at most one row per hour of the training weeks.
    busy_hour = percentile("events", _BUSY_HOUR_QUANTILE).over(
        Window.partitionBy("destination")
    )
    weight = get(lit(list(WEEK_WEIGHTS)), ((start - 1 - hour) / WEEK_HOURS).cast("int"))
    history = materialize(
        hourly.filter(hour.between(start - WEEK_HOURS * len(WEEK_WEIGHTS), start - 1))
        .join(destinations, "destination", "left_semi")
        .withColumns(
            {**calendar, "volume": weight * least("events", _BURST_FACTOR * busy_hour)}
        )
    )

    grid = destinations.withColumn(
        "hour", explode(sequence(start, start + WEEK_HOURS - 1))
    )
    grid = grid.withColumns(calendar)
    for key in ("destination", *calendar):
        volumes = history.groupBy(key).agg(F.sum("volume").alias(f"{key}_volume"))
        grid = grid.join(volumes, key, "left")
    total = history.agg(F.sum("volume")).scalar()
    share = col("weekday_volume") * col("clock_hour_volume") / F.pow(total, 2)
    forecast = zero_if_null(col("destination_volume") * share).alias("forecast")
    return grid.select("destination", "hour", forecast)


def evaluate_volume_forecast(log: DataFrame, cities: DataFrame) -> DataFrame:
    """Backtest on the log's last 168 complete hours, returning actuals and forecasts per city."""
    hourly = materialize(hourly_volume(log))
    first_hour = hourly.agg(F.max("hour") - WEEK_HOURS).first()[0]
    return (
        forecast_week(hourly, cities, first_hour)
        .join(hourly, ["destination", "hour"], "left")
        .select(
            "destination",
            timestamp_seconds(col("hour") * clock.HOUR).alias("hour_start"),
            zero_if_null("events").alias("actual"),
            "forecast",
        )
    )
