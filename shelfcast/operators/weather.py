"""Clean daily weather per city and impute missing temperatures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numeric import flag
from shelfcast.functions.text import trim_whitespace
from shelfcast.operators.ordering import deduplicate_by_key

CITY_DAY_KEY = ["date", "city"]


def clean_weather(weather_df: DataFrame) -> DataFrame:
    """Deduplicate by date and trimmed city, keeping the row whose raw city name sorts first."""
    trimmed_df = weather_df.withColumns(
        {"written_city": F.col("city"), "city": trim_whitespace("city")}
    )
    return deduplicate_by_key(trimmed_df, CITY_DAY_KEY, ["written_city"]).drop(
        "written_city"
    )


def interpolate_temperatures(weather_df: DataFrame) -> DataFrame:
    """Clean the weather data and linearly interpolate missing temperatures within each city.

    Interpolation uses row position rather than calendar distance. Leading nulls are back-filled
    and trailing nulls are forward-filled. ``is_imputed_temp`` flags the originally null values.
    Each city has one row per day, so window partition size is bounded by the date range.
    """
    city_window = Window.partitionBy("city")
    temperature = F.col("temp_c")
    position = F.col("position")

    def last_non_null_reading(sort_order: Column) -> Column:
        reading = F.when(temperature.isNotNull(), F.struct(position, temperature))
        running_window = city_window.orderBy(sort_order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.last(reading, ignorenulls=True).over(running_window)

    prev_reading = F.col("before")
    next_reading = F.col("after")
    weight = F.try_divide(
        position - prev_reading.position, next_reading.position - prev_reading.position
    )
    interpolated_temp = (
        prev_reading.temp_c + (next_reading.temp_c - prev_reading.temp_c) * weight
    )
    return (
        clean_weather(weather_df)
        .withColumn("position", F.row_number().over(city_window.orderBy("date")))
        .withColumn("before", last_non_null_reading(F.asc("date")))
        .withColumn("after", last_non_null_reading(F.desc("date")))
        .withColumn("is_imputed_temp", flag(temperature.isNull()))
        .withColumn(
            "temp_c",
            F.coalesce(
                temperature, interpolated_temp, prev_reading.temp_c, next_reading.temp_c
            ),
        )
        .drop("position", "before", "after")
    )


def _fill_missing_monthly_normals(normals_df: DataFrame) -> DataFrame:
    """Return the nearest available normal per city and month; ties use the preceding month."""
    months_back = F.pmod(F.col("month") - F.col("normal_month"), F.lit(12))
    candidates_df = normals_df.filter(F.col("avg_temp_c").isNotNull()).select(
        "city",
        F.col("month").alias("normal_month"),
        "avg_temp_c",
        F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"),
    )
    month_distance = F.least(months_back, 12 - months_back)
    return deduplicate_by_key(
        candidates_df, ["city", "month"], [month_distance, months_back]
    )


def fill_from_normals(weather_df: DataFrame, normals_df: DataFrame) -> DataFrame:
    """Fill missing temperatures from the city's climate normals and record each value's source.

    Unlike interpolation, this also works for a city with no observed temperatures.
    """
    is_missing = F.col("temp_c").isNull()
    temp_source = (
        F.when(~is_missing, "observed")
        .when(F.col("avg_temp_c").isNotNull(), "normal")
        .otherwise("none")
    )
    return (
        clean_weather(weather_df)
        .withColumn("month", F.month("date"))
        .join(_fill_missing_monthly_normals(normals_df), ["city", "month"], "left")
        .select(
            *CITY_DAY_KEY,
            F.coalesce("temp_c", "avg_temp_c").alias("temp_c"),
            temp_source.alias("temp_source"),
            F.when(is_missing, F.col("normal_month")).alias("normal_month"),
        )
    )
