"""Model feature vectors built from refined rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def precipitation(rain: Column | None = None, snow: Column | None = None) -> Column:
    rain = F.col("rain") if rain is None else rain
    snow = F.col("snow") if snow is None else snow
    return rain + snow


def model_feature_columns() -> list[Column]:
    """The online model's nine features, unscaled, ids as plain numbers."""
    return [
        F.col("routeId").cast("double"), F.col("stopId").cast("double"), F.col("month").cast("double"),
        F.col("dayOfWeek").cast("double"), F.col("hour").cast("double"), F.col("alert").cast("double"),
        F.col("temperature").cast("double"), precipitation().cast("double"), F.col("visibility").cast("double"),
    ]


def model_features() -> Column:
    """The nine features as one array<double>, in model order."""
    return F.array(*model_feature_columns())


def tree_feature_columns() -> list[Column]:
    """The regression tree's eleven features: no alert, humidity and pressure kept, rain and snow apart."""
    names = ("routeId", "stopId", "month", "dayOfWeek", "hour", "temperature", "humidity", "pressure",
             "rain", "snow", "visibility")
    return [F.col(n).cast("double") for n in names]


def tree_features() -> Column:
    return F.array(*tree_feature_columns())


def dot(weights: Column, features: Column) -> Column:
    """w . x of two equal-length double arrays, evaluated inside the JVM."""
    return F.aggregate(F.zip_with(weights, features, lambda w, x: w * x), F.lit(0.0), lambda acc, t: acc + t)


def squared_error(label: Column, prediction: Column) -> Column:
    return F.pow(label - prediction, F.lit(2.0))
