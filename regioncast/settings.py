"""Names and allowed values shared across the package."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the observation table, in stored order.
OBSERVATION_COLUMNS = ("date", "county", "state", "area_code", "cases", "deaths", "reported_at")

OBSERVATIONS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("county", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("cases", T.LongType()),
        T.StructField("deaths", T.LongType()),
        T.StructField("reported_at", T.TimestampType()),
    ]
)

# The two counted measures a report or forecast can use.
MEASURES = ("cases", "deaths")

# The three forecast algorithms.
ALGORITHMS = ("linear", "random_forest", "gbt")

# Calendar features, in the order they enter the feature vector.
FEATURES = ("year", "day_of_week", "month", "day", "timestamp")

# Region levels: a single state, or the whole country (no state filter).
LEVEL_STATE = "state"
LEVEL_COUNTRY = "country"

SECONDS_PER_DAY = 86400
