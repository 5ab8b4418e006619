"""Column names and schemas of the raw inputs and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The authority column of the count files is misspelt at the source; both
# spellings are accepted on read and the correct one is used downstream.
MISSPELT_AUTHORITY = "local_authoirty_ons_code"
AUTHORITY = "local_authority_ons_code"

# Vehicle classes as delivered, then the supplied motor total.
CLASS_MEASURES = [
    "pedal_cycles",
    "two_wheeled_motor_vehicles",
    "cars_and_taxis",
    "buses_and_coaches",
    "lgvs",
    "all_hgvs",
]
MOTOR_CLASSES = CLASS_MEASURES[1:]
MEASURES = CLASS_MEASURES + ["all_motor_vehicles"]

# Raw count rows: every measure is text, exactly as the files carry it.
RAW_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("count_point_id", T.LongType()),
        T.StructField("count_date", T.StringType()),
        T.StructField("hour", T.StringType()),
        T.StructField(MISSPELT_AUTHORITY, T.StringType()),
        T.StructField("road_name", T.StringType()),
        T.StructField("road_category", T.StringType()),
        T.StructField("road_type", T.StringType()),
        T.StructField("direction_of_travel", T.StringType()),
    ]
    + [T.StructField(m, T.StringType()) for m in MEASURES]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
RAW_COUNT_COLUMNS = RAW_COUNTS_SCHEMA.fieldNames()

# Typed count rows, in output order.
TYPED_COUNT_COLUMNS = [
    "count_point_id",
    "count_date",
    "hour",
    "count_ts",
    AUTHORITY,
    "road_name",
    "road_category",
    "road_type",
    "direction_of_travel",
    *MEASURES,
    "source_file",
    "loaded_at",
]

# Natural key of a counted hour.
COUNT_KEY = ["count_point_id", "count_date", "hour", "direction_of_travel"]

# Current-counts columns: the key first, then the remaining typed columns.
CURRENT_COUNT_COLUMNS = COUNT_KEY + [
    c for c in TYPED_COUNT_COLUMNS if c not in COUNT_KEY
]

# Fact measure names, in order, with the typed column each one sums.
FACT_MEASURES = [
    ("sum_pedal_cycles", "pedal_cycles"),
    ("sum_two_wheeled_motor_vehicles", "two_wheeled_motor_vehicles"),
    ("sum_cars_and_taxis", "cars_and_taxis"),
    ("sum_buses_and_coaches", "buses_and_coaches"),
    ("sum_lgvs", "lgvs"),
    ("sum_hgvs", "all_hgvs"),
    ("sum_all_motor_vehicles", "all_motor_vehicles"),
]
FACT_KEYS = ["region_auth_id", "road_id", "weather_id", "direction_id", "timestamp_id"]
FACT_COLUMNS = FACT_KEYS + [m for m, _ in FACT_MEASURES] + ["sum_all_vehicles", "month_key"]

WAREHOUSE_TABLES = [
    "dim_regions",
    "dim_weather",
    "dim_road",
    "dim_directions",
    "dim_time",
    "fact",
]

# Label for a missing weather condition in reports.
NO_VALUE = "No value"
