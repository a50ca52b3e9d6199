"""Column lists and schemas of the staged, typed and enriched trip tables."""

from pyspark.sql import types as T

# The sixteen staging columns, in file order (fifteen export fields plus the
# name of the file they came from).
STAGING_COLUMNS = [
    "trip_duration",
    "start_time",
    "stop_time",
    "start_station_id",
    "start_station_name",
    "start_station_lat",
    "start_station_lon",
    "end_station_id",
    "end_station_name",
    "end_station_lat",
    "end_station_lon",
    "bike_id",
    "user_type",
    "birth_year",
    "gender",
    "file_name",
]

# The fifteen fields of one export record, without the file name.
RECORD_FIELDS = STAGING_COLUMNS[:15]

STAGING_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in STAGING_COLUMNS])

TYPED_SCHEMA = T.StructType(
    [
        T.StructField("trip_duration_sec", T.IntegerType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("start_station_id", T.IntegerType()),
        T.StructField("end_station_id", T.IntegerType()),
        T.StructField("bike_id", T.IntegerType()),
        T.StructField("user_type", T.StringType()),
        T.StructField("birth_year", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
    ]
)
TYPED_COLUMNS = TYPED_SCHEMA.fieldNames()

ENRICHED_SCHEMA = T.StructType(
    TYPED_SCHEMA.fields
    + [
        T.StructField("period", T.StringType()),
        T.StructField("yr", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("mnt", T.StringType()),
    ]
)
TRIP_COLUMNS = ENRICHED_SCHEMA.fieldNames()

STATION_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.IntegerType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("station_lat", T.DecimalType(8, 4)),
        T.StructField("station_lon", T.DecimalType(8, 4)),
        T.StructField("z_score_lat", T.DoubleType()),
        T.StructField("z_score_lon", T.DoubleType()),
    ]
)

DISTANCE_SCHEMA = T.StructType(
    [
        T.StructField("from_station", T.IntegerType()),
        T.StructField("to_station", T.IntegerType()),
        T.StructField("distance_miles", T.DecimalType(15, 5)),
    ]
)

FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
