"""One definition of each record layout used by the jobs."""

from pyspark.sql import types as T

CAR_MODELS = T.StructType([
    T.StructField("model_id", T.LongType(), False),
    T.StructField("car_brand", T.StringType(), False),
    T.StructField("car_model", T.StringType(), False),
])

CAR_COLORS = T.StructType([
    T.StructField("color_id", T.LongType(), False),
    T.StructField("color_name", T.StringType(), False),
])

CARS = T.StructType([
    T.StructField("car_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("model_id", T.LongType()),
    T.StructField("color_id", T.LongType()),
])

# A message as it lands from the sensor topic: position, broker time, text.
SENSOR_MESSAGES = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

# The six fields a sensor reading carries in its JSON payload.
READING_FIELDS = ("event_id", "event_time", "car_id", "speed", "rpm", "gear")

READING = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("car_id", T.LongType()),
    T.StructField("speed", T.IntegerType()),
    T.StructField("rpm", T.IntegerType()),
    T.StructField("gear", T.IntegerType()),
])

# Decoded reading with its topic position.
POSITIONED_READING_COLUMNS = ("topic_partition", "topic_offset", "arrival_time",
                              "event_id", "event_time", "car_id", "speed", "rpm", "gear")

ENRICHED_COLUMNS = ("color_id", "model_id", "car_id", "event_id", "event_time", "speed",
                    "rpm", "gear", "driver_id", "brand_name", "model_name", "color_name",
                    "expected_gear")

ENRICHED = T.StructType([
    T.StructField("color_id", T.LongType()),
    T.StructField("model_id", T.LongType()),
    T.StructField("car_id", T.LongType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("speed", T.IntegerType()),
    T.StructField("rpm", T.IntegerType()),
    T.StructField("gear", T.IntegerType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("brand_name", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("color_name", T.StringType()),
    T.StructField("expected_gear", T.DoubleType()),
])

ALERT_COLUMNS = ("event_id", "event_time", "car_id", "speed", "rpm", "gear",
                 "brand_name", "model_name", "color_name", "expected_gear")

ALERT = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("car_id", T.LongType()),
    T.StructField("speed", T.IntegerType()),
    T.StructField("rpm", T.IntegerType()),
    T.StructField("gear", T.IntegerType()),
    T.StructField("brand_name", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("color_name", T.StringType()),
    T.StructField("expected_gear", T.FloatType()),
])

SUMMARY_COLUMNS = ("window_start", "window_end", "num_of_rows", "num_of_black",
                   "num_of_white", "num_of_silver", "maximum_speed", "maximum_gear",
                   "maximum_rpm")
