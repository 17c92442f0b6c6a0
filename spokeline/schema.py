"""Record, layer and ledger schemas shared by every operator."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one incident record as delivered by the feed, in delivery order.
RECORD_FIELDS = [
    "id", "type", "title", "description", "location_type",
    "location_description", "media", "occurred_at", "updated_at",
    "type_properties",
]

MEDIA_TYPE = T.StructType([T.StructField("image_url", T.StringType())])

# Declared record schema; pipelines never infer it per day.
RECORD_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("location_type", T.StringType()),
    T.StructField("location_description", T.StringType()),
    T.StructField("media", MEDIA_TYPE),
    T.StructField("occurred_at", T.LongType()),
    T.StructField("updated_at", T.LongType()),
    T.StructField("type_properties", T.StringType()),
])

# Incident rows as stored per delivered version.
VERSION_COLUMNS = RECORD_FIELDS + ["batch_date"]

PARTITION_COLUMNS = ["year", "month", "day"]

# Layer column lists, in table order (partition columns last).
RAW_COLUMNS = [
    "file_path", "line_no", "payload", "corrupt",
    "id", "type", "title", "description", "location_type",
    "location_description", "media", "occurred_at", "updated_at",
    "type_properties",
] + PARTITION_COLUMNS

INITIAL_COLUMNS = [
    "id", "type", "title", "description", "location_type",
    "location_description", "image_url", "occurred_at", "updated_at",
    "type_properties",
] + PARTITION_COLUMNS

FINAL_COLUMNS = [
    "id", "type", "title", "description", "location_description",
    "image_url", "occurred_at", "updated_at",
] + PARTITION_COLUMNS

# Latest-version rows keep epoch times and the batch day they came from.
LATEST_COLUMNS = [
    "id", "type", "title", "description", "location_description",
    "image_url", "occurred_at", "updated_at", "batch_date",
]

REPORT_COLUMNS = ["year", "month", "day", "type", "count"]

LEDGER_COLUMNS = [
    "batch_date", "window_start", "window_end", "fetched", "landed", "loaded",
]

LEDGER_SCHEMA = T.StructType([
    T.StructField("batch_date", T.DateType()),
    T.StructField("window_start", T.LongType()),
    T.StructField("window_end", T.LongType()),
    T.StructField("fetched", T.BooleanType()),
    T.StructField("landed", T.BooleanType()),
    T.StructField("loaded", T.BooleanType()),
])

# Stage names and the ledger flag each one sets, in pipeline order.
STAGES = [("fetch", "fetched"), ("land", "landed"), ("load", "loaded")]

LANDED_LINE_SCHEMA = T.StructType([
    T.StructField("batch_date", T.DateType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

FEED_RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("area", T.StringType()),
    T.StructField("batch_date", T.DateType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("per_page", T.IntegerType()),
    T.StructField("occurred_after", T.LongType()),
    T.StructField("occurred_before", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

SECONDS_PER_DAY = 86400
