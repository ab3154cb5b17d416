"""Declared schemas of the brewery directory and its layers."""

from pyspark.sql import types as T

# The sixteen source fields of a brewery record, in the order the API declares them.
SOURCE_FIELDS = [
    "id", "name", "brewery_type", "address_1", "address_2", "address_3", "city",
    "state_province", "postal_code", "country", "longitude", "latitude", "phone",
    "website_url", "state", "street",
]

# The fifteen fields that describe a brewery; a change in any of them is a new version.
ATTRIBUTE_FIELDS = [f for f in SOURCE_FIELDS if f != "id"]

SOURCE_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in SOURCE_FIELDS])

# Landing data added to each record of the landed feed.
LANDING_FIELDS = [
    T.StructField("run_id", T.LongType(), True),
    T.StructField("page", T.IntegerType(), True),
    T.StructField("pos", T.IntegerType(), True),
    T.StructField("landed_at", T.TimestampType(), True),
]

FEED_SCHEMA = T.StructType(SOURCE_SCHEMA.fields + LANDING_FIELDS)

# Records as the landing job writes them: position first, then the source fields.
LANDED_SCHEMA = T.StructType(
    [T.StructField("run_id", T.LongType(), True),
     T.StructField("page", T.IntegerType(), True),
     T.StructField("pos", T.IntegerType(), True)]
    + SOURCE_SCHEMA.fields
)

SILVER_SCHEMA = T.StructType([
    T.StructField(f, T.DoubleType() if f in ("longitude", "latitude") else T.StringType(), True)
    for f in SOURCE_FIELDS
])

GOLD_SCHEMA = T.StructType([
    T.StructField("brewery_type", T.StringType(), True),
    T.StructField("state", T.StringType(), True),
    T.StructField("qty_brewery_type_location", T.LongType(), True),
])

PAGE_SCHEMA = T.StructType([
    T.StructField("page", T.IntegerType(), True),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
    T.StructField("error", T.StringType(), True),
])

# Stages of one refresh, in run order, as the run log names them.
STAGE_TASKS = ["extraction_task", "raw_layer_task", "silver_layer_task", "gold_layer_task"]
