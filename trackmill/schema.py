"""Schemas for the catalogue, its raw exports and its change feed."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The nine audio features, in report order.
FEATURES = (
    "danceability",
    "energy",
    "valence",
    "tempo",
    "loudness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "speechiness",
)

# Listing columns, in export order.
TRACK_SCHEMA = StructType(
    [
        StructField("track_id", StringType()),
        StructField("artists", StringType()),
        StructField("album_name", StringType()),
        StructField("track_name", StringType()),
        StructField("popularity", IntegerType()),
        StructField("duration_ms", IntegerType()),
        StructField("explicit", BooleanType()),
        StructField("danceability", DoubleType()),
        StructField("energy", DoubleType()),
        StructField("key", IntegerType()),
        StructField("loudness", DoubleType()),
        StructField("mode", IntegerType()),
        StructField("speechiness", DoubleType()),
        StructField("acousticness", DoubleType()),
        StructField("instrumentalness", DoubleType()),
        StructField("liveness", DoubleType()),
        StructField("valence", DoubleType()),
        StructField("tempo", DoubleType()),
        StructField("time_signature", IntegerType()),
        StructField("track_genre", StringType()),
    ]
)
TRACK_COLUMNS = tuple(TRACK_SCHEMA.names)
NUMERIC_COLUMNS = tuple(
    f.name for f in TRACK_SCHEMA if isinstance(f.dataType, (IntegerType, DoubleType))
)

# Composite key of a listing: a track is listed once per genre.
LISTING_KEY = ("track_id", "track_genre")

CATALOGUE_SCHEMA = StructType([StructField("row_idx", LongType()), *TRACK_SCHEMA])

# The first export column is the unnamed row index.
EXPORT_HEADER = ",".join(["", *TRACK_COLUMNS])
EXPORT_COLUMN_COUNT = len(CATALOGUE_SCHEMA)

# One row per text line. line_id orders the whole export; line_no 1 is a file's header.
LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

# One row per delivered CSV file, each with its own header.
DELIVERY_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("content", StringType()),
    ]
)

# One row per delivery of a change event. Rows with the same event_id are duplicates.
FEED_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("fetched_at", TimestampType()),
        StructField("removed", BooleanType()),
        *TRACK_SCHEMA,
    ]
)
