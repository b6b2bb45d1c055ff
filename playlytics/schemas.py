"""Declared schemas for every table the jobs read or write.

Feeds are declared as text: typing is the job's work, and a declared schema
means no inference pass over the raw files.
"""

from pyspark.sql import types as T

# The eleven play fields, in the order both feeds deliver them.
FEED_FIELDS = [
    "user_id",
    "song_id",
    "artist_id",
    "timestamp",
    "start_ts",
    "end_ts",
    "geo_cd",
    "station_id",
    "song_end_type",
    "like",
    "dislike",
]

TEXT_FIELDS = ["user_id", "song_id", "artist_id", "geo_cd", "station_id"]
TIME_FIELDS = ["timestamp", "start_ts", "end_ts"]

# One raw play record as a reader delivers it: every field is text.
RAW_RECORD = T.StructType([T.StructField(name, T.StringType()) for name in FEED_FIELDS])

# Raw feed rows with their delivery and file, as stored after landing.
RAW_FEED = T.StructType(
    RAW_RECORD.fields
    + [T.StructField("batch_id", T.LongType()), T.StructField("file_name", T.StringType())]
)

# Typed play columns, in fact-table order.
PLAY_COLUMNS = [
    ("user_id", T.StringType()),
    ("song_id", T.StringType()),
    ("artist_id", T.StringType()),
    ("timestamp", T.LongType()),
    ("start_ts", T.LongType()),
    ("end_ts", T.LongType()),
    ("geo_cd", T.StringType()),
    ("station_id", T.StringType()),
    ("song_end_type", T.IntegerType()),
    ("like", T.IntegerType()),
    ("dislike", T.IntegerType()),
]
PLAY_FIELDS = [name for name, _ in PLAY_COLUMNS]
ENRICHED_FIELDS = PLAY_FIELDS + ["batch_id"]
TYPED_FEED_FIELDS = PLAY_FIELDS + ["batch_id", "file_name"]

ENRICHED_PLAYS = T.StructType(
    [T.StructField(n, t) for n, t in PLAY_COLUMNS] + [T.StructField("batch_id", T.LongType())]
)

# The fact table as written by incremental ingestion: plays with their file.
INGESTED_PLAYS = T.StructType(ENRICHED_PLAYS.fields + [T.StructField("file_name", T.StringType())])

SONG_ARTIST = T.StructType(
    [
        T.StructField("song_id", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
STATION_GEO = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("geo_cd", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
USER_FOLLOWS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("artists", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
SUBSCRIPTIONS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("sub_start", T.StringType()),
        T.StructField("sub_end", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
USER_PROFILES = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("artists", T.ArrayType(T.StringType())),
        T.StructField("sub_start", T.LongType()),
        T.StructField("sub_end", T.LongType()),
    ]
)

LOOKUP_SCHEMAS = {
    "song_artist": SONG_ARTIST,
    "station_geo": STATION_GEO,
    "user_follows": USER_FOLLOWS,
    "subscriptions": SUBSCRIPTIONS,
}
