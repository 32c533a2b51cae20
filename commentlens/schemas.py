"""Schemas of the comment tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One published comment, as a JSON message on the log.
MESSAGE = _schema(
    ("comment_id", StringType()),
    ("video_id", StringType()),
    ("author", StringType()),
    ("text", StringType()),
    ("published_at", StringType()),
    ("like_count", IntegerType()),
    ("fetched_at", StringType()),
)
MESSAGE_FIELDS = [f.name for f in MESSAGE.fields]

LOG = _schema(
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("value", BinaryType()),
)

BRONZE = _schema(*[(f.name, f.dataType) for f in MESSAGE.fields], ("processed_at", TimestampType()))
BRONZE_FIELDS = [f.name for f in BRONZE.fields]

SILVER = _schema(
    ("comment_id", StringType()),
    ("video_id", StringType()),
    ("author", StringType()),
    ("text", StringType()),
    ("text_cleaned", StringType()),
    ("published_at", TimestampType()),
    ("like_count", IntegerType()),
    ("text_length", IntegerType()),
    ("has_url", BooleanType()),
    ("language", StringType()),
    ("sentiment_label", StringType()),
    ("sentiment_score", DoubleType()),
    ("emotion_label", StringType()),
    ("emotion_score", FloatType()),
    ("fetched_at", TimestampType()),
    ("processed_at", TimestampType()),
)
SILVER_FIELDS = [f.name for f in SILVER.fields]

SCORES = _schema(
    ("comment_id", StringType()),
    ("emotion_label", StringType()),
    ("emotion_score", FloatType()),
)

DIM_TIME = _schema(
    ("time_sk", LongType()),
    ("time_value", TimestampType()),
    ("hour", IntegerType()),
    ("day_of_week", IntegerType()),
    ("is_weekend", BooleanType()),
    ("month", IntegerType()),
    ("year", IntegerType()),
    ("week_of_year", IntegerType()),
)
DIM_VIDEO = _schema(
    ("video_sk", LongType()),
    ("video_id", StringType()),
    ("title", StringType()),
    ("channel", StringType()),
    ("category", StringType()),
)
DIM_AUTHOR = _schema(
    ("author_sk", LongType()),
    ("author_name", StringType()),
    ("total_comments", LongType()),
    ("avg_likes", DoubleType()),
    ("max_likes", IntegerType()),
)
FACT = _schema(
    ("sentiment_sk", LongType()),
    ("comment_id", StringType()),
    ("time_sk", LongType()),
    ("video_sk", LongType()),
    ("author_sk", LongType()),
    ("sentiment_label", StringType()),
    ("sentiment_score", DoubleType()),
    ("emotion_label", StringType()),
    ("confidence", FloatType()),
    ("like_count", IntegerType()),
)
DAILY = _schema(
    ("video_id", StringType()),
    ("comment_date", DateType()),
    ("total_comments", LongType()),
    ("avg_likes", DecimalType(18, 2)),
    ("avg_length", DecimalType(18, 2)),
    ("url_count", LongType()),
    ("created_at", TimestampType()),
)
DAILY_SENTIMENT = _schema(
    ("video_id", StringType()),
    ("comment_date", DateType()),
    ("total_comments", LongType()),
    ("avg_likes", DoubleType()),
    ("avg_length", DoubleType()),
    ("url_count", LongType()),
    ("positive_count", LongType()),
    ("negative_count", LongType()),
    ("neutral_count", LongType()),
    ("created_at", TimestampType()),
)
DAILY_FIELDS = [f.name for f in DAILY.fields]

# Stored comment-thread API responses, one row per fetched page.
THREAD_PAGE_BODY = StructType([
    StructField("items", ArrayType(StructType([
        StructField("id", StringType()),
        StructField("snippet", StructType([
            StructField("topLevelComment", StructType([
                StructField("snippet", StructType([
                    StructField("authorDisplayName", StringType()),
                    StructField("textDisplay", StringType()),
                    StructField("publishedAt", StringType()),
                    StructField("likeCount", IntegerType()),
                ])),
            ])),
        ])),
    ]))),
])

# Stored video-search API responses.
SEARCH_PAGE_BODY = StructType([
    StructField("items", ArrayType(StructType([
        StructField("id", StructType([StructField("videoId", StringType())])),
        StructField("snippet", StructType([
            StructField("title", StringType()),
            StructField("channelTitle", StringType()),
            StructField("publishedAt", StringType()),
        ])),
    ]))),
])

# Names of the stored tables of a warehouse folder.
WAREHOUSE_TABLES = {
    "bronze": BRONZE,
    "silver_comments": SILVER,
    "dim_time": DIM_TIME,
    "dim_video": DIM_VIDEO,
    "dim_author": DIM_AUTHOR,
    "fact_sentiment": FACT,
    "daily_video_stats": DAILY,
}
