"""Column names and explicit schemas shared by readers, writers and operators."""

from pyspark.sql import types as T

USER = "user_id"
PRODUCT = "product_id"
SCORE = "score"

EDGE_SCHEMA = T.StructType([
    T.StructField(USER, T.StringType()),
    T.StructField(PRODUCT, T.StringType()),
    T.StructField(SCORE, T.DoubleType()),
])

COUNT_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("n", T.LongType()),
])

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

REVIEW_SCHEMA = T.StructType([
    T.StructField("reviewer_id", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("reviewer_name", T.StringType()),
    T.StructField("helpful", T.ArrayType(T.LongType())),
    T.StructField("review_text", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("summary", T.StringType()),
    T.StructField("unix_review_time", T.LongType()),
    T.StructField("review_time", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

MOVIE_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

TAG_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])
