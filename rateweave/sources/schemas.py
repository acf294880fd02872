"""Declared schemas of the input tables.

Every loader reads with one of these schemas, so no job depends on schema
inference and a column of an unexpected type fails the read instead of
silently changing results.
"""

from pyspark.sql import types as T

BUSINESSES = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("full_address", T.StringType()),
    T.StructField("categories", T.StringType()),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
])

REVIEW_FEED = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.LongType()),
])

MOVIES = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

ITEM_VECTORS = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
])

TABLES = {
    "businesses": BUSINESSES,
    "reviews": REVIEWS,
    "review_feed": REVIEW_FEED,
    "ratings": RATINGS,
    "movies": MOVIES,
    "item_vectors": ITEM_VECTORS,
    "score_requests": SCORE_REQUESTS,
}
