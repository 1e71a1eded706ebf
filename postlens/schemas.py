"""Declared schemas of the wire formats and of the landing record.

Nothing is inferred: pages and post lines are parsed with these schemas, so
unknown fields are dropped and missing ones come out null.
"""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
B = T.BooleanType()

STRING_MAP = T.MapType(S, S)

# Time columns that partition landing records and every dimension.
HOUR = ["year", "month", "day", "hour"]

USER_METRICS = T.StructType([
    T.StructField("followers_count", L),
    T.StructField("following_count", L),
    T.StructField("tweet_count", L),
    T.StructField("listed_count", L),
])

USER = T.StructType([
    T.StructField("id", S),
    T.StructField("username", S),
    T.StructField("name", S),
    T.StructField("description", S),
    T.StructField("location", S),
    T.StructField("profile_image_url", S),
    # A string field keeps the raw JSON text of a non-string value, so an
    # empty list arrives as the text "[]".
    T.StructField("pinned_tweet_id", S),
    T.StructField("created_at", S),
    T.StructField("protected", B),
    T.StructField("verified", B),
    T.StructField("public_metrics", USER_METRICS),
])

MEDIA = T.StructType([
    T.StructField("media_key", S),
    T.StructField("type", S),
])

PLACE = T.StructType([
    T.StructField("id", S),
    T.StructField("name", S),
    T.StructField("full_name", S),
    T.StructField("country", S),
    T.StructField("country_code", S),
    T.StructField("place_type", S),
    # bbox is a JSON array; read as a string it keeps its JSON text.
    T.StructField("geo", T.StructType([T.StructField("type", S), T.StructField("bbox", S)])),
])

POST_METRICS = T.StructType([
    T.StructField("retweet_count", L),
    T.StructField("reply_count", L),
    T.StructField("like_count", L),
    T.StructField("quote_count", L),
    T.StructField("impression_count", L),
])

# Posts as the search service returns them.  referenced_tweets and mentions
# are read as arrays of strings: an object element keeps its JSON text and a
# string element (the Python-literal form some producers send) its value, and
# both are turned into string maps afterwards.
RAW_POST_FIELDS = [
    T.StructField("id", S),
    T.StructField("text", S),
    T.StructField("author_id", S),
    T.StructField("conversation_id", S),
    T.StructField("created_at", S),
    T.StructField("lang", S),
    T.StructField("reply_settings", S),
    T.StructField("edit_history_tweet_ids", T.ArrayType(S)),
    T.StructField("public_metrics", POST_METRICS),
    T.StructField("in_reply_to_user_id", S),
    T.StructField("referenced_tweets", T.ArrayType(S)),
    T.StructField("entities", T.StructType([T.StructField("mentions", T.ArrayType(S))])),
    T.StructField("attachments", T.StructType([T.StructField("media_keys", T.ArrayType(S))])),
    T.StructField("geo", T.StructType([T.StructField("place_id", S)])),
]
RAW_POST = T.StructType(RAW_POST_FIELDS)

# An enriched post: a search post plus its poll round, hashtags and looked-up
# author, first media item and place.
POST = T.StructType(RAW_POST_FIELDS + [
    T.StructField("batch_id", T.IntegerType()),
    T.StructField("hashtags", T.ArrayType(S)),
    T.StructField("user", USER),
    T.StructField("media", MEDIA),
    T.StructField("place", PLACE),
])

PAGE = T.StructType([
    T.StructField("data", T.ArrayType(RAW_POST)),
    T.StructField("includes", T.StructType([
        T.StructField("users", T.ArrayType(USER)),
        T.StructField("media", T.ArrayType(MEDIA)),
        T.StructField("places", T.ArrayType(PLACE)),
    ])),
    T.StructField("meta", T.StructType([T.StructField("next_token", S)])),
])

# Stored search responses, one row per fetched page.
SEARCH_PAGES = T.StructType([
    T.StructField("page_id", L),
    T.StructField("term", S),
    T.StructField("round_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", S),
])

# Delivered post lines, one row per line in arrival order.
POST_LINES = T.StructType([
    T.StructField("line_id", L),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", S),
])

# The flat landing record: 44 leaf paths of a post with "." replaced by "_",
# in this order, then the four hour columns.
LANDING_FIELDS = [
    ("reply_settings", S),
    ("edit_history_tweet_ids", T.ArrayType(S)),
    ("referenced_tweets", T.ArrayType(STRING_MAP)),
    ("created_at", T.TimestampType()),
    ("lang", S),
    ("text", S),
    ("conversation_id", S),
    ("author_id", S),
    ("id", S),
    ("batch_id", T.IntegerType()),
    ("hashtags", T.ArrayType(S)),
    ("attachments_media_keys", T.ArrayType(S)),
    ("public_metrics_retweet_count", L),
    ("public_metrics_reply_count", L),
    ("public_metrics_like_count", L),
    ("public_metrics_quote_count", L),
    ("public_metrics_impression_count", L),
    ("entities_mentions", T.ArrayType(STRING_MAP)),
    ("user_profile_image_url", S),
    ("user_pinned_tweet_id", S),
    ("user_location", S),
    ("user_protected", B),
    ("user_verified", B),
    ("user_description", S),
    ("user_name", S),
    ("user_id", S),
    ("user_username", S),
    ("user_created_at", S),
    ("user_public_metrics_followers_count", L),
    ("user_public_metrics_following_count", L),
    ("user_public_metrics_tweet_count", L),
    ("user_public_metrics_listed_count", L),
    ("media_media_key", S),
    ("media_type", S),
    ("in_reply_to_user_id", S),
    ("geo_place_id", S),
    ("place_name", S),
    ("place_place_type", S),
    ("place_id", S),
    ("place_country_code", S),
    ("place_full_name", S),
    ("place_country", S),
    ("place_geo_type", S),
    ("place_geo_bbox", S),
]
LANDING_RECORD = T.StructType([T.StructField(n, t) for n, t in LANDING_FIELDS])
LANDING = T.StructType(
    LANDING_RECORD.fields + [T.StructField(c, T.IntegerType()) for c in HOUR]
)
LANDING_COLUMNS = [f.name for f in LANDING.fields]
