"""Declared schemas. Nothing is inferred from data: JSON and streams use these."""

from pyspark.sql.types import (
    ArrayType, BinaryType, DoubleType, IntegerType, LongType, MapType, StringType,
    StructField, StructType, TimestampType,
)

# The seven text fields a stored review carries, in table order.
REVIEW_FIELDS = ["critic", "publication", "state", "review", "date", "grade", "movie"]

# A topic message, in the shape Spark's Kafka source gives it; file-backed topics use it too.
ENVELOPE = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
])

# Optional message headers, as Spark's Kafka source gives them with ``includeHeaders``.
HEADERS = ArrayType(StructType([StructField("key", StringType()), StructField("value", BinaryType())]))

REVIEW_TABLE = StructType(
    [StructField("id", LongType(), False)] + [StructField(c, StringType()) for c in REVIEW_FIELDS]
)

# A scrape line: page URL -> list of review objects, each object kept as text key -> text value.
SCRAPE_PAGE_MAP = MapType(StringType(), ArrayType(MapType(StringType(), StringType())))

# All-text projection of a review message.
REVIEW_MESSAGE = StructType([StructField(c, StringType()) for c in REVIEW_FIELDS])

SEARCH_REQUEST = StructType([
    StructField("request_id", LongType()),
    StructField("session_id", LongType()),
    StructField("query", StringType()),
    StructField("submitted_at", TimestampType()),
])

VECTOR = ArrayType(DoubleType())
