"""Column names and fixed schemas shared by every job."""

from pyspark.sql import types as T

# The grouping key of every roll-up; direction matters (EUR->GBP is not GBP->EUR).
KEY = ["originatingCountry", "currencyFrom", "currencyTo"]

TEXT_FIELDS = ["userId", "originatingCountry", "currencyFrom", "currencyTo"]
MEASURES = ["amountSell", "amountBuy", "rate"]
TRADE_FIELDS = TEXT_FIELDS + MEASURES + ["timePlaced"]

# Fields of a stored result document, in document order.
DOC_FIELDS = [
    "userId",
    "originatingCountry",
    "currencyFrom",
    "currencyTo",
    "amountSell",
    "amountBuy",
    "rate",
    "timePlaced",
    "timestamp",
]

# Reasons a raw line is rejected, in the order the rules are checked.
REASONS = ["malformed", "missing_field", "empty_key", "bad_amount", "bad_time"]

STREAM_INDEX = "fx_stream_results"
BATCH_INDEX = "fx_batch_results"

FEED_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

STORE_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("index_name", T.StringType()),
        T.StructField("userId", T.StringType()),
        T.StructField("originatingCountry", T.StringType()),
        T.StructField("currencyFrom", T.StringType()),
        T.StructField("currencyTo", T.StringType()),
        T.StructField("amountSell", T.StringType()),
        T.StructField("amountBuy", T.StringType()),
        T.StructField("rate", T.StringType()),
        T.StructField("timePlaced", T.LongType()),
        T.StructField("timestamp", T.LongType()),
    ]
)
